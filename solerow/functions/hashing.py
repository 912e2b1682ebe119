"""Hash functions for keys, rows and multisets of rows.

``key_hash`` is cheap but can collide, so it is only used for routing, sampling and estimation.
Hashes that replace an equality check are based on SHA-256.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from solerow.functions.columns import col, cols, quote

# Types of at most 64 bits that are slow to format or have multiple representations of a value.
_SINGLE_WORD_TYPES = (FloatType, DoubleType, TimestampType, TimestampNTZType)


def key_hash(keys: Sequence[str], seed: int = 0) -> Column:
    """Return a non-null 64-bit hash that distinguishes ``(null, 'a')`` from ``('a', null)``."""
    return expr(_key_hash_sql(keys, seed))


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column]:
    """Prefix the keys with their hash to speed up sort-based windows and aggregations.

    Grouping is unchanged. Sorts compare the first eight bytes of the leading column fastest, but
    real keys often share those bytes, for example a tenant ID or a common prefix.
    """
    return [key_hash(keys), *cols(keys)]


def key_hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Check whether a row's ``key_hash`` is in ``hashes``, which may hold thousands of values."""
    return expr(
        f"{_key_hash_sql(keys)} IN ({_long_literals_sql(hashes)})"
        if hashes
        else "false"
    )


def key_hash_lookup(keys: Sequence[str], values_by_hash: Mapping[int, int]) -> Column:
    """Look up a row's ``key_hash``, returning null if absent. Entries are scanned in order."""
    entries = _long_literals_sql(
        value for entry in values_by_hash.items() for value in entry
    )
    return expr(f"map({entries})[{_key_hash_sql(keys)}]")


def text_fingerprint(text: Column) -> Column:
    """Return the SHA-256 of the full UTF-8 text as 64 hex digits, or null for null input."""
    return sha2(text, 256)


def row_fingerprint(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a SHA-256 of the named columns with the same equality semantics as ``groupBy``.

    Null positions at any nesting level, microseconds and array order are significant. NaN equals
    NaN and -0.0 equals 0.0.
    """
    encoded = [_encode(col(name), df.schema[name].dataType) for name in names]
    return text_fingerprint(concat_ws(",", *encoded))


def multiset_digest(fingerprint: Column) -> Column:
    """Aggregate row fingerprints into an order-independent digest that accounts for duplicates.

    The digest is the row count plus two independent sums of 64-bit hashes. Sums are partially
    aggregated before the shuffle, so a multiset of any size is digested without collecting it.
    Unlike with XOR, duplicate pairs do not cancel out. Accidental collisions are negligible, but
    the digest is not secure against adversarial input.
    """
    sums = [
        F.sum(xxhash64(lit(seed), fingerprint).cast("decimal(28,0)")).alias(
            f"sum_{seed}"
        )
        for seed in range(2)
    ]
    return struct(count("*").alias("n_rows"), *sums)


def combine_digests(digests: Column) -> Column:
    """Merge an array of digests into the ``multiset_digest`` of the combined multisets."""
    field_types = {"n_rows": "long", "sum_0": "decimal(38,0)", "sum_1": "decimal(38,0)"}
    sums = [
        aggregate(digests[name], lit(0).cast(data_type), lambda acc, x: acc + x).alias(
            name
        )
        for name, data_type in field_types.items()
    ]
    return struct(*sums)


def _key_hash_sql(keys: Sequence[str], seed: int = 0) -> str:
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quote, keys))
    return f"xxhash64({seed:d}, {hash_args})"


def _long_literals_sql(values: Iterable[int]) -> str:
    return ", ".join(f"{value:d}L" for value in values)


def _encode(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that stays unambiguous when joined with other values."""
    if isinstance(data_type, StructType):
        fields = [_encode(value[field.name], field.dataType) for field in data_type]
        encoded = _parenthesize(concat_ws(",", *fields))
    elif isinstance(data_type, ArrayType):
        items = transform(value, lambda item: _encode(item, data_type.elementType))
        encoded = _parenthesize(array_join(items, ","))
    elif isinstance(data_type, _SINGLE_WORD_TYPES):
        # xxhash64 is collision-free on one machine word and normalizes signed zero and NaN first.
        encoded = xxhash64(value).cast("string")
    else:
        value_str = value.cast("string")
        encoded = concat(octet_length(value_str).cast("string"), lit(":"), value_str)
    return when(value.isNull(), "null").otherwise(encoded)


def _parenthesize(text: Column) -> Column:
    return concat(lit("("), text, lit(")"))
