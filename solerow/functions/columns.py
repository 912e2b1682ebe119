"""Column expressions that define the library's equality, ordering and delete-marker semantics.

Frequently used expressions are built as SQL strings, which take a single JVM call instead of
several per column.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DataType


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or spaces."""
    return expr(quote(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Apply ``col`` to each name."""
    return [col(name) for name in names]


def exclude_names(names: Iterable[str], excluded: Sequence[str]) -> list[str]:
    """Return the names not in ``excluded``, preserving order."""
    return [name for name in names if name not in excluded]


def unique_names(*names: str) -> list[str]:
    """Deduplicate column names, since a job may use one column for several purposes."""
    return list(dict.fromkeys(names))


def pack(names: Iterable[str]) -> Column:
    """Combine the columns into a non-null struct.

    Structs compare field by field with nulls first, so the maximum ``pack(order_by)`` identifies
    the latest row and a null version sorts as the oldest.
    """
    return expr(f"struct({', '.join(map(quote, names))})")


def unpack(struct_col: str, names: Iterable[str]) -> list[Column]:
    """Extract the named struct fields as top-level columns."""
    return [expr(f"{quote(struct_col)}.{name} AS {name}") for name in map(quote, names)]


def ascending_sort_key(order_by: Sequence[str]) -> Column:
    """Build a sort key matching ``asc_nulls_last``, so its minimum identifies the first row."""
    fields = [
        f"{name} IS NULL AS missing_{index}, {name} AS value_{index}"
        for index, name in enumerate(map(quote, order_by))
    ]
    return expr(f"struct({', '.join(fields)})")


def asc_nulls_last(order_by: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [column.asc_nulls_last() for column in cols(order_by)]


def desc_nulls_last(order_by: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [column.desc_nulls_last() for column in cols(order_by)]


def is_live(deleted: str | Column) -> Column:
    """Return true unless the delete marker is true. A null marker means not deleted."""
    marker = col(deleted) if isinstance(deleted, str) else deleted
    return ~coalesce(marker, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def total(value: str | Column) -> Column:
    """Sum a column, treating nulls as zero so the result is never null."""
    return coalesce(F.sum(col(value) if isinstance(value, str) else value), lit(0))


def sum_type(df: DataFrame, name: str) -> DataType:
    """Return the type of a column's sum, used to undo type widening from summing partial sums."""
    return df.select(F.sum(col(name))).schema[0].dataType
