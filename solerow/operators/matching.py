"""Deduplicate on a normalised key when the same value has multiple representations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from solerow.functions.columns import (
    col,
    cols,
    pack,
    ascending_sort_key,
    unpack,
    exclude_names,
)
from solerow.functions.json_text import canonical_json
from solerow.operators.skew import HotKeys
from solerow.validation import require_comparable


def id_if_null_key(match_key: str, id_col: str) -> Column:
    """Return the row id if the match key is null, so grouping by both keeps such rows separate."""
    return when(col(match_key).isNull(), col(id_col))


def keep_latest_by_match_key(
    df: DataFrame, match_key: str, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each match key, with the group size as ``n_rows``.

    Unlike a regular key, a null match key means "unknown" and matches nothing.
    """
    require_comparable(df, match_key=[match_key], id_col=[id_col], order_by=order_by)
    return (
        df.groupBy(col(match_key), id_if_null_key(match_key, id_col))
        .agg(
            max_by(pack(df.columns), pack(order_by)).alias("__row"),
            count("*").alias("n_rows"),
        )
        .select("__row.*", "n_rows")
    )


def dedup_json_payloads(
    df: DataFrame, keys: Sequence[str], json_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key and JSON payload, ignoring serialisation differences.

    Adds ``n_rows`` and ``n_spellings``, the group's number of distinct JSON strings. Parsing
    dominates the cost, so only keys with multiple distinct strings are parsed, once per string.
    Hot keys are aggregated in two shuffles; all other keys need only one.
    """
    require_comparable(df, keys=keys, json_col=[json_col], order_by=order_by)
    other_cols = exclude_names(df.columns, [*keys, json_col])
    n_rows = count("*")

    def deduplicate(input_df: DataFrame, needs_parsing: Column) -> DataFrame:
        variants = (
            input_df.groupBy(*cols(keys), col(json_col))
            .agg(
                min_by(pack(other_cols), ascending_sort_key(order_by)).alias("__row"),
                n_rows.alias("__n"),
                needs_parsing.alias("__has_rivals"),
            )
            .select(
                *cols(keys),
                col(json_col),
                *unpack("__row", other_cols),
                "__n",
                "__has_rivals"
            )
        )
        canonical_payload = when(F.col("__has_rivals"), canonical_json(col(json_col)))
        return (
            variants.groupBy(*cols(keys), canonical_payload)
            .agg(
                min_by(
                    pack([json_col, *other_cols]), ascending_sort_key(order_by)
                ).alias("__row"),
                F.sum("__n").alias("n_rows"),
                n_rows.alias("n_spellings"),
            )
            .select(*cols(keys), "__row.*", "n_rows", "n_spellings")
            .select(*cols(df.columns), "n_rows", "n_spellings")
        )

    hot_keys = HotKeys.find(df, keys)
    rows_per_key = n_rows.over(Window.partitionBy(*cols(keys)))
    non_hot_df = df.filter(~hot_keys.is_hot).withColumn("__key_rows", rows_per_key)
    deduped = deduplicate(non_hot_df, n_rows < F.max("__key_rows"))
    return (
        deduped.union(deduplicate(df.filter(hot_keys.is_hot), lit(True)))
        if hot_keys
        else deduped
    )


def dedup_unordered_pairs(
    df: DataFrame, left_col: str, right_col: str, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate id pairs, treating (a, b) and (b, a) as the same pair.

    Returns ``low_id``, ``high_id``, ``first_id`` (the id of the pair's first row), ``n_rows`` and
    ``both_ways``. Self-pairs and pairs containing a null are ignored.
    """
    require_comparable(
        df, pair=[left_col, right_col], id_col=[id_col], order_by=order_by
    )
    left, right = col(left_col), col(right_col)
    return (
        df.filter(left != right)
        .groupBy(
            least(left, right).alias("low_id"), greatest(left, right).alias("high_id")
        )
        .agg(
            min_by(col(id_col), ascending_sort_key(order_by)).alias("first_id"),
            count("*").alias("n_rows"),
            (bool_or(left < right) & bool_or(left > right)).alias("both_ways"),
        )
    )
