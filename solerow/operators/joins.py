"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from solerow.functions.columns import all_of, col


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns of ``left``.

    With plain equality, a stored null key would never match and would be reinserted on every load.
    """
    aliases = {key: f"__right_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
