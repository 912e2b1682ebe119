"""Discover approximate candidate keys: minimal column sets that are nearly unique."""

from collections.abc import Collection, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping_id

from solerow.functions.columns import cols
from solerow.sources.literals import create_local_df
from solerow.sources.workspace import materialize
from solerow.validation import require_comparable

MAX_COLUMNS = 12

ColumnSet = frozenset[str]


def discover_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.99
) -> DataFrame:
    """Find the minimal subsets of ``columns`` with a uniqueness ratio of at least ``min_share``.

    The ratio is a subset's distinct count divided by the distinct count over all ``columns``.
    Returns ``key_columns`` (comma-separated, in the given order), ``n_keys`` and
    ``n_distinct_rows``, all exact. Runs eagerly and collects only counts to the driver.

    Counting all subsets would shuffle the table once per subset. Distinct counts never decrease
    when a column is added, so each count prunes either all supersets or all subsets. The first pass
    omits one column at a time to find the columns every key needs. Later passes extend that set.
    """
    require_comparable(df, columns=columns)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"choose at most {MAX_COLUMNS} columns; each one doubles the search"
        )
    all_columns = frozenset(columns)
    min_ratio = Fraction(str(min_share))
    sizes = range(1, len(columns) + 1)
    candidates = {
        frozenset(subset) for size in sizes for subset in combinations(columns, size)
    }
    batch = {subset for subset in candidates if len(subset) >= len(columns) - 1}
    counts: dict[ColumnSet, int] = {}
    superkeys: set[ColumnSet] = set()
    distinct_df = materialize(df.select(*cols(columns)).distinct())
    while batch:
        counts |= _count_subsets(distinct_df, columns, batch)
        for subset in batch:
            if counts[subset] >= max(1, min_ratio * counts[all_columns]):
                superkeys.add(subset)
                candidates -= {other for other in candidates if other >= subset}
            else:
                candidates -= {other for other in candidates if other <= subset}
        batch = _minimal_subsets(candidates)

    results = [
        (",".join(_order_columns(subset, columns)), counts[subset], counts[all_columns])
        for subset in _minimal_subsets(superkeys)
    ]
    return create_local_df(
        df.sparkSession,
        sorted(results),
        "key_columns STRING, n_keys BIGINT, n_distinct_rows BIGINT",
    )


def _count_subsets(
    df: DataFrame, columns: Sequence[str], subsets: Collection[ColumnSet]
) -> dict[ColumnSet, int]:
    """Compute the exact distinct count of each column subset in one shuffle."""
    group_cols = _order_columns(frozenset().union(*subsets), columns)
    counts_by_grouping_id = dict(
        df.groupingSets(
            [cols(_order_columns(subset, group_cols)) for subset in subsets],
            *cols(group_cols),
        )
        .agg(grouping_id().alias("__subset"))
        .groupBy("__subset")
        .count()
        .collect()
    )

    def get_grouping_id(subset: ColumnSet) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in subset
        )

    return {
        subset: counts_by_grouping_id.get(get_grouping_id(subset), 0)
        for subset in subsets
    }


def _order_columns(subset: ColumnSet, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in subset]


def _minimal_subsets(subsets: Collection[ColumnSet]) -> set[ColumnSet]:
    return {
        subset for subset in subsets if not any(other < subset for other in subsets)
    }
