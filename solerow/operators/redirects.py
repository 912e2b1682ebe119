"""Resolve chains of merged duplicate ids to their final survivor ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, count_if, lit, when

from solerow.functions.columns import col
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import keep_latest
from solerow.sources.workspace import IterationCheckpointer
from solerow.validation import require_comparable

MAX_BROADCAST_POINTERS = 250_000
JUMPS_PER_BROADCAST = 5


def resolve_redirects(
    merges: DataFrame, from_col: str, to_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Map each ``retired_id`` to its final ``survivor_id``, with ``n_hops`` and ``is_cyclic``.

    An id's latest merge defines its redirect; self-merges and merges with a null id are ignored.
    An id that is part of a cycle or leads into one has no survivor. Runs eagerly.

    Uses pointer jumping: each iteration at least doubles the distance a pointer spans, so a chain
    of a million merges takes about twenty iterations. Each iteration resolves at least one of any
    remaining acyclic ids, so when one makes no progress, only the cyclic ids remain.
    """
    require_comparable(merges, ids=[from_col, to_col], order_by=order_by)
    redirects = keep_latest(
        merges.filter(col(from_col) != col(to_col)), [from_col], order_by
    )
    checkpointer = IterationCheckpointer()
    pointers, metrics = checkpointer.store(
        redirects.select(
            col(from_col).alias("retired_id"),
            col(to_col).alias("target"),
            lit(1).cast("long").alias("n_hops"),
            lit(False).alias("settled"),
        ),
        n_pointers=count("*"),
    )
    n_pointers = metrics["n_pointers"]
    is_resolved = F.col("settled")
    n_unresolved = n_pointers
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        if n_pointers <= MAX_BROADCAST_POINTERS:
            advanced_pointers = _jump_by_broadcast(pointers)
        else:
            advanced_pointers = _jump_by_shuffle(pointers, n_unresolved)
        pointers, metrics = checkpointer.store(
            advanced_pointers, n_open=count_if(~is_resolved)
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = metrics["n_open"]
    return pointers.select(
        "retired_id",
        when(is_resolved, F.col("target")).alias("survivor_id"),
        when(is_resolved, F.col("n_hops")).alias("n_hops"),
        (~is_resolved).alias("is_cyclic"),
    )


def remap_to_survivors(
    df: DataFrame,
    column: str,
    redirects: DataFrame,
    spread_by: Sequence[str] = (),
    resembles: DataFrame | None = None,
) -> DataFrame:
    """Replace retired ids in ``column`` with survivor ids, without dropping or duplicating rows.

    ``redirects`` is the output of ``resolve_redirects``. Null, unmerged and cyclic ids are left
    unchanged. If ``df`` is expensive to compute, pass a similarly distributed table as
    ``resembles`` for hot key detection.
    """
    require_comparable(df, column=[column])
    survivors = redirects.filter(~F.col("is_cyclic")).select(
        F.col("retired_id").alias(column), F.col("survivor_id").alias("__survivor")
    )
    return (
        HotKeys.find(df if resembles is None else resembles, [column])
        .lookup(df, survivors, "left", spread_by)
        .withColumn(column, coalesce("__survivor", col(column)))
        .drop("__survivor")
    )


def _jump_by_shuffle(pointers: DataFrame, n_open: int) -> DataFrame:
    """Advance unresolved pointers once, redetecting hot keys as the skew shifts each iteration."""
    unresolved = pointers.filter("NOT settled")
    hot_keys = HotKeys.find(unresolved, ["target"], n_open)
    joined = hot_keys.lookup(
        unresolved, _next_hop_pointers(pointers), "left", spread_by=["retired_id"]
    )
    return pointers.filter("settled").unionByName(_advance_pointers(joined))


def _jump_by_broadcast(pointers: DataFrame) -> DataFrame:
    """Advance pointers several times in one stage using broadcast joins.

    Resolved pointers are unchanged because their targets have no outgoing pointer.
    """
    next_hops = broadcast(_next_hop_pointers(pointers))
    for _ in range(JUMPS_PER_BROADCAST):
        pointers = _advance_pointers(pointers.join(next_hops, "target", "left"))
    return pointers


def _next_hop_pointers(pointers: DataFrame) -> DataFrame:
    return pointers.selectExpr(
        "retired_id AS target", "struct(target, n_hops, settled) AS onward"
    )


def _advance_pointers(joined: DataFrame) -> DataFrame:
    """Advance each pointer to its target's target, or mark it resolved if there is none."""
    return joined.selectExpr(
        "retired_id",
        "coalesce(onward.target, target) AS target",
        "n_hops + coalesce(onward.n_hops, 0) AS n_hops",
        "coalesce(onward.settled, true) AS settled",
    )
