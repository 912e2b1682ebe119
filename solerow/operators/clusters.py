"""Cluster rows into connected components by exact matches on any of several keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_if,
    explode,
    least,
    when,
)

from solerow.errors import NotConvergedError
from solerow.functions.columns import col, cols
from solerow.operators.matching import id_if_null_key
from solerow.operators.skew import DEFAULT_MIN_SLICE_ROWS, HotKeys
from solerow.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_and_count,
)
from solerow.validation import require_comparable

MAX_PASSES = 64


def cluster_by_any_key(
    df: DataFrame, id_col: str, match_keys: Sequence[str], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each unique id with ``survivor_id`` (its cluster's minimum id) and ``cluster_size``.

    Two rows are linked if they share a value of any match key; nulls never match. To avoid
    generating all pairs, each value is represented by its minimum id, and only representatives
    that co-occur in a row are connected. Runs eagerly, and raises ``NotConvergedError`` rather
    than returning incomplete clusters.
    """
    require_comparable(df, id_col=[id_col], match_keys=match_keys)
    keys_df, n_rows = materialize_and_count(df.select(col(id_col), *cols(match_keys)))
    rows = materialize(_with_min_ids(keys_df, id_col, match_keys, n_rows))
    edges = rows.select(
        explode("__leaders").alias("high"), F.col("__anchor").alias("low")
    )
    roots = connect(edges, max_passes).toDF("__anchor", "__root")
    labelled = materialize(
        HotKeys.find(rows, ["__anchor"], n_rows)
        .lookup(rows, roots, "left", spread_by=[id_col])
        .select(col(id_col), coalesce("__root", "__anchor").alias("survivor_id"))
    )
    return HotKeys.find(labelled, ["survivor_id"], n_rows).attach(
        labelled, "cluster_size", count("*"), spread_by=[id_col]
    )


def connect(
    edges: DataFrame,
    max_passes: int = MAX_PASSES,
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> DataFrame:
    """Rewrite edges (``high``, ``low``) to map each node to its connected component's minimum.

    Minimum nodes get no row. Uses the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and each pass roughly
    halves the length of every path. High-degree nodes are split as in ``HotKeys.find``.
    """
    checkpointer = IterationCheckpointer()
    edges, metrics = checkpointer.store(
        edges.filter("high != low").distinct(), n_edges=count("*")
    )
    for _ in range(max_passes):
        hot_nodes = HotKeys.find(
            _symmetrize_edges(edges), ["node"], 2 * metrics["n_edges"], min_slice_rows
        )
        updated_edges = _small_star(_large_star(edges, hot_nodes), hot_nodes)
        edges, metrics = checkpointer.store(
            updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            n_edges=count("*"),
            n_moved=count_if("moved"),
        )
        if not metrics["n_moved"]:
            return edges.select("high", "low")
    raise NotConvergedError(f"clusters were still merging after {max_passes} passes")


def _with_min_ids(
    df: DataFrame, id_col: str, match_keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Return each id with its minimum id per match key (``__leaders``) and overall (``__anchor``)."""
    rows, min_ids = df, []
    for index, key in enumerate(match_keys):
        null_key_id = id_if_null_key(key, id_col)
        min_id_col = f"__leader_{index}"
        hot_keys = HotKeys.find(
            df.withColumn("__alone", null_key_id), [key, "__alone"], n_rows
        )
        rows = hot_keys.attach(
            rows.withColumn("__alone", null_key_id),
            min_id_col,
            F.min(col(id_col)),
            [id_col],
        )
        min_ids.append(when(col(key).isNotNull(), F.col(min_id_col)))
    min_id = least(col(id_col), *min_ids)
    return rows.select(
        col(id_col), array(*min_ids).alias("__leaders"), min_id.alias("__anchor")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        hot_nodes.attach(
            _symmetrize_edges(edges), "lowest", F.min("neighbour"), ["neighbour"]
        )
        .filter("neighbour > node")
        .selectExpr(
            "neighbour AS node",
            "least(node, lowest) AS neighbour",
            "lowest < node AS moved",
        )
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    return hot_nodes.attach(
        edges, "lowest", F.min("neighbour"), ["neighbour"]
    ).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS high",
        "lowest AS low",
        "moved OR neighbour != lowest AS moved",
    )
