"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
Each dimension is a list of (row, value), scanned in descending order of magnitude. The next value
bounds the magnitude of all unread values, so one sequential scan gives lower and upper score bounds
for a whole block of queries, regardless of the signs of their weights.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from solerow.functions.columns import col
from solerow.llm.tasks import prepare_workers
from solerow.session import get_shuffle_partitions
from solerow.sources.workspace import materialize_with_metrics
from solerow.validation import require_columns

COMPONENTS_PER_BLOCK = 1 << 20
BOUNDS_PER_CHUNK = 1 << 18
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    df: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Rows are dropped if the vector is null or contains a null or non-finite component.
    """
    require_columns(df, id_col=[id_col], vector_col=[vector_col])
    vector = col(vector_col).cast("array<double>")
    return df.filter(forall(vector, lambda x: F.abs(x) < float("inf"))).select(
        col(id_col).cast("long").alias("vec_id"),
        transform(vector, lambda x: floor(x * scale)).alias("vector"),
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs use the schema that ``quantize`` returns. The output has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and ``exclude_self`` excludes
    the candidate with the query's id. Each query block is cogrouped with each candidate shard,
    both of about ``block_components`` components, so neither input has to fit in memory.

    Rows with a null id are dropped, and ids are deduplicated by keeping the smallest vector. Short
    or empty vectors are zero-padded. Scores are clipped to the signed 64-bit range. If there are
    fewer than ``k`` candidates, all are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries, n_blocks = _materialize_vectors(queries, block_components)
    candidates, n_shards = _materialize_vectors(candidates, block_components)
    # Split both sides by the same factor to use all shuffle partitions with minimal replication.
    split_factor = max(isqrt(get_shuffle_partitions(spark) // (n_blocks * n_shards)), 1)
    n_blocks = n_blocks * split_factor
    n_shards = n_shards * split_factor

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k + exclude_self)

    query_blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    candidate_shards = candidates.withColumn(
        "block", _explode_buckets(n_blocks)
    ).withColumn("shard", _hash_bucket(n_shards))
    matches = (
        query_blocks.groupBy("block", "shard")
        .cogroup(candidate_shards.groupBy("block", "shard"))
        .applyInArrow(search, "query_id LONG, vec_id LONG, score LONG")
    )
    if exclude_self:
        matches = matches.filter("query_id != vec_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class SortedLists:
    """One list per matrix dimension, sorted by descending magnitude and scanned sequentially."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._seen = np.zeros_like(vectors)
        self._unseen = np.ones_like(vectors)
        self.length, self.depth = len(vectors), 0

    def read_on(self) -> None:
        """Advance the scan of every list, using small steps at the start and near the end."""
        step = min(max(self.depth, self.length // 4), (self.length - self.depth) // 2)
        scan_range = slice(self.depth, self.depth + max(step, 1))
        np.put_along_axis(
            self._seen, self._rows[scan_range], self._values[scan_range], axis=0
        )
        np.put_along_axis(self._unseen, self._rows[scan_range], 0, axis=0)
        self.depth = scan_range.stop

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current lower and upper score bounds for each (query, row) pair."""
        partial_scores = queries @ self._seen.T
        if self.depth == self.length:
            return partial_scores, partial_scores
        max_residual = np.abs(queries * self._values[self.depth]) @ self._unseen.T
        return partial_scores - max_residual, partial_scores + max_residual

    def resolve(self, queries: np.ndarray, top_rows: np.ndarray) -> np.ndarray:
        """Compute exact scores for ``top_rows`` only, in one pass over the unread entries."""
        rows = self._rows[self.depth :]
        values = self._values[self.depth :]
        is_top_row = np.isin(rows, top_rows)
        self._seen[rows[is_top_row], np.nonzero(is_top_row)[1]] = values[is_top_row]
        return np.stack(
            [(queries * self._seen[indices]).sum(axis=1) for indices in top_rows.T],
            axis=1,
        )


def find_top_k_rows(lists: SortedLists, queries: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` row indices, scanning until the bounds exclude all others."""
    n_rows = lists.length
    # Encode the row index in the bounds to make them distinct and break ties by lowest index.
    tie_break = np.arange(n_rows)[::-1].astype(queries.dtype)
    top_rows = np.empty((len(queries), k), np.intp)
    is_pending = np.ones(len(queries), bool)
    while is_pending.any():
        lists.read_on()
        pending = np.flatnonzero(is_pending)
        for chunk in np.array_split(
            pending, -(-len(pending) * n_rows // BOUNDS_PER_CHUNK)
        ):
            lower, upper = (
                bound * n_rows + tie_break for bound in lists.bounds(queries[chunk])
            )
            may_qualify = (
                upper >= np.partition(lower, n_rows - k, axis=1)[:, [n_rows - k]]
            )
            is_done = may_qualify.sum(axis=1) == k
            top_rows[chunk[is_done]] = np.nonzero(may_qualify[is_done])[1].reshape(
                -1, k
            )
            is_pending[chunk[is_done]] = False
    return top_rows


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return MATCH_SCHEMA.empty_table()
    shard, k = shard.sort_by("vec_id"), min(k, len(shard))
    matrix = _to_exact_matrix(
        pa.concat_arrays(block["vector"].chunks + shard["vector"].chunks)
    )
    queries = matrix[: len(block)]
    lists = SortedLists(matrix[len(block) :])
    top_rows = find_top_k_rows(lists, queries, k)
    scores = np.clip(lists.resolve(queries, top_rows), -(2**63), 2**63 - 1).astype(
        np.int64
    )
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    return pa.table(
        [np.repeat(query_ids, k), vec_ids[top_rows].ravel(), scores.ravel()],
        MATCH_SCHEMA,
    )


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix of doubles if all bounds stay exact, else of Python integers."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    magnitude_bound = max(int(matrix.max()), -int(matrix.min())) + 1
    return matrix.astype(
        np.float64 if magnitude_bound**2 * matrix.size < 2**53 else object
    )


def _materialize_vectors(
    vectors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and return the materialized result with its block count."""
    by_id = vectors.dropna(subset=["vec_id", "vector"]).groupBy("vec_id")
    deduplicated, metrics = materialize_with_metrics(
        by_id.agg(F.min("vector").alias("vector")), components=F.sum(size("vector") + 1)
    )
    return deduplicated, -(-(metrics["components"] or 1) // block_components)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))
