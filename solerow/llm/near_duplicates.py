"""An exact Jaccard self-join on word shingles, reported as connected components.

Identical sets are deduplicated, the rest are partitioned so that similar sets always share a block,
and each block is joined using a count-vector R-tree. Tasks emit only edges that merge components,
so the output stays linear regardless of the size of a duplicate cluster.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from solerow.functions.columns import col, quote
from solerow.llm.corpus import ROW_KEY, compress_texts, select_keyed_texts
from solerow.llm.count_tree import find_spanning_edges
from solerow.llm.joins import (
    MIN_SLICE_ROWS,
    KeyBloomFilter,
    detect_hot_keys,
    salted_lookup_join,
)
from solerow.llm.shingles import prefix_blocks, shingle_set
from solerow.llm.tasks import Rows, map_rows
from solerow.operators.clusters import connect
from solerow.session import get_shuffle_partitions
from solerow.sources.workspace import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

SETS_PER_TILE = 2_000
# When sizing tiles, a set counts as one extra set per this many shingles.
SHINGLES_PER_SET = 500
CELL_KEY = ["block", "deal", "tile"]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_tile: int = SETS_PER_TILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id).

    Two documents share an edge if the exact Jaccard similarity of their ``shingle_set`` is at least
    ``threshold``; components are the transitive closure of these edges. Shingles are compared by
    64-bit hashes. No task holds more than about two tiles of ``sets_per_tile`` sets.

    Null or blank text has no shingles and no edges. Rows with the same id form one node with the
    edges of all their texts. A row with a null id has no edges and a null component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    digests, metrics = materialize_with_metrics(
        map_rows(
            texts.select("doc_id", *ROW_KEY, "text"),
            partial(_digest_shingle_sets, shingle_words),
            "doc_id LONG, id LONG, tag LONG, n_shingles LONG, content BINARY",
        ),
        n_rows=count("*"),
        n_shingles=F.sum("n_shingles"),
    )
    sets = digests.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = detect_hot_keys(sets, ["content"], metrics["n_rows"]).attach(
        sets, "first", F.min("id"), ["id"]
    )
    duplicate_edges = sets.filter("id != first").selectExpr(
        "id AS high", "first AS low"
    )

    texts = texts.filter("doc_id IS NOT NULL").select(*ROW_KEY, "text")
    blocks = prefix_blocks(
        texts.drop("tag"), shingle_words, min_similarity, metrics["n_shingles"] or 0
    )
    members, max_tiles = _select_block_candidates(
        blocks, sets.filter("id = first"), sets_per_tile
    )
    packed = materialize(compress_texts(texts).join(members, ROW_KEY, "left_semi"))
    find_edges = partial(_links, packed, shingle_words, min_similarity)
    find_roots = partial(connect, min_slice_rows=MIN_SLICE_ROWS)
    roots = find_roots(duplicate_edges.union(find_edges(_self_join_tiles(members))))
    if max_tiles > 1:
        cross_edges, n_cross_edges = materialize_and_count(
            find_edges(_across_tiles(members, roots))
        )
        roots = find_roots(roots.union(cross_edges)) if n_cross_edges else roots

    with_roots = digests.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the lowest id in each component from ``jaccard_components``.

    If several rows share that id, keep one whose text sorts first. All rows with a null id are
    kept. Only the texts of rows that might be dropped are shuffled for this step.
    """
    components = jaccard_components(docs, id_col=id_col, text_col=text_col, **options)
    id_counts = components.groupBy("doc_id", "component_id").agg(
        count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_counts.filter("doc_id != component_id OR n_rows > 1")
    )
    candidates, passthrough = KeyBloomFilter(duplicate_ids, "doc_id").split(
        docs, col(id_col).cast("long")
    )
    ids_to_drop = duplicate_ids.filter("doc_id != component_id")
    doc_id = candidates[quote(id_col)]
    retained = candidates.join(
        ids_to_drop, doc_id == ids_to_drop["doc_id"], "left_anti"
    )
    rank = row_number().over(
        Window.partitionBy(doc_id).orderBy(col(text_col).asc_nulls_last())
    )
    ranked = retained.select(struct("*").alias("row"), rank.alias("rank"))
    return passthrough.union(ranked.filter("rank = 1").select("row.*"))


def _digest_shingle_sets(shingle_words: int, rows: Rows) -> Rows:
    for *key_values, text in rows:
        shingles = shingle_set(text, shingle_words)
        yield *key_values, len(shingles), blake2b(shingles, digest_size=16).digest()


def _select_block_candidates(
    blocks: DataFrame, sets: DataFrame, sets_per_tile: int
) -> tuple[DataFrame, int]:
    """Return the distinct sets that may match within their block, and the maximum tiles per block.

    The smaller set of a similar pair has a ``reach`` of at least its own size, so only such sets
    are ``indexed``. The set with the largest ``reach`` is the block's ``centre``.
    """
    load = least((1 + F.col("n_shingles") / SHINGLES_PER_SET) / sets_per_tile, lit(1.0))
    assignments, n_assignments = materialize_and_count(
        blocks.join(sets.select(*ROW_KEY, "n_shingles"), ["id", "n_shingles"])
        .distinct()
        .withColumn("load", load.cast("decimal(10,9)"))
    )
    block_aggs = {
        "n_sets": count("*"),
        "n_smallest": F.min("n_shingles"),
        "centre": F.max(struct("reach", "id")),
        "block_load": F.sum("load"),
    }
    members, metrics = materialize_with_metrics(
        detect_hot_keys(assignments, ["block"], n_assignments)
        .attach_all(assignments, block_aggs, spread_by=["id"])
        .filter("n_sets > 1 AND reach >= n_smallest AND n_shingles <= centre.reach")
        .selectExpr(
            "block",
            *ROW_KEY,
            "load",
            "reach >= n_shingles AS indexed",
            "id = centre.id AS is_centre",
            "int(ceil(block_load)) AS n_tiles",
        ),
        most_tiles=F.max("n_tiles"),
    )
    return members, metrics["most_tiles"] or 0


def _self_join_tiles(members: DataFrame) -> DataFrame:
    """Assign sets to tiles for the per-tile self-join.

    The block's centre is replicated to every tile, which connects a dense cluster across tiles.
    """
    all_tiles = sequence(lit(0), F.col("n_tiles") - 1)
    tiles = when(F.col("is_centre"), all_tiles).otherwise(
        array(_hash_bucket("n_tiles"))
    )
    cell_columns = {"deal": lit(0), "component": F.col("id"), "probing": lit(True)}
    return members.withColumn("tile", explode(tiles)).withColumns(cell_columns)


def _across_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build cross-tile join cells: sets outside a block's largest component probe all its tiles."""
    labelled, n_labelled = materialize_and_count(
        members.filter("n_tiles > 1")
        .join(roots.toDF("id", "root"), "id", "left")
        .withColumn("component", coalesce("root", "id"))
    )
    largest_components = (
        labelled.groupBy("block", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("block")
        .agg(
            F.max(struct("load", "component"))["component"].alias("main"),
            ceil(F.sum("load") - F.max("load")).cast("int").alias("n_deals"),
        )
    )
    rows = salted_lookup_join(
        labelled,
        largest_components.filter("n_deals > 0"),
        ["block"],
        ["id"],
        n_rows=n_labelled,
    )
    build_side = rows.withColumn(
        "deal", _explode_buckets(F.col("n_deals"))
    ).withColumns(
        {"tile": _hash_bucket("n_tiles"), "indexed": lit(True), "probing": lit(False)}
    )
    probe_side = rows.filter("component != main").withColumn(
        "tile", _explode_buckets(F.col("n_tiles"))
    )
    probe_columns = {
        "deal": _hash_bucket("n_deals"),
        "indexed": lit(False),
        "probing": lit(True),
    }
    return build_side.unionByName(probe_side.withColumns(probe_columns))


def _links(
    packed: DataFrame, width: int, threshold: Fraction, cells: DataFrame
) -> DataFrame:
    """Find the edges in each cell: one tile of a block and one bucket of probe sets (``deal``)."""

    def join_cells(rows: Rows) -> Rows:
        decompressor = zstandard.ZstdDecompressor()
        for _, cell in groupby(rows, key=itemgetter(0, 1, 2)):
            *_, components, indexed, probing, texts = zip(*cell)
            sets = [shingle_set(decompressor.decompress(text), width) for text in texts]
            yield from find_spanning_edges(
                sets, components, indexed, probing, threshold
            )

    rows = cells.join(packed, ROW_KEY).select(
        *CELL_KEY, "component", "indexed", "probing", "packed"
    )
    by_cell = rows.repartition(get_shuffle_partitions(rows.sparkSession), *CELL_KEY)
    return map_rows(
        by_cell.sortWithinPartitions(*CELL_KEY), join_cells, "high LONG, low LONG"
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("block", *ROW_KEY), F.col(n_buckets_col)).cast("int")


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))
