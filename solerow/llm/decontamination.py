"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is represented by its word shingles and their offsets. The corpus
is scanned once to locate those shingles. A document that meets the containment threshold must have
one of the window's rarest shingles, so only those are joined; the rest verify the candidates.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from solerow.functions.columns import col
from solerow.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    sanitize_text,
)
from solerow.llm.joins import KeyBloomFilter, salted_lookup_join
from solerow.sources.workspace import materialize, materialize_with_metrics
from solerow.validation import require_columns

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Benchmark:
    """Sliding windows of ``window_words`` words over a table of evaluation items.

    A shorter item yields one window, and an item with no words or null text yields none. A window
    matches where a document has at least a ``containment`` fraction of its shingles at the same
    relative offsets; 1 requires an exact match. Shingles and windows are compared by 64-bit hashes.
    Duplicate items count once. Items with a null id are matched but omitted from ``item_ids``.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        containment: float = 1.0,
        id_col: str = "item_id",
        text_col: str = "text",
    ):
        require_columns(items, id_col=[id_col], text_col=[text_col])
        if window_words < 1 or not 0 < containment <= 1:
            raise ValueError(
                "window_words must be positive, and containment above 0 and at most 1"
            )
        words = F.col("words")
        width = least(size(words), lit(SHINGLE_WORDS))
        offsets = sequence(lit(0), size(words) - width)
        item_words = _words(sanitize_text(col(text_col)))
        window_starts = sequence(
            lit(1), greatest(size(words) - window_words + 1, lit(1))
        )
        windows, metrics = materialize_with_metrics(
            items.select(col(id_col).alias("item_id"), item_words.alias("words"))
            .filter(size(words) > 0)
            .withColumn("first", explode(window_starts))
            .withColumn("words", F.slice(words, "first", window_words))
            .select(
                "item_id",
                xxhash64(words).alias("window"),
                size(words).alias("length"),
                transform(
                    offsets, lambda offset: _shingle_hash(words, offset, width)
                ).alias("shingles"),
            ),
            widths=collect_set(least("length", lit(SHINGLE_WORDS))),
        )
        self.shingles = KeyBloomFilter(
            windows.select(explode("shingles").alias("shingle")), "shingle"
        )
        self.widths = sorted(metrics["widths"]) or [SHINGLE_WORDS]
        self.items = windows.select("window", "item_id").distinct()
        min_matches = ceil(
            size("shingles") * lit(containment).cast("decimal(7,6)")
        ).cast("int")
        self.windows = (
            windows.drop("item_id").distinct().withColumn("needed", min_matches)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for each row.

    ``n_hit`` counts the words covered by any matching window, and ``item_ids`` holds the sorted
    item ids of all matching windows. Only A to Z are lowercased, and words are split on
    non-alphanumeric ASCII characters.

    Null or empty text has no words. Each row is evaluated independently, even if its id is null
    or duplicated.
    """
    positions = _find_candidate_positions(
        select_keyed_texts(docs, id_col, text_col), benchmark
    )
    hits = _find_occurrences(positions, benchmark)
    doc_window = Window.partitionBy(ROW_KEY).orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    n_new_words = F.col("end") - greatest("start", F.max("end").over(preceding_window))
    hit_counts = (
        hits.withColumn("fresh", greatest(n_new_words, lit(0)))
        .groupBy(ROW_KEY)
        .agg(F.sum("fresh").alias("n_hit"))
    )
    matched_items = (
        salted_lookup_join(
            hits.select(*ROW_KEY, "window"),
            benchmark.items,
            ["window"],
            spread_by=["id"],
        )
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        positions.filter("opens_row")
        .join(hit_counts.join(matched_items, ROW_KEY), ROW_KEY, "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match any benchmark window."""
    hits = _find_occurrences(
        _find_candidate_positions(
            select_keyed_texts(docs, id_col, text_col), benchmark
        ),
        benchmark,
    )
    contaminated_keys = materialize(hits.select(ROW_KEY).distinct())
    return join_on_row_key(docs, id_col, text_col, contaminated_keys, "left_anti")


def _words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _shingle_hash(words: Column, offset: Column, width: Column) -> Column:
    return xxhash64(F.slice(words, offset + 1, width))


def _find_candidate_positions(texts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return Bloom filter hits (``is_known``) and one marker per input row (``opens_row``)."""
    shingles = (
        texts.withColumn("words", _words(F.col("text")))
        .select(
            "doc_id", *ROW_KEY, "words", posexplode_outer("words").alias("at", "word")
        )
        .withColumn("width", explode(lit(benchmark.widths)))
        .select(
            "doc_id",
            *ROW_KEY,
            size("words").alias("n_words"),
            "at",
            _shingle_hash(F.col("words"), F.col("at"), F.col("width")).alias("shingle"),
            expr(f"coalesce(at, 0) = 0 AND width = {benchmark.widths[0]}").alias(
                "opens_row"
            ),
        )
    )
    flagged = benchmark.shingles.mark(shingles, F.col("shingle"), "is_known")
    return materialize(flagged.filter("is_known OR opens_row"))


def _select_prefix_shingles(positions: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    frequencies = positions.groupBy("shingle").agg(count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        benchmark.windows.select("*", posexplode("shingles").alias("offset", "shingle"))
        .join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= size(shingles) - needed + 1 AND frequency IS NOT NULL")
    )


def _find_occurrences(positions: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each verified ``window`` match with its word range [``start``, ``end``)."""
    positions = positions.filter("is_known").select(
        *ROW_KEY, "n_words", "at", "shingle"
    )
    candidates = (
        salted_lookup_join(
            positions,
            _select_prefix_shingles(positions, benchmark),
            ["shingle"],
            spread_by=["id"],
        )
        .withColumn("start", F.col("at") - F.col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .selectExpr(
            *ROW_KEY, "window", "start", "start + length AS end", "needed", "shingles"
        )
        .distinct()
    )
    return materialize(
        candidates.select("*", posexplode("shingles").alias("offset", "shingle"))
        .withColumn("at", F.col("start") + F.col("offset"))
        .join(positions, [*ROW_KEY, "at", "shingle"], "left_semi")
        .groupBy(*ROW_KEY, "window", "start", "end", "needed")
        .agg(count("*").alias("contained"))
        .filter("contained >= needed")
        .select(*ROW_KEY, "window", "start", "end")
    )
