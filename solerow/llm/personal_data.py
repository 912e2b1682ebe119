"""Detect personal data (PII) by known formats, then bootstrap from the contexts of those matches.

Emails, IP addresses, card numbers and phone numbers are the seeds. A mention's context patterns are
the unigram and bigram before it. A pattern is scored by the fraction of its corpus occurrences that
precede a trusted value, and a value by the confidence of its patterns. Alternating the two steps,
as in Agichtein and Gravano, "Snowball" (2000), discovers identifiers with no known format.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    collect_set,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    product,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from solerow.functions.columns import col
from solerow.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    sanitize_text,
)
from solerow.llm.identifiers import (
    ADJACENT_KIND_PREFIX,
    WORD_CHARACTERS,
    find_known_spans,
    find_mentions,
)
from solerow.llm.joins import (
    KeyBloomFilter,
    detect_hot_keys,
    salted_lookup_join,
    unused_name,
)
from solerow.llm.spans import SPANS_TYPE, filter_spans_by_kind
from solerow.llm.tasks import Rows, map_rows
from solerow.sources.workspace import materialize, materialize_and_count

DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating trust scores from the seed values.

    A pattern needs ``min_support`` distinct trusted values and ``min_confidence`` to be accepted.
    Trust is multiplied by ``decay`` per hop from the seeds, for at most ``max_steps`` iterations.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    decay: float = 0.95
    max_steps: int = 4


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, exclusive ``end``).

    Seed spans are always reported and may overlap across kinds. A number that directly adjoins
    another has a kind such as ``adjoining_card``. A discovered value has the kind ``identifier``
    and is reported at every occurrence, even outside its context pattern. Spans are ordered by
    start, then by kind. Intermediate tables store only hashes, never the raw values.

    A null or empty text has no spans. Every row gets the spans of its own text, even if its id is
    null or duplicated. Duplicate texts do not increase a pattern's support.
    """
    row_spans = _find_spans_by_row(
        select_keyed_texts(docs, id_col, text_col), bootstrap
    )
    return row_spans.select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    All rows are returned. Overlapping spans share one placeholder. Texts without spans, including
    nulls, are unchanged. If given, the character count in ``length_col`` is updated for redacted rows.
    """
    row_spans = _find_spans_by_row(
        select_keyed_texts(docs, id_col, text_col), bootstrap
    )
    spans_col = unused_name("spans")
    discovered = row_spans.select(
        *ROW_KEY, filter_spans_by_kind(F.col("spans"), DISCOVERED_KIND).alias(spans_col)
    )
    span_lookup = materialize(discovered.filter(size(spans_col) > 0).distinct())

    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [_redact(text or "", spans or []) for text, spans in pairs], pa.string()
        )

    # The UDF re-detects seed spans, so only the few discovered spans need to be joined.
    text = col(text_col)
    redacted = arrow_udf(redact_texts, "string")(
        _prefilter_text(sanitize_text(text)), col(spans_col)
    )
    updates = {text_col: coalesce(redacted, text)}
    if length_col:
        updates[length_col] = coalesce(length(redacted), col(length_col))
    return (
        join_on_row_key(docs, id_col, text_col, span_lookup, "left")
        .withColumns(updates)
        .drop(spans_col)
    )


def _find_spans_by_row(texts: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    row_mentions = _find_mentions_by_row(texts)
    mentions = row_mentions.select(*ROW_KEY, inline("mentions"))
    trusted = _propagate_trust(
        *_build_pattern_graph(mentions, texts, bootstrap.min_support), bootstrap
    )
    candidates = mentions.filter("kind IS NULL").select(*ROW_KEY, "value")
    confirmed = (
        salted_lookup_join(
            candidates, trusted, ["value"], spread_by=["id"], how="left_semi"
        )
        .groupBy(ROW_KEY)
        .agg(collect_set("value").alias("confirmed"))
    )
    pii_mentions = F.filter(
        "mentions", lambda m: m.kind.isNotNull() | array_contains("confirmed", m.value)
    )
    spans = transform(
        pii_mentions,
        lambda m: struct(coalesce(m.kind, lit(DISCOVERED_KIND)), m.start, m.end),
    )
    joined = row_mentions.join(confirmed, ROW_KEY, "left")
    return joined.select("doc_id", *ROW_KEY, spans.cast(SPANS_TYPE).alias("spans"))


def _find_mentions_by_row(texts: DataFrame) -> DataFrame:
    """Extract each row's ``mentions``, with values and context patterns hashed."""

    def extract_mentions(rows: Rows) -> Rows:
        return ((*keys, find_mentions(text or "")) for *keys, text in rows)

    def hash_mention(mention: Column) -> Column:
        return struct(
            *[mention[name].alias(name) for name in ("kind", "start", "end")],
            xxhash64(mention.value).alias("value"),
            _pattern_hashes(lower(mention.far_word), lower(mention.near_word)).alias(
                "patterns"
            ),
        )

    raw_mentions = map_rows(
        texts.select("doc_id", *ROW_KEY, _prefilter_text(F.col("text"))),
        extract_mentions,
        "doc_id LONG, id LONG, tag LONG, mentions ARRAY<STRUCT<"
        "kind: STRING, start: INT, end: INT, value: STRING, far_word: STRING, near_word: STRING>>",
    )
    return materialize(
        raw_mentions.withColumn("mentions", transform("mentions", hash_mention))
    )


def _prefilter_text(text: Column) -> Column:
    """Null out texts that cannot match (no digit or ``@``) to avoid sending them to Python."""
    return when(text.rlike("[0-9@]"), text)


def _pattern_hashes(far_word: Column, near_word: Column) -> Column:
    """Return the unigram and bigram pattern hashes, with null where a word is missing."""
    return array(
        when(near_word != "", xxhash64(near_word)),
        when(far_word != "", xxhash64(far_word, near_word)),
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int
) -> tuple[DataFrame, int]:
    """Return the weighted edges from ``pattern`` to ``value``, and the edge count.

    An edge's ``share`` is the fraction of the pattern's occurrences that precede the value.
    """
    edges, n_edges = materialize_and_count(
        mentions.select(explode("patterns").alias("pattern"), "value", "kind")
        .filter("pattern IS NOT NULL")
        .groupBy("pattern", "value")
        .agg(count("*").alias("n"), (count("kind") > 0).alias("is_seed"))
    )
    patterns = materialize(
        edges.groupBy("pattern")
        .agg(count("*").alias("n_values"), F.sum("n").alias("n_mentions"))
        .filter(F.col("n_values") >= min_support)
    )
    totals = patterns.join(
        _count_occurrences(texts, patterns), "pattern", "left"
    ).selectExpr("pattern", "greatest(n_occurrences, n_mentions) + 1 AS total")
    edges_with_totals = salted_lookup_join(
        edges, totals, ["pattern"], spread_by=["value"], n_rows=n_edges
    )
    return materialize_and_count(
        edges_with_totals.selectExpr(
            "pattern", "value", "is_seed", "n / total AS share"
        )
    )


def _count_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus occurrences per pattern. The result may include Bloom filter false positives."""
    ngram_hashes = _pattern_hashes(get("words", F.col("at") - 1), F.col("word"))
    ngrams = (
        texts.select(split(lower("text"), f"[^{WORD_CHARACTERS}]+").alias("words"))
        .select("words", posexplode_outer("words").alias("at", "word"))
        .select(explode(ngram_hashes).alias("pattern"))
    )
    candidates, _ = KeyBloomFilter(patterns, "pattern").split(ngrams, F.col("pattern"))
    return candidates.groupBy("pattern").agg(count("*").alias("n_occurrences"))


def _propagate_trust(
    edges: DataFrame, n_edges: int, bootstrap: BootstrapConfig
) -> DataFrame:
    """Compute ``trust`` for each ``value`` that is a seed or follows an accepted pattern."""
    hot_values, hot_patterns = (
        detect_hot_keys(edges, [key], n_edges) for key in ("value", "pattern")
    )
    seeds = edges.filter("is_seed").select("value", lit(1.0).alias("trust"))
    trusted, n_trusted = materialize_and_count(seeds.distinct())
    confidence = F.round(F.sum(F.col("share") * F.col("trust")), 9)
    for _ in range(bootstrap.max_steps):
        accepted_patterns = (
            hot_values.lookup(edges, trusted, "inner", spread_by=["pattern"])
            .groupBy("pattern")
            .agg(confidence.alias("confidence"), count("*").alias("support"))
            .filter(F.col("confidence") >= bootstrap.min_confidence)
            .filter(F.col("support") >= bootstrap.min_support)
        )
        scored_values = (
            hot_patterns.lookup(edges, accepted_patterns, "inner", spread_by=["value"])
            .groupBy("value")
            .agg(
                (bootstrap.decay * (1 - product(1 - F.col("confidence")))).alias(
                    "trust"
                )
            )
        )
        prev_n_trusted = n_trusted
        trusted, n_trusted = materialize_and_count(
            seeds.union(scored_values)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        if n_trusted == prev_n_trusted:
            break
    return trusted


def _redact(text: str, discovered: list[dict]) -> str | None:
    """Replace seed and discovered spans with placeholders. Return None if there are no spans."""
    spans = find_known_spans(text) + [
        (span["kind"], span["start"], span["end"]) for span in discovered
    ]
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [
                text[cursor:start],
                f"<{kind.removeprefix(ADJACENT_KIND_PREFIX).upper()}>",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
