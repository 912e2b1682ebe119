"""Predefined jobs that run each operator on a full table in a data folder.

Jobs return compact reports, with checksums instead of full texts and token ids.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from solerow.llm.catalog import read_table, tokenizer_file
from solerow.llm.decontamination import Benchmark, find_contamination
from solerow.llm.identifiers import SEED_KINDS
from solerow.llm.near_duplicates import jaccard_components
from solerow.llm.packing import pack_documents
from solerow.llm.personal_data import find_personal_data
from solerow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from solerow.llm.spans import filter_spans_by_kind, format_spans
from solerow.llm.substrings import remove_repeated_substrings
from solerow.llm.token_store import write_token_store
from solerow.llm.tokenizing import TextEncoder
from solerow.llm.top_k import quantize, top_k_inner_product
from solerow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from solerow.llm.warc import measure_payloads, write_archive
from solerow.sources.folders import Location
from solerow.sources.workspace import new_work_folder

END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096


def build_packing_encoder(spark: SparkSession) -> TextEncoder:
    """Build the tokenizer used to pack training sequences."""
    return TextEncoder(spark, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, and locate its offending sentences."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), build_toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "offending")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and report each segment's position."""
    docs = read_table(spark, sf_dir, "documents")
    segments = pack_documents(docs, build_packing_encoder(spark), SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write all pages as WARC files, and read every record back through the capture index."""
    pages = read_table(spark, sf_dir, "pages")
    folder = folder or new_work_folder(spark, "web-archive")
    archive = write_archive(pages, folder, captured_at=datetime.now(timezone.utc))
    records = measure_payloads(archive.fetch(pages).drop("url"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the personal data in each document, detected by pattern or context."""
    return _build_span_report(
        find_personal_data(read_table(spark, sf_dir, "documents")), SEED_KINDS
    )


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials in each document, detected by pattern or entropy."""
    detections = find_secrets(read_table(spark, sf_dir, "documents"))
    return _build_span_report(detections, [pattern.kind for pattern in SECRET_PATTERNS])


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a ten-word match with a benchmark item."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"), window_words=10)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_table(spark, sf_dir, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(
    spark: SparkSession, sf_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write all documents as token shards, and read each back through the perfect hash index."""
    docs = read_table(spark, sf_dir, "documents")
    encoder = TextEncoder(spark, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    store = write_token_store(
        docs, folder or new_work_folder(spark, "token-store"), encoder
    )
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by inner product."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return top_k_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


JOBS = (
    toxicity_scores,
    repeated_substrings,
    near_duplicate_groups,
    packed_pieces,
    archived_pages,
    personal_data_report,
    secrets_report,
    contamination_report,
    stored_token_ids,
    nearest_vectors,
)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a checksum of the pattern-matched spans, plus the list of all spans."""
    spans = col("spans")
    return detections.select(
        "doc_id",
        *[
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
