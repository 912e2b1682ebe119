"""Tests for the built-in jobs on sample data, against reference results and held-out labels."""

import base64
import hashlib
import math
import zlib
from itertools import accumulate

import numpy as np
import pytest

from solerow.llm import jobs
from solerow.llm.catalog import read_table
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import reference_token_ids


@pytest.fixture(scope="module")
def documents(spark, sample_dir) -> list[tuple]:
    return sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_toxicity_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir)
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    # Some offensive words in this sample also occur in clean documents, so errors are unavoidable.
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.95


def test_repeated_substrings(spark, sample_dir, documents):
    expected = [
        (doc_id, n_bytes, n_bytes - len(remaining), len(removed), sha256(remaining))
        for doc_id, n_bytes, removed, remaining in models.reference_substring_dedup(
            documents, 200
        )
    ]
    assert_same_rows(jobs.repeated_substrings(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, documents):
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(result_df, models.reference_components(documents, 4, 85))


def test_packed_pieces(spark, sample_dir, documents):
    ids = {
        doc_id: reference_token_ids(text, "word_bpe_49k.json")
        for doc_id, text in documents
    }
    position = 0
    for piece in (
        jobs.packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        position += piece.length
    assert position == sum(map(len, ids.values()))


def test_archived_pages(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(read_table(spark, sample_dir, "pages").collect()):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields))
        first_id_by_html.setdefault(html, page_id)
    assert_same_rows(jobs.archived_pages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "model", "kinds"),
    [
        (
            jobs.personal_data_report,
            models.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
        (jobs.secrets_report, models.secret_spans, ["assign", "access", "hex"]),
    ],
)
def test_span_reports(spark, sample_dir, documents, job, model, kinds):
    report = job(spark, sample_dir).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(report, documents, strict=True):
        spans = model(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in kinds
        )
        assert (row.doc_id, row.base_sha256) == (
            doc_id,
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_contamination_report(spark, sample_dir, documents):
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in models.reference_contamination(
            documents, items
        )
    ]
    assert_same_rows(jobs.contamination_report(spark, sample_dir), expected)


def test_stored_token_ids(spark, sample_dir, documents):
    ids = [reference_token_ids(text) for _, text in documents]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        [doc_id for doc_id, _ in documents], offsets, map(len, ids), map(crc32, ids)
    )
    assert_same_rows(jobs.stored_token_ids(spark, sample_dir), expected)


def test_nearest_vectors(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert_same_rows(
        jobs.nearest_vectors(spark, sample_dir),
        models.reference_top_k(queries, vectors, 5),
    )
