"""Tests for prefiltering a corpus with a fixed-size Bloom filter and joining on the row key."""

import pytest
from pyspark.sql.functions import col, lit

from solerow.llm.corpus import ROW_KEY, join_on_row_key, select_keyed_texts
from solerow.llm.joins import SCREEN_WORDS, KeyBloomFilter
from solerow.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import conflicting_columns_preserved, with_conflicting_columns


@pytest.mark.parametrize(("keys_per_word", "most_passing"), [(1, 0.001), (10, 0.07)])
def test_no_false_negatives_and_low_false_positive_rate(
    spark, monkeypatch, keys_per_word, most_passing
):
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", 1_024)
    n_keys = 1_024 * keys_per_word
    n_absent_keys = 100_000
    bloom_filter = KeyBloomFilter(spark.range(-n_keys, 0), "id")
    candidates_df, rejected_df = bloom_filter.split(
        spark.range(-n_keys, n_absent_keys), col("id")
    )
    assert candidates_df.filter("id < 0").count() == n_keys
    assert (
        n_absent_keys - rejected_df.count()
        == candidates_df.count() - n_keys
        < most_passing * n_absent_keys
    )


def test_saturated_filter_avoids_shuffle_and_rejects_null_keys(
    spark, table, monkeypatch, capsys
):
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", 1)
    df = table([(5_000,), (None,)], "id BIGINT")
    flagged_df = KeyBloomFilter(spark.range(1_000), "id").mark(df, col("id"), "passes")
    assert_same_rows(flagged_df, [(5_000, True), (None, False)])
    flagged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("screen_words", [1, SCREEN_WORDS])
def test_joins_findings_only_to_matching_rows(
    corpus, configure, monkeypatch, screen_words
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", screen_words)
    rows = [(i, "found" if i % 2 else "plain") for i in range(200)]
    rows += [(1, "found"), (1, "plain"), (None, "found"), (None, None), (3, "")]
    docs = with_conflicting_columns(corpus(rows))
    matched_keys_df = (
        select_keyed_texts(docs, "doc_id", "text")
        .filter("text = 'found'")
        .select(ROW_KEY)
    )
    findings_df = materialize(matched_keys_df.distinct().withColumn("note", lit(7)))

    joined_df = join_on_row_key(docs, "doc_id", "text", findings_df, "left")
    expected = [(doc_id, text, 7 if text == "found" else None) for doc_id, text in rows]
    assert_same_rows(joined_df.select("doc_id", "text", "note"), expected)
    assert joined_df.columns == [
        *docs.columns,
        "note",
    ] and conflicting_columns_preserved(joined_df)
    unmatched_df = join_on_row_key(docs, "doc_id", "text", findings_df, "left_anti")
    assert_same_rows(
        unmatched_df.select("doc_id", "text"),
        [row for row in rows if row[1] != "found"],
    )
