"""Tests for decontamination using a prefix-filtered join of documents and benchmark n-grams."""

import random

import pytest

from solerow.llm.decontamination import Benchmark, drop_contaminated, find_contamination
from solerow.llm.joins import SCREEN_WORDS
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("screen_words", [1, SCREEN_WORDS])
def test_edge_case_corpus_matches_reference(
    corpus, table, configure, monkeypatch, screen_words
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", screen_words)
    rng = random.Random(1)

    def make_random_text(n_words):
        return "".join(rng.choice("aAb") + rng.choice(" ,_\n") for _ in range(n_words))

    items = [
        *enumerate(make_random_text(n_words) for n_words in (7, 9, 10, 11, 15, 30))
    ]
    items += [
        (10, "Lone"),
        (11, "two wörds"),
        (12, None),
        (13, "?!"),
        (14, generate_text(1, 40)),
    ]
    items += [
        (15, generate_text(1, 12)),
        (15, generate_text(1, 12)),
        (None, "nameless item"),
    ]
    texts = [
        None,
        "",
        "LONE",
        "alone",
        "two-wörds",
        "two wÖrds",
        "two",
        "a nameless item",
    ]
    texts += [
        generate_text(1, 9),
        generate_text(2, 30_000) + " " + generate_text(1, 25),
    ]
    rows = [
        *enumerate(texts + [make_random_text(rng.randrange(60)) for _ in range(200)])
    ]
    rows += [(None, "lone"), (2, "LONE"), (2, "other")]
    result_df = find_contamination(
        with_conflicting_columns(corpus(rows)), Benchmark(table(items, ITEM_SCHEMA))
    )
    assert_same_rows(result_df, models.reference_contamination(rows, items))


def test_lower_containment_threshold_tolerates_one_changed_word(corpus, table):
    item_words = generate_words(1, 10)

    def replace_words(positions):
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(item_words)
        )

    docs = corpus([replace_words(positions) for positions in ([], [0], [5], [3, 7])])
    items = table([(1, " ".join(item_words))], ITEM_SCHEMA)
    result_df = find_contamination(docs, Benchmark(items, containment=0.6)).select(
        "doc_id", "n_hit"
    )
    assert_same_rows(result_df, [(0, 10), (1, 10), (2, 10), (3, 0)])


def test_only_contaminated_rows_are_dropped(corpus, table):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 9)),
        (3, generate_text(1, 9)),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(
        corpus([*clean_rows, (3, generate_text(1, 10)), (None, generate_text(1, 20))])
    )
    result_df = drop_contaminated(
        docs, Benchmark(table([(1, generate_text(1, 30))], ITEM_SCHEMA))
    )
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)
    assert conflicting_columns_preserved(result_df)


def test_empty_tables(corpus, table):
    empty_benchmark = Benchmark(table([], ITEM_SCHEMA))
    assert_same_rows(
        find_contamination(corpus(["a b"]), empty_benchmark), [(0, 2, 0, [])]
    )
    assert (
        find_contamination(
            corpus([]), Benchmark(table([(1, "a")], ITEM_SCHEMA))
        ).collect()
        == []
    )
