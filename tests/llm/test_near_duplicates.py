"""Tests for the count-vector R-tree and the Jaccard similarity join built on it."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from solerow.llm import near_duplicates
from solerow.llm.count_tree import (
    CountTree,
    count_vectors,
    is_similar,
    find_spanning_edges,
)
from solerow.llm.near_duplicates import drop_near_duplicates, jaccard_components
from solerow.llm.shingles import prefix_blocks, shingle_set
from tests.comparison import assert_same_rows, values
from tests.llm import models
from tests.llm.corpora import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def generate_near_duplicate(
    seed: object, n_words: int, rng: random.Random, max_edits: int
) -> str:
    words = generate_words(seed, n_words)
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng.randrange(3), rng.randint(0, 1)
        )
    return " ".join(words)


def test_tree_returns_exactly_the_points_within_the_overlap_bound():
    rng, threshold = random.Random(1), Fraction(4, 5)
    shingle_sets = [
        shingle_set(generate_near_duplicate(n % 9, 80, rng, 5).encode(), 3)
        for n in range(700)
    ]
    points = count_vectors(shingle_sets)
    tree = CountTree(points)
    for point in points[::23]:
        overlap_bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            is_similar(overlap_bounds, point.sum(), points.sum(axis=1), threshold)
        )
        assert sorted(tree.search(point, threshold)) == expected.tolist()
        assert len(expected) < len(shingle_sets) / 8


def test_dense_cluster_produces_spanning_tree():
    shingle_sets = [
        shingle_set(f"{generate_text(1, 90)} {n}".encode(), 5) for n in range(300)
    ]
    all_true = [True] * len(shingle_sets)
    assert (
        len(
            list(
                find_spanning_edges(
                    shingle_sets, range(300), all_true, all_true, Fraction(4, 5)
                )
            )
        )
        == 299
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(corpus):
    words = generate_words(1, 24)
    docs = corpus([" ".join(words[:count]) for count in (14, 17, 20, 23)])
    result_df = jaccard_components(docs, shingle_words=1, threshold=0.85)
    assert_same_rows(result_df, [(0, 14, 0), (1, 17, 1), (2, 20, 1), (3, 23, 1)])


@pytest.mark.parametrize(
    ("width", "percent", "sets_per_tile"), [(4, 85, 2000), (5, 80, 9)]
)
@pytest.mark.usefixtures("split_keys")
def test_edge_case_corpus_matches_reference(corpus, width, percent, sets_per_tile):
    rng = random.Random(width)
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "É a",
        "é a",
        "one two",
    ]
    texts += [generate_text("long", 20_000), generate_text("long", 19_000)]
    texts += [generate_near_duplicate("hot", 110, rng, 5) for _ in range(300)]
    texts += [
        generate_near_duplicate(n % 40, 20 + 3 * (n % 40), rng, 3) for n in range(200)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 30)}" for n in range(200)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -50),
        (None, generate_text("hot", 110)),
        (900, generate_text(8, 44)),
    ]
    rows += [
        (900, generate_text(9, 47)),
        (901, generate_text("twice", 30)),
        (901, generate_text("twice", 30)),
    ]
    docs = with_conflicting_columns(corpus(rows))
    result_df = jaccard_components(docs, width, percent / 100, sets_per_tile)
    assert_same_rows(result_df, models.reference_components(rows, width, percent))


def test_shared_passage_alone_produces_no_candidates(corpus):
    docs = corpus(
        [f"{generate_text('passage', 60)} {generate_text(n, 40)}" for n in range(400)]
    )
    texts = docs.select("doc_id", col("text").cast("binary"))
    assert prefix_blocks(texts, 5, Fraction(4, 5), n_shingles=400 * 96).count() == 0


def test_dense_cluster_needs_no_cross_tile_join(corpus, monkeypatch):
    original_across_tiles = near_duplicates._across_tiles
    cross_tile_results = []

    def spy(*tables):
        cross_tile_results.append(original_across_tiles(*tables))
        return cross_tile_results[-1]

    monkeypatch.setattr(near_duplicates, "_across_tiles", spy)
    unique_suffixes = [
        " ".join(f"w{n}x{k}" for k in range(1 + n % 40)) for n in range(400)
    ]
    rows = [
        (n, f"{generate_text('form', 100)} {suffix}")
        for n, suffix in enumerate(unique_suffixes)
    ]
    result_df = jaccard_components(corpus(rows), sets_per_tile=20)
    assert_same_rows(result_df, models.reference_components(rows, 5, 80))
    assert cross_tile_results[0].isEmpty()


def test_keeps_one_document_per_cluster(corpus):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (7, text),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(corpus([*rows, (None, text)]))
    )
    assert values(deduplicated_df, "doc_id") == [3, 8, 9, None]
    assert conflicting_columns_preserved(deduplicated_df)


def test_bloom_filter_false_positives_are_not_dropped(corpus, monkeypatch):
    monkeypatch.setattr("solerow.llm.joins.SCREEN_WORDS", 1)
    rows = [(i, generate_text(i % 50, 20)) for i in range(300)] + [
        (None, "a"),
        (None, "b"),
    ]
    assert values(drop_near_duplicates(corpus(rows)), "doc_id") == [
        *range(50),
        None,
        None,
    ]


@pytest.mark.parametrize("texts", [[], [None, " "], ["alone"]])
def test_corpus_without_candidate_pairs(corpus, texts):
    expected = models.reference_components([*enumerate(texts)], 5, 80)
    assert_same_rows(jaccard_components(corpus(texts)), expected)
