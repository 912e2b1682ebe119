"""Tests for exact top-k inner-product search."""

import random

import numpy as np
import pytest

from solerow.llm.top_k import (
    SortedLists,
    find_top_k_rows,
    quantize,
    top_k_inner_product,
)
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def test_search_terminates_early_with_exact_scores():
    vectors = np.random.default_rng(1).integers(-3, 4, (1_000, 8)).astype(float)
    vectors[[10, 20], :7] = [[50] * 7, [-50] * 7]
    sorted_lists = SortedLists(vectors)
    queries = np.array([[1.0] * 8, [-2.0] * 8])
    top_indices = find_top_k_rows(sorted_lists, queries, 1)
    assert (
        top_indices.tolist() == [[10], [20]] and sorted_lists.depth <= len(vectors) / 4
    )
    assert sorted_lists.resolve(queries, top_indices).ravel().tolist() == [
        queries[0] @ vectors[10],
        queries[1] @ vectors[20],
    ]


def test_quantize_floors_values_and_drops_invalid_vectors(table):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    df = table(
        [*enumerate([[0.5, -0.001], [], *invalid_vectors])],
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
    )
    assert_same_rows(
        quantize(with_conflicting_columns(df), 256), [(0, [128, -1]), (1, [])]
    )


@pytest.mark.parametrize(
    ("spread", "block_components"), [(1, 150), (200, 1 << 20), (2**29, 400)]
)
def test_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    table, spread, block_components
):
    rng = random.Random(spread)
    vectors = {
        vec_id: [rng.randint(-spread, spread) for _ in range(6)]
        for vec_id in range(-20, 160)
    }
    vectors |= {vec_id: [spread] * 6 for vec_id in range(200, 260)} | {
        300: [],
        303: [1],
        306: [0] * 9,
    }
    rows = [*vectors.items(), (3, vectors[3]), (None, [9] * 6), (309, None)]
    rows = with_conflicting_columns(table(rows, "vec_id BIGINT, numbers ARRAY<BIGINT>"))
    rows = rows.withColumn("vector", rows.numbers)
    actual_df = top_k_inner_product(
        rows.filter("vec_id % 3 = 0"), rows, 5, True, block_components
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    assert_same_rows(actual_df, models.reference_top_k(queries, vectors, 5))


def test_fewer_than_k_candidates(table):
    df = table([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert_same_rows(top_k_inner_product(df, df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert_same_rows(
        top_k_inner_product(df, df, 1, False), [(1, 1, 1, 4), (2, 1, 2, 9)]
    )
    assert top_k_inner_product(df, empty_df, 5).collect() == []
    assert top_k_inner_product(empty_df, df, 5).collect() == []
