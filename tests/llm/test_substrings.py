"""Tests for suffix arrays, anchors and byte-level substring deduplication."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from solerow.llm.anchors import find_anchor_runs
from solerow.llm.substrings import remove_repeated_substrings
from solerow.llm.suffix_array import (
    build_lcp_array,
    find_duplicate_windows,
    build_suffix_array,
)
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import generate_text, with_conflicting_columns

short_byte_strings = st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=60).map(
    bytes
)


@settings(max_examples=400)
@given(short_byte_strings, st.integers(1, 70))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(max_examples=400)
@given(
    st.lists(st.tuples(short_byte_strings, st.integers(1, 2)), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_duplicate_windows_do_not_cross_string_boundaries(strings, length):
    texts, copy_counts = zip(*strings)
    windows = [
        t[i : i + length] for t, n in strings for i in [*range(len(t) - length + 1)] * n
    ]
    first_occurrences = []
    for text, result in zip(texts, find_duplicate_windows(texts, copy_counts, length)):
        starts = range(len(text) - length + 1)
        expected = [i for i in starts if windows.count(text[i : i + length]) > 1]
        assert np.flatnonzero(result.is_repeated).tolist() == expected
        first_occurrences += [
            text[i : i + length] for i in np.flatnonzero(result.is_first)
        ]
    assert first_occurrences == list(dict.fromkeys(windows))


@pytest.mark.parametrize("gram", [1, 5, 18, 20])
def test_equal_windows_have_equal_anchors(gram):
    data = (generate_text(1, 30) + generate_text(2, 20) + generate_text(1, 30)).encode()
    anchors, _, run_lengths, _ = find_anchor_runs(data, 20, gram)
    pairs = {
        (data[i : i + 20], anchor)
        for i, anchor in enumerate(np.repeat(anchors, run_lengths))
    }
    assert run_lengths.sum() == len(data) - 19
    assert len(pairs) == len(dict(pairs)) < run_lengths.sum()


def test_removes_all_occurrences_and_keeps_repeats_below_min_length(corpus):
    result_df = remove_repeated_substrings(
        corpus(["<abcde>", "[abcde]", "(abcd)", "cde", "ab"]), length=5
    )
    assert_same_rows(
        result_df,
        [
            (0, 7, [(1, 6)], b"<>"),
            (1, 7, [(1, 6)], b"[]"),
            (2, 6, [], b"(abcd)"),
            (3, 3, [], b"cde"),
            (4, 2, [], b"ab"),
        ],
    )


@pytest.mark.parametrize("max_group_bytes", [1 << 20, 1_500])
@pytest.mark.usefixtures("split_keys")
def test_edge_case_corpus_matches_reference(corpus, max_group_bytes):
    rng = random.Random(1)
    passage = generate_text("shared", 50)
    texts = [
        None,
        "",
        "short",
        "a" * 200,
        "b" * 201,
        "xy" * 9_000,
        "\0" * 300,
        "漢" * 66 + "字",
    ]
    texts += [
        generate_text("long", 20_000) + passage,
        generate_text("twice", 40) + "|" + generate_text("twice", 40),
    ]
    texts += [generate_text("copy", 60)] * 20
    texts += [
        generate_text(n, 40) + passage[rng.randrange(99) :] + generate_text(-n, 9)
        for n in range(1, 40)
    ]
    rows = [*enumerate(texts), (None, passage), (None, "x"), (2, passage[:260] + "!")]
    rows += [(900, generate_text("same row", 50))] * 2
    result_df = remove_repeated_substrings(
        with_conflicting_columns(corpus(rows)), 200, max_group_bytes
    )
    assert_same_rows(result_df, models.reference_substring_dedup(rows, 200))


def test_empty_corpus(corpus):
    assert remove_repeated_substrings(corpus([])).collect() == []
