"""Tests for shuffling records into buckets as compressed columnar blocks."""

import numpy as np
import pytest

from solerow.llm.near_duplicates import jaccard_components
from solerow.llm.parcels import PACKED_BLOCK_SCHEMA, RECORDS_PER_CHUNK, BucketShuffle
from solerow.llm.tasks import chunks, map_rows
from tests.comparison import assert_same_rows
from tests.llm import models
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("n_buckets", [50, 20_000_000])
def test_shuffle_emits_each_complete_bucket_exactly_once(spark, n_buckets):
    shuffle = BucketShuffle.to(n_buckets, [np.int64])
    stride = n_buckets // 10

    def pack_rows(rows):
        for batch in chunks(rows, len, 300):
            numbers = np.array(batch, np.int64).ravel()
            yield from shuffle.pack(numbers % 10 * stride + numbers % 3, [numbers])

    def unpack_blocks(blocks):
        return ((np.sort(numbers),) for (numbers,) in shuffle.unpack(blocks))

    shuffled_df = shuffle.deliver(
        map_rows(spark.range(6_000), pack_rows, PACKED_BLOCK_SCHEMA)
    )
    buckets = map_rows(shuffled_df, unpack_blocks, "numbers ARRAY<LONG>").collect()
    assert sorted(row.numbers for row in buckets) == [
        [*range(n, 6_000, 30)] for n in range(30)
    ]


def test_avoids_small_blocks_with_millions_of_buckets():
    buckets = np.random.default_rng(1).integers(20_000_000, size=RECORDS_PER_CHUNK)
    blocks = BucketShuffle.to(20_000_000, [np.int64]).pack(buckets, [buckets])
    assert len(list(blocks)) < RECORDS_PER_CHUNK / 200


def test_finds_near_duplicates_with_two_level_shuffle(corpus, monkeypatch):
    monkeypatch.setattr("solerow.llm.parcels.MAX_DIRECT_BUCKETS", 1)
    rows = [
        (i, f"{generate_text(i % 20, 60)} {generate_text(-i, i % 13)}")
        for i in range(120)
    ]
    assert_same_rows(
        jaccard_components(corpus(rows)), models.reference_components(rows, 5, 80)
    )
