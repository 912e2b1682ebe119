"""Tests for tokenization, sequence packing, and the token store's perfect hash index."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from solerow.errors import DestinationError
from solerow.llm.packing import assemble_sequences, pack_documents
from solerow.llm.perfect_hash import PerfectHash
from solerow.llm.token_store import TokenStore, write_token_store
from solerow.llm.tokenizing import WordTokenizer
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EOS_TOKEN_ID,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"   \n\t\x1c\x85  　aΣé́漢1.«’",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = [
    None,
    "",
    "a",
    "same",
    "same",
    generate_text("long", 20_000),
    *(generate_text(n, n) for n in range(60)),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def cached(request):
    return request.param, WordTokenizer(plain_tokenizer(request.param))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_cached_tokenizer_matches_full_text_tokenization(cached, texts):
    name, tokenizer = cached
    actual = tokenizer.encode(
        pa.array(["skipped", *texts])[1:], EOS_TOKEN_ID
    ).to_pylist()
    assert [unpack_token_ids(ids) for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(cached, monkeypatch):
    name, tokenizer = cached
    monkeypatch.setattr("solerow.llm.tokenizing.MAX_CACHE_BYTES", 2_000)
    for text in [generate_text(n % 3, 200) for n in range(9)]:
        [ids] = tokenizer.encode(pa.array([text]), EOS_TOKEN_ID).to_pylist()
        assert unpack_token_ids(ids) == reference_token_ids(text, name)


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = WordTokenizer(Tokenizer(BPE({"e": 0, " ": 1, "e ": 3}, [("e", " ")])))
    assert unpack_token_ids(
        tokenizer.encode(pa.array(["e e"]), EOS_TOKEN_ID)[0].as_py()
    ) == [3, 0, EOS_TOKEN_ID]


def test_segments_cover_documents_and_sequences_contiguously(corpus, encoder):
    rows = [*enumerate(TEXTS), (None, "no id"), (2, "a")]
    docs = with_conflicting_columns(corpus(rows)).repartition(5)
    segments = (
        pack_documents(docs, encoder, 100).orderBy("sequence_id", "offset").collect()
    )
    position, documents = 0, []
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 100)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 100 - segment.offset
        )
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(documents[-1][2])
        documents[-1][2].extend(unpack_token_ids(segment.ids))
        position += segment.length
    assert_same_rows(
        documents,
        [
            (doc_id, len(reference_token_ids(text)), reference_token_ids(text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(("last_text", "padding"), [("a", [9] * 5), ("a a", [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    corpus, encoder, last_text, padding
):
    texts = ["a a a a a a a a", last_text]
    segments_df = pack_documents(corpus(texts).coalesce(1), encoder, 8)
    full, last = (
        assemble_sequences(segments_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert (
        unpack_token_ids(full.ids + last.ids)
        == reference_token_ids(texts[0]) + reference_token_ids(texts[1]) + padding
    )
    assert last.boundaries == [
        (0, 1, 0, 8),
        (1, len(reference_token_ids(last_text)), 1, 0),
    ]


@settings(max_examples=100)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 3_000))
def test_perfect_hash_fills_every_slot_once(sparse_keys, n_dense):
    keys = np.array(list(sparse_keys | set(range(n_dense))), np.int64)
    perfect_hash = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    assert len(PerfectHash.build(np.arange(100_000)).to_bytes()) < 100_000 / 2


def test_store_round_trip(spark, corpus, encoder, tmp_path):
    rows = [(7 * i - 100, text) for i, text in enumerate(TEXTS)]
    store_dir = tmp_path / "token store"
    write_token_store(
        with_conflicting_columns(corpus(rows[::-1])).repartition(5), store_dir, encoder
    )
    store = TokenStore.open(spark, store_dir)
    expected = [reference_token_ids(text) for _, text in rows]

    shard_bytes = b"".join(
        (store_dir / "shards" / name).read_bytes() for name, _ in store.shards.values()
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for ids in expected for token in ids
    ]
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == expected
    assert all(store.get(doc_id + 1) is None for doc_id, _ in rows)

    actual = store.read(spark.range(-200, 2_000), "id").orderBy("doc_id").collect()
    starts = accumulate(map(len, expected), initial=0)
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    with pytest.raises(DestinationError):
        write_token_store(corpus(rows), store_dir, encoder)


def test_offsets_are_contiguous_across_shards(corpus, encoder, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = corpus(["a"] * 40)
    store = write_token_store(docs, tmp_path / "store", encoder)
    assert len(store.shards) > 1
    assert_same_rows(
        store.read(docs).select("doc_id", "start"), [(n, 2 * n) for n in range(40)]
    )


def test_writes_all_rows_with_null_or_duplicate_ids(corpus, encoder, tmp_path):
    docs = corpus([(None, "c"), (1, "a"), (1, "a"), (2, "b")])
    store = write_token_store(docs, tmp_path / "store", encoder)
    assert_same_rows(store.read(docs).drop("ids"), [(1, 0, 2), (2, 4, 2)])
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("store/shards/*.bin"))
        == 4 * 2 * 2
    )


def test_empty_corpus(corpus, encoder, tmp_path):
    assert (
        assemble_sequences(pack_documents(corpus([]), encoder, 8), 8, 0).collect() == []
    )
    store = write_token_store(corpus([]), tmp_path / "store", encoder)
    assert store.get(0) is None and store.read(corpus(["a"])).collect() == []
