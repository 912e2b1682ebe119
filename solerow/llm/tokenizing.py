"""Tokenize texts, using a cache in each Python worker to avoid re-encoding repeated words."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from solerow.llm.tasks import Batches, slices
from solerow.sources.folders import Location

# Token ids are passed between operators as binary values packed with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 10 << 20
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 256

# Bytes that may begin a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = (
    "It's  one of the 12 345 tests,\n\n so\t 'tis   ΟΔΟΣ e ́ naïve (a) 漢字 . end  "
)


class TextEncoder:
    """Encodes texts in Spark tasks using a tokenizer file from the ``tokenizers`` library.

    The file (a few megabytes) is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: Location, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, batches: Batches) -> Batches:
        """Encode ``doc_id, text`` as ``doc_id, n_tokens, ids``, with the end id appended."""
        tokenizer = _get_worker_tokenizer(self._definition.value)
        for batch in batches:
            for batch_slice in slices(batch, SLICE_BYTES):
                ids = tokenizer.encode(batch_slice["text"], self.end_id)
                n_tokens = pc.divide(
                    pc.binary_length(ids).cast(pa.int64()), TOKEN_ID_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {"doc_id": batch_slice["doc_id"], "n_tokens": n_tokens, "ids": ids}
                )


class WordTokenizer:
    """Wraps a tokenizer with a bounded word cache, producing the same ids as whole-text encoding.

    A word runs from a space that precedes a visible character up to the next such space. Most
    tokenizers never merge across that boundary. If a probe text shows that the wrapped tokenizer
    does, this class falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        probe = pa.array([_PROBE_TEXT])
        per_word_ids = b"".join(self._tokenize(_split_words(probe)[0]).to_pylist())
        self._cuts_words = per_word_ids == self._tokenize(probe)[0].as_py()

    def encode(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """Return the token ids of each text, followed by ``end_id``."""
        words = texts.cast(pa.string())
        text_offsets = np.arange(len(texts) + 1)
        if self._cuts_words:
            words, text_offsets = _split_words(words)
        encoded = words.dictionary_encode()
        end_token = pa.array([np.array(end_id, TOKEN_ID_DTYPE).tobytes()])
        id_lookup = pa.concat_arrays([self._ids_of(encoded.dictionary), end_token])
        ids = id_lookup.take(
            np.insert(encoded.indices.to_numpy(), text_offsets[1:], len(id_lookup) - 1)
        )
        offsets, data = _to_buffers(ids)
        return _from_buffers(
            pa.binary(), offsets[text_offsets + np.arange(len(text_offsets))], data
        )

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of distinct words, tokenizing and caching any cache misses.

        Cached words are looked up in ``words``, so the cache needs no hash table of its own.
        """
        word_indices = pc.index_in(self._cache["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, entries: pa.Table) -> None:
        """Cache entries. On overflow, evict the newer half, since frequent words appear early."""
        if len(entries):
            self._cache = pa.concat_tables([self._cache, entries])
        if self._cache.nbytes > MAX_CACHE_BYTES:
            self._cache = self._cache.slice(0, len(self._cache) // 2)

    def _tokenize(self, words: pa.StringArray) -> pa.BinaryArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], [[0]]
        for start in range(0, len(strings), WORDS_PER_CALL):
            chunk = strings[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(chunk))
            )
        offsets = np.cumsum(np.concatenate(counts)) * TOKEN_ID_DTYPE.itemsize
        return _from_buffers(pa.binary(), offsets, np.concatenate(ids))


def flatten_token_ids(ids: pa.BinaryArray) -> np.ndarray:
    """Flatten an ``ids`` column into a single array of token ids, preserving order."""
    return _to_buffers(ids)[1].view(TOKEN_ID_DTYPE)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(Tokenizer.from_str(definition))


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a zero-copy array of all words and the offsets that delimit each text within it."""
    offsets, data = _to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary)
    return _from_buffers(pa.string(), word_starts, data), np.searchsorted(
        word_starts, offsets
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to zero) and data buffer of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
