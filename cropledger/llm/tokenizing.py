"""Tokenize documents and split the token ids into pieces that fit the training context window."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cropledger.llm.batches import (
    iter_text_chunks,
    counts_to_offsets,
    ranks_within_groups,
)
from cropledger.llm.frames import select_id_and_text

ID_BYTES = 4

_PIECE_COLUMNS = "start bigint, length bigint, doc_tokens bigint, ids binary"
_WORDS_PER_CALL = 256
_KNOWN_WORD_BYTES = 32 << 20

# Yields (document ids, token ids per document) for each batch.
_EncodedBatches = Iterator[tuple[pa.Array, pa.ListArray]]


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` file on the driver, and the end-of-document token id.

    Set ``by_word`` only if the tokenizer splits on whitespace, emits no whitespace tokens, and
    separates letters from punctuation. Each task then caches token ids per word, which produces
    identical output much faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, encoding in batches and splitting by offset to reduce calls."""
    ids, counts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_starts = counts_to_offsets(np.fromiter(map(len, batch), np.int64) + 1)
        token_starts = np.array(
            [token_start for token_start, _ in encoding.offsets], np.int64
        )
        counts.append(np.diff(np.searchsorted(token_starts, word_starts)))
        ids.append(np.array(encoding.ids, np.uint32))
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)
    )


class _WordTokenCache:
    """A cache of token ids per word, keyed by the word's 128-bit hash.

    Sorted arrays use about a quarter of the memory of a string-keyed dict. They start with a
    sentinel key of 0, so every binary search finds an entry at or before its key.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._ids = tokenizer, array("I")
        self._keys = np.zeros(1, np.uint64)
        self._checks = np.zeros(1, np.uint64)
        self._starts = np.zeros(1, np.int32)
        self._counts = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """The size of the cache in bytes."""
        return 3 * self._keys.nbytes + len(self._ids) * self._ids.itemsize

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding any cache misses. ``words`` must be distinct."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
        keys, checksums = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self._keys, keys[order], "right") - 1
        starts = self._starts[positions]
        counts = self._counts[positions]
        misses = order[
            ((self._keys[positions] != keys) | (self._checks[positions] != checksums))[
                order
            ]
        ]
        if len(misses):
            new_ids = _encode_words(self._tokenizer, words.take(misses))
            offsets = new_ids.offsets.to_numpy()
            starts[misses], counts[misses] = len(self._ids) + offsets[:-1], np.diff(
                offsets
            )
            self._ids.frombytes(new_ids.values.to_numpy().tobytes())
            self._keys = np.insert(self._keys, positions[misses] + 1, keys[misses])
            self._checks = np.insert(
                self._checks, positions[misses] + 1, checksums[misses]
            )
            self._starts = np.insert(
                self._starts, positions[misses] + 1, starts[misses]
            )
            self._counts = np.insert(
                self._counts, positions[misses] + 1, counts[misses]
            )
        ids = np.frombuffer(self._ids, np.uint32)[
            np.repeat(starts, counts) + ranks_within_groups(counts)
        ]
        return pa.ListArray.from_arrays(counts_to_offsets(counts), ids)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma, so a word is cached once."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(punct_indices, offsets), np.insert(
        data, punct_indices, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _encode_by_word(
    tokenizer: Tokenizer, parts: Iterator[pa.RecordBatch]
) -> _EncodedBatches:
    cache = _WordTokenCache(tokenizer)
    for part in parts:
        if cache.nbytes > _KNOWN_WORD_BYTES:
            cache = _WordTokenCache(tokenizer)
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(part["text"]))
        words = word_lists.flatten().dictionary_encode()
        ids = cache.ids_of(words.dictionary).take(words.indices)
        yield part["doc_id"], pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )


def _encode_full_text(
    tokenizer: Tokenizer, parts: Iterator[pa.RecordBatch]
) -> _EncodedBatches:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    for part in parts:
        ids = [encode(text).ids for text in part["text"].to_pylist()]
        yield part["doc_id"], pa.array(ids, pa.list_(pa.uint32()))


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, window: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
    starts = ranks_within_groups(n_pieces) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths * ID_BYTES)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    vocabulary: TokenizerConfig,
    window: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _encode_by_word if vocabulary.by_word else _encode_full_text
    parts = (
        batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
    )
    for doc_ids, encoded in encode(tokenizer, parts):
        yield _build_piece_batch(doc_ids, encoded, vocabulary.end_id, window)
    # Python workers are reused, so release memory to keep later stages from inheriting this peak.
    del tokenizer
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    window: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append the end token, and split into pieces of up to ``window`` ids.

    Each output row has ``doc_id``, ``start`` (the token offset within the document), ``length``,
    ``doc_tokens`` (the document's total token count), and ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields only the end token. Every row is processed, including
    rows with null or duplicate ids.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize_partition, definition=definition, vocabulary=vocabulary, window=window
    )
    output_fields = [texts.schema["doc_id"], *StructType.fromDDL(_PIECE_COLUMNS)]
    return texts.mapInArrow(tokenize, StructType(output_fields))
