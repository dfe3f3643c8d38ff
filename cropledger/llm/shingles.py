"""Compute token and word shingle hashes for a batch of texts."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cropledger.llm.batches import counts_to_offsets, ranks_within_groups

# Unicode character name prefixes of scripts that are written without spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)
_SEPARATOR, _LETTER, _WHOLE_WORD = range(3)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


class TextHashes(NamedTuple):
    """Flattened 64-bit hash ``values`` in text order, with the ``counts`` of hashes per text."""

    values: np.ndarray
    counts: np.ndarray


def hash_whitespace_tokens(texts: pa.Array) -> TextHashes:
    """Split each text on whitespace and hash the lowercased tokens."""
    token_lists = pc.utf8_split_whitespace(texts)
    dict_encoded = token_lists.flatten().dictionary_encode()
    tokens = pc.utf8_lower(dict_encoded.dictionary).cast(pa.large_binary())
    digests = map(xxhash.xxh3_64_intdigest, tokens.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(digests, np.uint64, len(tokens))
    indices = dict_encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(tokens).to_numpy() > 0)[indices]
    return TextHashes(
        hashes[indices[is_nonempty]],
        np.diff(counts_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]),
    )


def _classify_and_lowercase(code_point: int) -> tuple[int, int]:
    character = chr(code_point)
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR, 0
    is_unspaced = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return _WHOLE_WORD if is_unspaced else _LETTER, ord(character.lower()[0])


def hash_alphanumeric_tokens(texts: pa.Array) -> TextHashes:
    """Hash lowercased runs of letters and digits, so that adjacent markup is not part of a token.

    In scripts written without spaces, each character is a separate token.
    """
    joined_text = "".join(f"{text} " for text in texts.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_points[-1] + 1, np.int8)
    lowercase_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    class_lookup[unique_points], lowercase_lookup[unique_points] = zip(
        *map(_classify_and_lowercase, unique_points)
    )
    char_classes = class_lookup[code_points]
    in_token = char_classes != _SEPARATOR
    is_continuation = (char_classes == _LETTER) & (np.roll(char_classes, 1) == _LETTER)
    starts = np.flatnonzero(in_token & ~is_continuation)
    lengths = np.flatnonzero(in_token & ~np.roll(is_continuation, -1)) - starts + 1
    position_char_keys = (
        ranks_within_groups(lengths) << 32 | lowercase_lookup[code_points[in_token]]
    )
    hashes = np.add.reduceat(
        mix64(position_char_keys.view(np.uint64)), counts_to_offsets(lengths)[:-1]
    )
    text_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return TextHashes(hashes, np.diff(np.searchsorted(starts, text_offsets)))


def hash_shingles(tokens: TextHashes, size: int) -> TextHashes:
    """Hash every ``size``-token shingle. A shorter text yields one shingle, or none if empty."""
    n_tokens = tokens.counts
    padded_offsets = counts_to_offsets(np.maximum(n_tokens, size))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[np.repeat(padded_offsets[:-1], n_tokens) + ranks_within_groups(n_tokens)] = (
        tokens.values
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(n_tokens - size + 1, n_tokens > 0)
    return TextHashes(
        mix64(
            hashes[np.repeat(padded_offsets[:-1], counts) + ranks_within_groups(counts)]
        ),
        counts,
    )
