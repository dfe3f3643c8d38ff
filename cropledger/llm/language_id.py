"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A trigram's vector is the element-wise product
of its letter vectors, each rotated by its position, and a text's profile is the sum of its trigram
vectors. A language's prototype is the sum of its texts' profiles, and a text is assigned to the
prototype with the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry Using
Random Indexing"). Profiles are integers, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from cropledger.llm.batches import iter_text_chunks, map_chunks
from cropledger.llm.shingles import mix64

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 4096

# Cosine similarity of unrelated profiles has mean 0 and std dev 1 / sqrt(DIMENSIONS) = 0.022.
MIN_SCORE = 0.08

_TRIGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained languages in sorted order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters and combining marks, and map all other characters to a space."""
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's alphabet, its letters as alphabet indices, and each letter's text index.

    Index 0 is the space. Each text has exactly one space before, between and after its words.
    """
    padded_texts = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(padded_texts), dtype=np.int16), list(map(len, padded_texts))
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
    alphabet, lookup[unique_code_points] = np.unique(
        list(map(_normalize_code_point, unique_code_points)), return_inverse=True
    )
    letters = lookup[code_points]
    keep_mask = np.append(
        True,
        (letters[1:] > 0)
        | (letters[:-1] > 0)
        | (text_indices[1:] != text_indices[:-1]),
    )
    return alphabet, letters[keep_mask], text_indices[keep_mask]


def _letter_vectors(alphabet: np.ndarray) -> np.ndarray:
    seeds = alphabet[:, None] * DIMENSIONS + np.arange(DIMENSIONS // 64)
    bits = np.unpackbits(mix64(seeds.astype(np.uint64)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def build_trigram_profiles(texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
    """Build one profile per group, where ``group_ids`` holds each text's zero-based group index.

    Each trigram is weighted by the rounded square root of its count in a text, so that a
    frequently repeated phrase does not dominate the profile.
    """
    alphabet, letters, text_indices = _encode_letters(texts)
    shape = (len(alphabet),) * 3
    trigrams = np.ravel_multi_index((letters[:-2], letters[1:-1], letters[2:]), shape)
    trigram_text_keys = (trigrams * len(texts) + text_indices[2:])[
        text_indices[:-2] == text_indices[2:]
    ]
    trigram_text_keys, counts = np.unique(trigram_text_keys, return_counts=True)
    trigrams, text_indices = np.divmod(trigram_text_keys, len(texts))
    is_new = np.diff(trigrams, prepend=-1) > 0
    vocabulary = trigrams[is_new]
    vocab_indices = np.cumsum(is_new) - 1

    vectors = _letter_vectors(alphabet)
    rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
    profiles = np.zeros((group_ids.max() + 1, DIMENSIONS), np.int64)
    for start in range(0, len(vocabulary), _TRIGRAM_BATCH_SIZE):
        first, second, third = np.unravel_index(
            vocabulary[start : start + _TRIGRAM_BATCH_SIZE], shape
        )
        trigram_vectors = rotated[0][first] * rotated[1][second] * rotated[2][third]
        batch_slice = slice(
            *np.searchsorted(vocab_indices, [start, start + len(trigram_vectors)])
        )
        flat_indices = (
            group_ids[text_indices[batch_slice]] * len(trigram_vectors)
            + vocab_indices[batch_slice]
            - start
        )
        weights = np.bincount(
            flat_indices,
            np.rint(np.sqrt(counts[batch_slice])),
            len(profiles) * len(trigram_vectors),
        )
        weights = weights.astype(np.float32).reshape(len(profiles), -1)
        profiles += (weights @ trigram_vectors.astype(np.float32)).astype(np.int64)
    return profiles


def _l2_normalize(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def _compute_partial_prototypes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    profile_sums = defaultdict(int)
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            labels = batch["lang"][chunk_slice].dictionary_encode()
            profiles = build_trigram_profiles(
                batch["text"][chunk_slice], labels.indices.to_numpy()
            )
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                profile_sums[language] += profile
    for language, profile in profile_sums.items():
        yield pa.record_batch({"lang": [language], "profile": [profile]})


def train_language_profiles(
    labeled_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Aggregate labeled texts into prototypes. Each task emits only one vector per language.

    Rows with a null label or no letters are ignored, and duplicate rows each count. The result has
    no languages if there are no usable rows. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    training_df = labeled_df.select(
        labeled_df[lang_col].alias("lang"), labeled_df[text_col].alias("text")
    )
    profile_rows = (
        training_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(_compute_partial_prototypes, "lang string, profile array<bigint>")
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("profile"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    profiles = np.array([row.profile for row in profile_rows], np.float64).reshape(
        -1, DIMENSIONS
    )
    return LanguageProfiles(
        tuple(row.lang for row in profile_rows), _l2_normalize(profiles)
    )


def _find_nearest_prototypes(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if profiles.languages:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        similarities = (
            _l2_normalize(
                build_trigram_profiles(texts, np.arange(len(texts)))[has_letters]
            )
            @ profiles.prototypes.T
        )
        similarities = similarities.round(9)
        languages[has_letters] = np.array(profiles.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[has_letters] = similarities.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang", "score"]
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of the full text's nearest ``lang`` and its cosine ``score``, from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if
    ``profiles`` has no languages. Ties go to the first language in sorted order.
    """
    predict_fn = partial(_find_nearest_prototypes, profiles=profiles)
    return map_chunks(predict_fn, "struct<lang: string, score: double>", text)


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows whose text scores above ``min_score`` for a trained language.

    Texts with no letters are always dropped. If ``profiles`` has no languages, there is nothing to
    compare against, so all other rows are kept.
    """
    if not profiles.languages:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    return docs.filter(detect_language(docs[text_col], profiles)["score"] > min_score)
