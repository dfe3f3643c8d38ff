"""Tests for language profiles: agreement with a reference implementation and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cropledger.llm.language_id import (
    _letter_vectors,
    build_trigram_profiles,
    filter_known_languages,
    detect_language,
    train_language_profiles,
)
from cropledger.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_sentence,
    table,
    collect_sorted,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def generate_examples(
    n_per_language: int, length: int, seed: int
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (generate_sentence(rng, length, lang), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [
        (None, "aa"),
        ("", "none"),
        ("123", "digits"),
        ("unlabelled words", None),
    ]
    return train_language_profiles(
        table(spark, generate_examples(20, 50, 0) + edge_cases, LABELLED_SCHEMA)
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    rng = Random(3)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(5000))
    cases = {
        "Banana, BANANA  banana1é": " banana banana banana é ",
        "": " ",
        cjk_text: f" {cjk_text} ",
    }
    for profile, letters in zip(
        build_trigram_profiles(pa.array(list(cases)), np.arange(3)), cases.values()
    ):
        expected = np.zeros_like(profile)
        for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            first, second, third = _letter_vectors(np.array(list(map(ord, trigram))))
            expected += (
                round(math.sqrt(count)) * np.roll(first, 2) * np.roll(second, 1) * third
            )
        assert (profile == expected).all()


def test_predictions_and_scores_match_reference_cosine_similarity(spark, profiles):
    def build_profile(text: str) -> np.ndarray:
        letters = f" {' '.join(re.findall(r'[^ .]+', text))} "
        vectors = dict(
            zip(letters, _letter_vectors(np.array(list(map(ord, letters)))) * 1.0)
        )
        return sum(
            round(math.sqrt(count))
            * np.roll(vectors[a], 2)
            * np.roll(vectors[b], 1)
            * vectors[c]
            for (a, b, c), count in Counter(
                zip(letters, letters[1:], letters[2:])
            ).items()
        )

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    train_examples = generate_examples(20, 50, 0)
    prototypes = {
        k: normalize(sum(build_profile(t) for t, lang in train_examples if lang == k))
        for k in SYLLABLES
    }
    assert np.allclose(profiles.prototypes, list(prototypes.values()))
    test_texts = [text for text, _ in generate_examples(8, 4, 2)]
    mixed_texts = [
        f"{left} {right}"
        for left, right in zip(
            test_texts, Random(6).sample(test_texts, len(test_texts))
        )
    ]
    docs_df = make_documents_df(spark, enumerate(mixed_texts))
    for text, prediction in docs_df.select(
        "text", detect_language("text", profiles)
    ).collect():
        score, lang = max(
            (normalize(build_profile(text)) @ prototype, lang)
            for lang, prototype in prototypes.items()
        )
        assert tuple(prediction) == (lang, pytest.approx(score))


def test_detects_language_of_short_unseen_texts(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    test_df = table(spark, generate_examples(50, 3, 1), LABELLED_SCHEMA)
    predictions_df = test_df.withColumn("guess", detect_language("text", profiles))
    assert (
        predictions_df.filter(
            "guess.lang = lang AND guess.score BETWEEN 0.1 AND 1"
        ).count()
        >= 147
    )


def test_long_text_is_not_truncated(spark, profiles):
    rng = Random(4)
    text = generate_sentence(rng, 2000, "aa") + generate_sentence(rng, 150_000, "bb")
    assert (
        make_documents_df(spark, [(1, text)])
        .select(detect_language("text", profiles))
        .first()[0]
        .lang
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = make_documents_df(
        spark, enumerate([None, "", " \n", "12 + 3 😀", "\u0301"])
    )
    assert (
        collect_sorted(docs_df.select(detect_language("text", profiles)))
        == [(("und", 0.0),)] * 5
    )


def test_language_ties_break_alphabetically(spark):
    identical_profiles = train_language_profiles(
        table(spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA)
    )
    docs_df = make_documents_df(spark, [(1, "same words")])
    assert collect_sorted(
        docs_df.select(detect_language("text", identical_profiles))
    ) == [(("x", 1.0),)]


def test_filter_drops_unknown_scripts_and_keeps_rows_unchanged(spark, profiles):
    known_text = generate_sentence(Random(5), 30, "cc")
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, "ελληνικό κείμενο"),
        (3, "42"),
        (4, None),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = filter_known_languages(docs_df, profiles)
    assert collect_sorted(filtered_df.select("doc_id")) == [(None,), (1,), (1,)]
    assert_conflicting_columns_preserved(filtered_df)

    empty_profiles = train_language_profiles(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted(
        docs_df.select(detect_language("text", empty_profiles)).distinct()
    ) == [(("und", 0.0),)]
    assert filter_known_languages(docs_df, empty_profiles).count() == 4
    assert filter_known_languages(make_documents_df(spark, []), profiles).count() == 0


def test_query_is_accurate_without_held_out_label_leakage(
    spark, small_folder, tmp_path
):
    rows = collect_sorted(
        read_table(spark, small_folder, "documents").select("doc_id", "text", "lang")
    )
    held_out = {
        doc_id: lang for doc_id, _, lang in rows if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    mislabelled_rows = [
        (doc_id, text, "zz" if doc_id in held_out else lang)
        for doc_id, text, lang in rows
    ]
    table(spark, mislabelled_rows, f"doc_id bigint, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_sorted(document_languages(spark, str(tmp_path)))
    assert result == collect_sorted(document_languages(spark, small_folder))
    predictions = {
        doc_id: prediction
        for doc_id, is_held_out, prediction, _ in result
        if is_held_out
    }
    assert predictions.keys() == held_out.keys()
    assert len(predictions.items() & held_out.items()) >= 0.95 * len(held_out)
