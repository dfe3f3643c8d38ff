"""Test secret candidate extraction, random forest scoring and redaction. All credentials are fake."""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col

from cropledger.llm.queries import read_table, secrets_in_documents
from cropledger.llm.secret_examples import generate_synthetic_findings
from cropledger.llm.secret_scan import (
    COMMON_WORDS,
    SecretModel,
    forest_to_sql_model,
    feature_vector,
    find_candidates,
    find_secrets,
    fit_forest,
    redact_secrets,
    score_candidates,
    train_secret_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    assert_conflicting_columns_preserved,
    make_documents_df,
    table,
    collect_sorted,
    add_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
FAKE_SECRET = "q7Zt2LmX9vB4nR8kW1sYc5Hd"


def generate_findings(count: int, seed: int) -> list[tuple]:
    """Generate secrets, each paired with a false positive that differs in one feature group."""
    rng, rows = Random(seed), []
    for _ in range(count):
        secret = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
        identifier = "".join(map(str.title, rng.sample(COMMON_WORDS, 5)))
        path = rng.choice(["", "app.py"])
        false_positives = [
            (identifier, 'token = "', '"', path),
            (secret, 'checksum = "', '"', path),
            (secret, 'token = "', '"', "docs/example.md"),
        ]
        rows += [
            (secret, 'token = "', '"', path, True),
            (*rng.choice(false_positives), False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, None, None, None, False), (FAKE_SECRET, "", "", "", None)]
    return train_secret_model(
        table(spark, generate_findings(300, 0) + rows_with_nulls, FINDINGS_SCHEMA),
        n_trees=15,
    )


def test_classifies_held_out_findings_accurately(spark, model):
    scored_df = score_candidates(
        table(spark, generate_findings(200, 1), FINDINGS_SCHEMA), model
    )
    assert (
        scored_df.filter((col("score") >= 0.5) == col("is_secret")).count()
        >= 0.97 * 400
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 token = "{FAKE_SECRET}" and pwd=hunter22;', [FAKE_SECRET, "hunter22"]),
        (
            f'call("{FAKE_SECRET}"), Bearer {FAKE_SECRET}.{FAKE_SECRET}==.',
            [FAKE_SECRET, f"{FAKE_SECRET}.{FAKE_SECRET}=="],
        ),
        ('{"password": "swordfish"} pin: abc1234', ["swordfish", "abc1234"]),
        ("Note: nothing but Incomprehensibilities and a = b", []),
    ],
)
def test_finds_candidates_with_correct_offsets(spark, text, expected):
    candidates = (
        find_candidates(make_documents_df(spark, [(1, text)]))
        .orderBy("start")
        .collect()
    )
    assert [row.candidate for row in candidates] == expected
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.candidate + row.after)


def test_redacts_only_true_secrets(spark, model):
    text = f'é token = "{FAKE_SECRET}"\nchecksum = "{FAKE_SECRET}"\ntoken = "YourAccessTokenHere"\ntoken = "{FAKE_SECRET}"'
    rows = [(1, text, "app.py"), (2, text, "docs/example.md"), (3, None, None)]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, file string")
    )
    secrets_df = find_secrets(docs_df, model, path_col="file")
    assert collect_sorted(secrets_df.select("doc_id", "start", "length")) == [
        (1, 11, 24),
        (1, 114, 24),
    ]
    assert_no_python_or_cross_join(secrets_df)
    redacted_df = redact_secrets(docs_df, secrets_df)
    expected_text = text.replace(f'token = "{FAKE_SECRET}"', 'token = "<secret>"')
    assert collect_sorted(redacted_df.select("doc_id", "text")) == [
        (1, expected_text),
        (2, text),
        (3, None),
    ]
    assert_conflicting_columns_preserved(redacted_df)


def test_handles_edge_case_rows(spark, model):
    secret_line = f'token = "{FAKE_SECRET}"'
    long_text = "a" * 500_000 + " word" * 100_000 + " " + secret_line
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, secret_line),
        (20, secret_line),
        (None, secret_line),
        (21, long_text),
    ]
    secrets_df = find_secrets(make_documents_df(spark, rows), model).select(
        "doc_id", "start"
    )
    assert collect_sorted(secrets_df) == [(None, 9), (20, 9), (21, 1_000_010)]
    assert find_secrets(make_documents_df(spark, []), model).count() == 0


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both"):
        train_secret_model(
            table(spark, [(FAKE_SECRET, "", "", "", True)], FINDINGS_SCHEMA)
        )


def test_context_spans_adjacent_candidates(spark):
    # These credentials are fake.
    texts = [
        "export PAYMENT_SERVICE_SECRET=9f8e7d6c5b4a39281706f5e4d3c2b1a0 OTHER_LONG_SETTING=1",
        "é " + ",".join(f"{name}=value{name}" for name in range(20)),
    ]
    candidates = find_candidates(make_documents_df(spark, enumerate(texts))).collect()
    assert len(candidates) == 23
    for row in candidates:
        text = texts[row.doc_id]
        end = row.start + len(row.candidate)
        assert (row.before, row.after) == (
            text[: row.start][-40:],
            text[end : end + 40],
        )


@pytest.fixture(scope="module")
def default_model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_sql_tree_predictions_match_mllib(spark):
    forest = fit_forest(
        generate_synthetic_findings(spark, 1000), COMMON_WORDS, 5, 8, 2000
    )
    holdout_df = generate_synthetic_findings(spark, 400, seed=1).withColumn(
        "vector", feature_vector(COMMON_WORDS)
    )
    holdout_df = spark.createDataFrame(holdout_df.collect())
    for tree, tree_sql in zip(
        forest.trees, forest_to_sql_model(forest, COMMON_WORDS).trees, strict=True
    ):
        predictions = score_candidates(
            holdout_df, SecretModel(COMMON_WORDS, (tree_sql,))
        ).collect()
        assert [row.score for row in predictions] == [
            tree.predict(row.vector) for row in predictions
        ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert SecretModel.load(spark, str(tmp_path / "model.json")) == model


def test_query_finds_only_token_assignments(spark, data_dir, default_model):
    folder = str(data_dir / "sf0.01")
    expected = [
        (row.doc_id, token_match.start(1), 40)
        for row in read_table(spark, folder, "documents").collect()
        for token_match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', row.text or "")
    ]
    secrets_df = secrets_in_documents(spark, folder, default_model).select(
        "doc_id", "start", "length"
    )
    assert expected and collect_sorted(secrets_df) == sorted(expected)
