"""Test line rules, text statistics and quality filtering against reference results and labels."""

from __future__ import annotations

import re
from random import Random

from cropledger.llm.quality import (
    LINE_RULES,
    clean_lines,
    is_short_or_repetitive,
    clean_and_filter_documents,
    build_recurring_line_rule,
    text_statistics,
)
from cropledger.llm.queries import document_quality, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_sentence,
    collect_sorted,
    add_conflicting_columns,
)

# The low-quality lines are deliberately corrupted for the test.
LINE_CASES = {
    "An ordinary sentence costs $5 & ends well.": None,
    '  She asked, "Does it?"\r': None,
    "": None,
    "A long line. " + "It goes on and on " * 12: None,
    "Home | News | Sport | Contact.": "navigation",
    "» Skip to content": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2024 Beispiel GmbH. Alle Rechte vorbehalten.": "boilerplate",
    "版权所有 (C) 2016 示例公司。": "boilerplate",
    "a heading without an end": "punctuation",
    "buy cheap pills " * 20: "punctuation",
    "Win### big$$$ now***.": "punctuation",
    "BEST!! DEAL!! EVER!!": "punctuation",
}


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = (text or "").split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            line in lines[:i] and bool(re.search(r"[^ \t-\r]", line))
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def test_clean_lines_reports_first_violation_and_preserves_valid_lines(spark):
    cleaned = (
        clean_lines(make_documents_df(spark, [(1, "\n".join(LINE_CASES))]))
        .first()
        .cleaned
    )
    assert cleaned.faults == list(LINE_CASES.values())
    assert cleaned.text == "\n".join(
        line for line, violation in LINE_CASES.items() if not violation
    )


def test_drops_documents_exceeding_removed_text_threshold(spark):
    long_text = f"{generate_sentence(Random(14), 12)}\n" * 20_000
    rows = [(1, "Hello.\nmenu"), (2, "Hell.\nmenu"), (3, None), (4, ""), (5, " \n")]
    rows += [(None, "Fine."), (None, "Fine."), (6, long_text + "menu")]
    filtered_df = clean_and_filter_documents(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [(None, "Fine."), (None, "Fine."), (1, "Hello."), (6, long_text[:-1])]
    assert collect_sorted(filtered_df.select("doc_id", "text")) == expected
    assert_conflicting_columns_preserved(filtered_df)
    assert clean_and_filter_documents(make_documents_df(spark, [])).count() == 0


def test_text_statistics_match_reference_implementation(spark):
    rng, fragments = Random(15), [
        "a ",
        "a ",
        "b\n",
        "\n",
        "é#",
        " \x0b",
        "\u00a0",
        "\x1c",
        "<😀>\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
    ]
    stats_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_statistics("text")
    )
    assert collect_sorted(stats_df) == list(enumerate(map(counted, texts)))


def test_is_short_or_repetitive_at_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        ["r"] * 25 + unique_words[:25],
        ["r"] * 26 + unique_words[:25],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    flags = collect_sorted(
        docs_df.select("doc_id", is_short_or_repetitive(text_statistics("text")))
    )
    assert flags == [(0, True), (1, False), (2, False), (3, True)]


def test_query_agrees_with_quality_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labelled_df = document_quality(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    rows = labelled_df.select("base_failed", "kept", "quality").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) >= 0.98 * len(label_matches) > 0


def test_kept_flag_is_consistent_with_line_violations(spark, tmp_path):
    rng = Random(19)
    violation_by_line = LINE_CASES | {
        generate_sentence(rng, 25): None for _ in range(25)
    }
    texts = [
        "\n".join(rng.choices(list(violation_by_line), k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def should_keep(text: str) -> bool:
        n_words, *_, n_repeated = counted(text)
        line_stats = [
            (len(line.strip()), violation_by_line[line]) for line in text.split("\n")
        ]
        removed_chars = sum(size for size, violation in line_stats if violation)
        total_chars = sum(size for size, _ in line_stats)
        return (
            n_words >= 50
            and 2 * n_repeated <= n_words
            and 10 * removed_chars <= 4 * total_chars
        )

    kept_flags = collect_sorted(
        document_quality(spark, str(tmp_path)).select("doc_id", "kept")
    )
    assert kept_flags == list(enumerate(map(should_keep, texts)))
    assert 20 < sum(is_kept for _, is_kept in kept_flags) < 130


def test_recurring_line_rule_is_language_agnostic_and_ignores_duplicate_documents(
    spark,
):
    rng = Random(20)
    banner = "Nous utilisons des témoins pour améliorer ce site."
    bodies = [generate_sentence(rng, 20) for _ in range(12)]
    texts = [f"{body}\n {banner}" for body in bodies] + bodies[:1] * 30
    docs_df = make_documents_df(spark, [*enumerate(texts), (99, None)])
    rules = {**LINE_RULES, "recurring": build_recurring_line_rule(docs_df)}
    assert collect_sorted(clean_and_filter_documents(docs_df, rules)) == list(
        enumerate(bodies + bodies[:1] * 30)
    )
    assert (
        clean_and_filter_documents(
            docs_df, {"none": build_recurring_line_rule(docs_df.limit(0))}
        ).count()
        == 42
    )
