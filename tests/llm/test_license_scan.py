"""Tests for the containment join against brute force, and license detection on labelled cases."""

from __future__ import annotations

import re
from random import Random

import pytest

from cropledger.llm.containment_join import containment_join
from cropledger.llm.license_scan import LicenseNotice, scan_licenses
from cropledger.llm.queries import document_licenses, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    make_documents_df,
    table,
    collect_sorted,
    add_conflicting_columns,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_has_no_missing_or_duplicate_pairs(
    spark, no_broadcasts, threshold
):
    rng = Random(2)

    def generate_tokens(max_tokens: int) -> list[str]:
        return sorted(
            {
                f"t{int(rng.paretovariate(0.6)) % 40}"
                for _ in range(rng.randint(0, max_tokens))
            }
        )

    templates = [generate_tokens(14) for _ in range(25)]
    blocks = [generate_tokens(40) for _ in range(300)]
    expected = [
        (block_no, template_no, containment)
        for block_no, block in enumerate(blocks)
        for template_no, template in enumerate(templates)
        if template
        and (containment := len({*block} & {*template}) / len(template)) >= threshold
    ]
    blocks_df = table(
        spark, enumerate([*blocks, None]), "block_no int, tokens array<string>"
    )
    joined_df = containment_join(blocks_df, templates, threshold)
    assert (
        expected
        and collect_sorted(joined_df.select("block_no", "template", "containment"))
        == expected
    )


def test_detects_license_phrases_and_notices(spark):
    cases = [
        ("Hello.\nRELEASED UNDER THE MIT-LICENSE!", [(2, "mit")], [(1, "mit", 1.0)]),
        ("It is under the.\nMIT license", [(2, "mit")], []),
        ("cc by nc, cc by nc; cc by ncx", [(0, "cc-by-nc"), (3, "cc-by-nc")], []),
        ("Licensed under CC BY-NC 4.0.", [(2, "cc-by-nc")], [(0, "cc-by-nc", 1.0)]),
        (
            "version 3 of the GNU Lesser\nGeneral Public License",
            [],
            [(0, "lgpl-3", 1.0)],
        ),
        ("GNU General Public\n\nLicense version 3", [], []),
        ("Licensed under the Apache 2.0 License", [], [(0, "apache-2", 1.0)]),
        (
            "Under the Apache License, Version 2.0",
            [(2, "apache-2")],
            [(0, "apache-2", 6 / 7)],
        ),
        (
            "The MIT graduate was released under bail and lost the driving license.",
            [],
            [],
        ),
        ("All seats are reserved, and the rights to the film are sold.", [], []),
        (
            "the GNU General Public License as published by the FSF, either version 3 of it",
            [],
            [(0, "gpl-3", 1.0)],
        ),
        (
            "Licensed under the MIT License or the GNU General Public License version 2",
            [(1, "mit")],
            [(0, "gpl-2", 1.0), (0, "mit", 1.0)],
        ),
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(case[0] for case in cases))
    )
    assert collect_sorted(scanned_df.drop("n_words")) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    assert_no_python_or_cross_join(scanned_df)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000 + "released under the MIT license"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        *[(None, "All rights reserved")] * 2,
    ]
    assert collect_sorted(
        scan_licenses(add_conflicting_columns(make_documents_df(spark, rows)))
    ) == [
        *[(None, 3, [], [(0, "all-rights-reserved", 1.0)])] * 2,
        *(
            (doc_id, len(tokenize(text)), [], [])
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (20, 200_005, [(200_001, "mit")], [(0, "mit", 1.0)]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in ("plain", "All rights reserved")
    ]
    notices = [(0, "all-rights-reserved", 1.0)]
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, rows)).drop("phrases")
    ) == [
        (None, 1, []),
        (None, 3, notices),
        (1, 1, []),
        (1, 3, notices),
    ]


def test_custom_templates_without_phrases(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, "b a")]),
        [LicenseNotice("own", "A, B")],
        phrases=(),
    )
    assert collect_sorted(scanned_df) == [(1, 2, [], [(0, "own", 1.0)])]


def test_query_phrase_counts_match_brute_force(spark, small_folder):
    expected = []
    for doc_id, text in collect_sorted(
        read_table(spark, small_folder, "documents").select("doc_id", "text")
    ):
        words = tokenize(text)
        labels_by_offset = {
            offset: label
            for phrase, label in LICENSE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted({*labels_by_offset.values()})),
            )
        )
    result = collect_sorted(document_licenses(spark, small_folder))
    assert [row[:6] for row in result] == expected and any(row[2] for row in result)
    assert all(row[5] in row[6] and (row[7] > 0) == bool(row[6]) for row in result)
