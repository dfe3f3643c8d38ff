"""Tests for line deduplication against a brute-force reference, and the line index lifecycle."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from cropledger.llm.line_dedup import (
    dedup_lines,
    hash_lines,
    remove_lines,
    find_duplicate_lines,
)
from cropledger.llm.line_index import LineIndex
from cropledger.llm.queries import repeated_line_removal
from cropledger.llm.statements import REPEATED_LINE_REMOVAL_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_nulls_first,
    get_physical_plan,
    generate_sentence,
    collect_sorted,
    add_conflicting_columns,
)

FOOTER = "This footer is exactly forty characters."


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_nulls_first(result)


@pytest.mark.parametrize("n_batches", [1, 5])
def test_dedup_matches_brute_force_for_any_batch_count(spark, no_broadcasts, n_batches):
    rng = Random(6)
    line_pool = [generate_sentence(rng, 9) for _ in range(60)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ] * 4
    line_pool += [FOOTER, f" \t{FOOTER.upper()}\r", f"\u00a0{FOOTER}"] * 8
    rows = [
        (n * 7 - 50, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for n in range(90)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        *[rows[0]] * 5,
        (None, FOOTER),
        (rows[1][0], FOOTER),
    ]
    rows += [(2**62 + 1, f"{FOOTER}\n{FOOTER}"), (2**62, f"{FOOTER}\nshort\n" * 30_000)]
    deduped_df = dedup_lines(
        add_conflicting_columns(make_documents_df(spark, rows)), n_batches=n_batches
    )
    assert collect_sorted(
        deduped_df.select("doc_id", "deduped.*")
    ) == brute_force_line_dedup(rows)
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_index_compacts_resumes_and_keeps_line_from_first_batch(
    spark, settings, tmp_path
):
    index_dir = str(tmp_path / "line index")
    batches = [
        make_documents_df(spark, [(n, f"{FOOTER}\n{FOOTER} {n}")]) for n in range(5)
    ]
    run_layouts = []
    for batch_no, batch_df in enumerate(batches):
        settings({"spark.sql.shuffle.partitions": "3" if batch_no == 1 else "4"})
        index = LineIndex(spark, index_dir, buckets=4 + batch_no, fanout=2)
        index.add(batch_no, hash_lines(batch_df))
        run_layouts.append([(run.level, run.first, run.last) for run in index.runs()])
    assert run_layouts[1:] == [
        [(1, 0, 1)],
        [(1, 0, 1), (0, 2, 2)],
        [(2, 0, 3)],
        [(2, 0, 3), (0, 4, 4)],
    ]

    Path(index_dir, "level0-batches5to5-buckets4-abc").mkdir()
    index.add(4, hash_lines(batches[4]))
    assert [run.buckets for run in index.runs()] == [4, 4]
    assert collect_sorted(index.entries().drop("line_hash")) == [
        *((1, n) for n in range(5)),
        (5, 0),
    ]
    deduped_df = remove_lines(
        batches[4], find_duplicate_lines(hash_lines(batches[4]), index)
    )
    assert deduped_df.first().deduped == (f"{FOOTER} 4", 2, 1)
    unseen_df = index.unseen(
        hash_lines(
            make_documents_df(spark, [(9, f"{FOOTER} 1\n{FOOTER} 4\n{FOOTER} 9")])
        )
    )
    assert (
        get_physical_plan(unseen_df).count("SortMergeJoin")
        == 2
        == get_physical_plan(unseen_df).count("Bucketed: true")
    )
    assert get_physical_plan(unseen_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted(unseen_df.select("line_no")) == [(2,)]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_query_matches_reference_sql(spark, small_folder):
    result_df = repeated_line_removal(spark, small_folder)
    assert_matches_sql(result_df, REPEATED_LINE_REMOVAL_SQL, small_folder)
    assert result_df.filter("n_dropped > 0").count()
