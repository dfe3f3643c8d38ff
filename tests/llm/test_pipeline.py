"""Test the pipeline end to end on a corpus seeded with a test case for each stage."""

from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from cropledger.llm.queries import read_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_sentence,
    table,
    collect_sorted,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(
    spark, folder, texts: dict[int, str | None], benchmark_items: list[str]
) -> str:
    rows = [
        (n, text, "aa" if n < 20 else None, None, text and len(text))
        for n, text in texts.items()
    ]
    add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = table(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    rng = Random(17)
    footer = generate_sentence(rng, 60)
    benchmark_item = generate_sentence(rng, 20)
    clean_texts = {doc_id: generate_sentence(rng, 150) for doc_id in range(20)}
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in range(6)
    }
    texts |= {20: None, 21: "12345", 22: "ελληνικό κείμενο", 23: clean_texts[10]}
    texts |= {
        24: replace_random_words(rng, clean_texts[11], 1),
        25: f"{generate_sentence(rng, 300)} {benchmark_item}",
    }
    folder = write_tables(spark, tmp_path, texts, [benchmark_item])

    docs_df = read_table(spark, folder, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, folder)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = collect_sorted(
            docs_df.select("doc_id").subtract(output_df.select("doc_id"))
        )
        docs_df = output_df
    assert removed_ids == {
        "language_id": [(20,), (21,), (22,)],
        "line_dedup": [],
        "near_dedup": [(23,), (24,)],
        "decontamination": [(25,)],
    }
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (clean_texts | {5: texts[5]}).items()
    ]
    assert collect_sorted(docs_df.select("doc_id", "text", "n_chars")) == expected
    assert_conflicting_columns_preserved(docs_df)
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == collect_sorted(
        corpus_pipeline.pack(spark, docs_df, folder)
    )


def test_sequences_match_packing_layout(spark, small_folder):
    pieces = []
    for row in corpus_pipeline.run_to_sequences(spark, small_folder).collect():
        n_tokens = sum(row.lengths)
        assert len(row.ids) == 4 * (n_tokens if n_tokens.bit_count() == 1 else 2048)
        assert not any(row.ids[4 * n_tokens :])
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        ):
            pieces.append(
                (doc_id, length, zlib.crc32(row.ids[4 * (end - length) : 4 * end]))
            )
    layout_df = corpus_pipeline.run(spark, small_folder).select(
        "doc_id", "length", "ids_crc32"
    )
    assert pieces and sorted(pieces) == collect_sorted(layout_df)


def test_task_retries_do_not_change_results(spark, small_folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    docs_df = read_table(spark, small_folder, "documents")
    flaky_df = docs_df.repartition(2, "doc_id").mapInArrow(
        fail_first_attempt, docs_df.schema
    )
    for _, stage in corpus_pipeline.STAGES:
        assert collect_sorted(stage(spark, flaky_df, small_folder)) == collect_sorted(
            stage(spark, docs_df, small_folder)
        )


def test_all_stages_handle_invalid_utf8(spark, small_folder):
    # The text is deliberately corrupted.
    docs_df = spark.range(1, 2).selectExpr(
        "id AS doc_id", "string(X'6B61FF206CC3') text", "'aa' lang"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, small_folder).count() == 1


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, [])).count() == 0
    )


def test_interrupted_run_resumes_and_deletes_superseded_checkpoints(
    spark, small_folder, tmp_path, monkeypatch
):
    def instrument_stage(name: str, stage):
        def wrapper(*args, **kwargs):
            stage_calls.append(
                (
                    name,
                    sorted(path.name.split("-")[0] for path in scratch_dir.glob("*")),
                )
            )
            if len(stage_calls) == 4:
                raise OSError("stopped")
            return stage(*args, **kwargs)

        return name, wrapper

    expected = collect_sorted(corpus_pipeline.run(spark, small_folder))
    journal_path = str(tmp_path / "journal")
    stage_calls = []
    scratch_dir = tmp_path / "space"
    initial_conf = spark.conf.getAll
    monkeypatch.setattr(
        "cropledger.sources.scratch._shared_folder", lambda _: str(scratch_dir)
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*s) for s in corpus_pipeline.STAGES],
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, small_folder, journal_path)
    assert (
        collect_sorted(corpus_pipeline.run(spark, small_folder, journal_path))
        == expected
    )
    assert stage_calls == [
        ("language_id", []),
        ("line_dedup", ["filter_languages"]),
        ("near_dedup", ["remove_repeated_lines"]),
        *[("decontamination", ["remove_near_duplicates"])] * 2,
        ("packing", ["remove_benchmark_leaks", "remove_near_duplicates"]),
    ]
    assert (
        spark.conf.getAll == initial_conf
        and "parquet.hadoop.vectored.io.enabled" not in initial_conf
    )
    with pytest.raises(ValueError, match="has the stages"):
        corpus_pipeline.run_to_sequences(spark, small_folder, journal_path)


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, small_folder
):
    docs_df = table(
        spark, [(1, "ελληνικό"), (2, "12345"), (3, None)], "doc_id bigint, text string"
    )
    assert collect_sorted(
        corpus_pipeline.filter_languages(spark, docs_df, small_folder)
    ) == [(1, "ελληνικό")]
