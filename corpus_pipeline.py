"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables, and returns its output as read back from Parquet. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty table; see the
individual operators for other edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from cropledger.llm.decontamination import drop_contaminated
from cropledger.llm.frames import get_unique_column_name
from cropledger.llm.language_id import filter_known_languages
from cropledger.llm.line_dedup import dedup_lines
from cropledger.llm.near_duplicates import drop_near_duplicates
from cropledger.llm.queries import (
    packing_layout,
    train_profiles_on_training_fold,
    read_table,
    training_sequences,
)
from cropledger.llm.stages import Stage, run_stages, stored_stage
from cropledger.session import build_session
from cropledger.sources.scratch import create_scratch_folder


@stored_stage
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    If ``lang`` is missing or all null, no language profiles are trained and every document
    containing a letter is kept.
    """
    labelled_df = (
        docs
        if "lang" in docs.columns
        else docs.withColumn("lang", expr("string(NULL)"))
    )
    return filter_known_languages(docs, train_profiles_on_training_fold(labelled_df))


@stored_stage
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove common lines and update ``n_chars`` for modified documents; no rows are dropped."""
    temp_col = get_unique_column_name(docs, "deduped")
    text = col(temp_col)["text"]
    is_modified = col(temp_col)["n_dropped"] > 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length(text)).otherwise(col("n_chars"))
    return dedup_lines(docs, output_col=temp_col).withColumns(updates).drop(temp_col)


@stored_stage
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs)


@stored_stage
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@stored_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, one row per segment; a null or empty text is one token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def _run_pipeline(
    stages: Sequence[tuple[str, Stage]],
    spark: SparkSession,
    sf_dir: str,
    journal: str | None,
) -> DataFrame:
    journal = journal or create_scratch_folder(spark, "journal")
    return run_stages(
        read_table(spark, sf_dir, "documents"), stages, str(sf_dir), journal
    )


def run(spark: SparkSession, sf_dir: str, journal: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output for the next stage.

    Pass the ``journal`` folder of an interrupted run to resume it, skipping completed stages.
    """
    return _run_pipeline(STAGES, spark, sf_dir, journal)


@stored_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row of token ids per sequence."""
    return training_sequences(docs)


def run_to_sequences(
    spark: SparkSession, sf_dir: str, journal: str | None = None
) -> DataFrame:
    """Like ``run``, but return training-ready output: one row of token ids per sequence."""
    return _run_pipeline(
        [*STAGES[:-1], ("sequences", pack_sequences)], spark, sf_dir, journal
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="new folder for the last stage's result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the token ids, not the layout of the pieces",
    )
    parser.add_argument(
        "--journal", help="shared folder by which a stopped run can be resumed"
    )
    args = parser.parse_args(argv)
    job = run_to_sequences if args.sequences else run
    job(build_session(), args.folder, args.journal).write.parquet(args.output)


if __name__ == "__main__":
    main()
