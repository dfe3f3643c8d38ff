"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from cropledger.sources.filesystem import FileSystem


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs in one process may fall back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="cropledger-")
        )
    return context.getCheckpointDir()


def _shared_folder(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None) or _get_checkpoint_folder(spark)
    ).rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new folder in shared scratch storage."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a new scratch folder that is deleted on exit."""
    return FileSystem(spark, _shared_folder(spark)).temporary_folder(prefix)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage, truncating the lineage."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a staging table that is deleted on exit.

    Unlike a cache, it survives executor loss without recomputation, so all actions in the block
    see the same rows, and Spark has accurate size statistics when planning joins.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "staged") as folder:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged_with_figures(
    rows: DataFrame, **aggregates: Column
) -> Iterator[tuple[DataFrame, Row]]:
    """Like ``staged``, but also yield metrics observed during the write, without an extra job.

    Only successful task attempts are counted, so the metrics match the stored rows.
    """
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    with staged(rows.observe(observation, *metrics)) as staged_df:
        yield staged_df, Row(**observation.get)
