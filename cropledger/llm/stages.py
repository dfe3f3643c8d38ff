"""Running a long chain of corpus stages, so that it can be resumed and does not fill the disk."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cropledger.execution import repartition_small_scan
from cropledger.llm.batches import LOW_MEMORY_READ_OPTIONS, lean_buffers
from cropledger.llm.frames import TempTableTracker, materialize
from cropledger.sources.filesystem import FileSystem

# A stage takes the session, the documents and the folder of the input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def stored_stage(compute: Stage) -> Stage:
    """Make a stage do all its work with ``lean_buffers``, and keep just its result as a table."""

    @wraps(compute)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        working = TempTableTracker(spark)
        try:
            with lean_buffers(spark):
                with working.collecting():
                    rows = compute(spark, repartition_small_scan(docs), sf_dir)
                return materialize(
                    rows,
                    compute.__name__,
                    compression="zstd",
                    **LOW_MEMORY_READ_OPTIONS,
                )
        finally:
            working.free()

    return stage


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], source: str, journal: str
) -> DataFrame:
    """Apply the named stages in turn, each of which is a ``stored_stage``.

    Every finished stage is noted in the folder ``journal``. Given the journal of a stopped run over
    the same ``source`` folder, this goes on after the last stage noted there, and raises if that
    was another job's. Once a stage is noted, its input is deleted if this run has written it, so at
    most two of its results exist at a time.
    """
    spark = docs.sparkSession
    files = FileSystem(docs.sparkSession, journal)
    names = [name for name, _ in stages]
    done = sum(name.endswith(".json") for name in files.names(journal))
    if done:
        note = json.loads(files.read_text(f"{journal}/{done}.json"))
        if (note["source"], note["stages"]) != (source, names[:done]):
            raise ValueError(
                f"{journal} has the stages {note['stages']} over {note['source']}"
            )
        docs = spark.read.parquet(note["result"])

    superseded = TempTableTracker(spark)
    for number, (_, stage) in enumerate(stages[done:], done + 1):
        result = TempTableTracker(spark)
        with result.collecting():
            docs = stage(spark, docs, source)
        note = {
            "source": source,
            "stages": names[:number],
            "result": result.folders[-1],
        }
        files.create_text(f"{journal}/{number}.json", json.dumps(note))
        superseded.free()
        superseded = result
    return docs
