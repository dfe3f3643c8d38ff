"""An incremental, LSM-style index of line hashes, stored as levels of sorted runs in a folder.

Each batch of documents adds a level 0 run: a Parquet table, bucketed and sorted by hash, with the
batch's document count per line. A batch owns the lines that remain after a sort-merge anti-join
against all earlier runs. Because the runs are bucketed, the join shuffles only the new batch. When
a level reaches ``fanout`` runs, they are compacted into one run on the next level, so the number
of runs grows logarithmically with the number of batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, pmod

from cropledger.execution import cached
from cropledger.llm.frames import create_literal_table, get_shuffle_partitions
from cropledger.sources.filesystem import FileSystem

_COLUMNS = "line_hash binary, n_docs bigint, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class IndexRun:
    """A committed run covering batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


class LineIndex:
    """A single-writer index of line hashes, backed by the runs in one folder.

    A run becomes visible only after its write commits, and a compacted run supersedes its inputs
    without deleting them. An interrupted job can therefore be safely rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int, fanout: int = 4
    ) -> None:
        """Open the index. ``buckets`` sets the files per run and is ignored if runs exist."""
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark, self._fanout = spark, fanout
        self._files = FileSystem(spark, folder)
        self._folder = self._files.qualified(folder)
        self._buckets = next((run.buckets for run in self.runs()), buckets)

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest batches first."""
        committed_runs = [
            IndexRun(*map(int, match.groups()), f"{self._folder}/{name}")
            for name in self._files.names(self._folder)
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and self._files.exists(f"{self._folder}/{name}/_SUCCESS")
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_no: int, lines: DataFrame) -> None:
        """Index a batch of (``doc_id``, ``line_hash``) rows, then compact any full levels.

        A line not seen in earlier batches is owned by the batch's largest ``doc_id`` containing it.
        Batch numbers must increase; a batch at or below the last indexed number is skipped.
        """
        runs = self.runs()
        if not runs or batch_no > runs[-1].last:
            line_stats = lines.groupBy("line_hash").agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").cast("bigint").alias("owner"),
            )
            with cached(line_stats) as cached_stats:
                new_lines = self.unseen(cached_stats.select("line_hash", "owner"))
                entries = cached_stats.drop("owner").join(
                    new_lines.hint("merge"), "line_hash", "left"
                )
                self._write(entries, 0, batch_no, batch_no)
        self._compact()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet in the index."""
        if self._buckets != get_shuffle_partitions(self._spark):
            lines = lines.repartition(self._buckets, "line_hash")
        for run in self.runs():
            lines = lines.join(
                self._read_bucketed(run).hint("merge"), "line_hash", "left_anti"
            )
        return lines

    def entries(self) -> DataFrame:
        """Return every indexed ``line_hash`` with its total ``n_docs`` and its ``owner``."""
        return self._merged(self.runs())

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self._fanout:
                return
            self._write(
                self._merged(level_runs),
                level_runs[0].level + 1,
                level_runs[0].first,
                level_runs[-1].last,
            )

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Merge runs as plain files: Spark 4.1 can split groups in a union of bucketed scans."""
        if not runs:
            return create_literal_table(self._spark, [], _COLUMNS)
        return (
            self._spark.read.schema(_COLUMNS)
            .parquet(*(run.path for run in runs))
            .groupBy("line_hash")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner"))
        )

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        buckets = self._buckets
        # With one bucket per shuffle partition, the entries are already partitioned by bucket.
        if buckets != get_shuffle_partitions(self._spark):
            entries = entries.repartition(pmod(F.hash("line_hash"), lit(buckets)))
        path = f"{self._folder}/level{level}-batches{first_batch}to{last_batch}-buckets{buckets}-{uuid4().hex}"
        with self._table_name() as table:
            writer = entries.write.bucketBy(buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, format="parquet", path=path)

    def _read_bucketed(self, run: IndexRun) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_COLUMNS}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
                path=run.path,
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in the catalog.

        The table is external, so dropping it on exit leaves the data files in place.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
