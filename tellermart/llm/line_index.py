"""A persistent index of line hashes, stored as sorted runs with LSM-style tiered compaction.

Each run is a bucketed table sorted by hash, and each hash belongs to only one run. A batch is
shuffled and sorted once, then sort-merge anti-joined against every run. The remaining hashes form
a new level 0 run. When a level reaches ``fan_in`` runs, they are compacted into one run on the next
level, so the run count is logarithmic in the number of batches. Lookups never shuffle the runs.
"""

import json
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.sources.scratch import cached
from tellermart.sources.store import Commit, TableStore

FAN_IN = 3

# Table of occurrences of lines that were already indexed by an earlier batch.
_REPEAT_OCCURRENCES = "later_sightings"
_INDEX_SCHEMA = "line_hash binary, n_documents bigint, keeper bigint"


class SortedRun(NamedTuple):
    """A sorted run. ``name`` is both its directory name and its session catalog table name."""

    level: int
    name: str


class LineIndex:
    """Track the document count and maximum document ID for each distinct line.

    The index is persisted in ``store``, and each batch is committed atomically. The bucket count
    is fixed to the session's shuffle partition count when the first batch is added.
    """

    def __init__(self, store: TableStore, fan_in: int = FAN_IN) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._store = store
        self._spark = store.spark
        self._fan_in = fan_in
        shuffle_partitions = self._spark.conf.get("spark.sql.shuffle.partitions")
        self._buckets = int(store.marks.get("buckets", shuffle_partitions))

    @property
    def runs(self) -> list[SortedRun]:
        """The current runs, oldest and largest first."""
        return [
            SortedRun(*run) for run in json.loads(self._store.marks.get("runs", "[]"))
        ]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``line_hash`` rows. Batches must not share documents.

        A previously added ``batch_id`` is skipped, so an interrupted job can safely be rerun.
        """
        committed_batches = json.loads(self._store.marks.get("batches", "[]"))
        if batch_id in committed_batches:
            return
        line_documents = lines.select(
            "line_hash", F.col("doc_id").alias("keeper")
        ).distinct()
        occurrences = _totals(line_documents.withColumn("n_documents", F.lit(1)))
        runs = self.runs
        with cached(
            self._bucketed(occurrences)
        ) as batch_counts, self._store.commit() as commit:
            new_run = self._write_run(0, reduce(self._absent_from, runs, batch_counts))
            if runs:
                commit.append(
                    _REPEAT_OCCURRENCES, self._absent_from(batch_counts, new_run)
                )
            commit.marks.update(
                runs=json.dumps(self._compact([*runs, new_run], commit)),
                batches=json.dumps([*committed_batches, batch_id]),
                buckets=self._buckets,
            )

    def common_lines(self, min_documents: int) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` (max ID) for lines in at least ``min_documents``."""
        empty = self._spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_INDEX_SCHEMA}>>"))
        )
        repeats = (
            self._store.read(_REPEAT_OCCURRENCES)
            if _REPEAT_OCCURRENCES in self._store.tables
            else empty
        )
        repeat_counts = self._bucketed(_totals(repeats)).toDF(
            "line_hash", "n_later", "later_keeper"
        )
        run_results = [
            self.read_run(run)
            .join(repeat_counts.hint("merge"), "line_hash", "left")
            .where(
                F.col("n_documents") + F.coalesce("n_later", F.lit(0)) >= min_documents
            )
            .select("line_hash", F.greatest("keeper", "later_keeper").alias("keeper"))
            for run in self.runs
        ]
        return _union(run_results) if run_results else empty.drop("n_documents")

    def read_run(self, run: SortedRun) -> DataFrame:
        """Read a run through the catalog so that Spark can use its bucketing metadata."""
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return self._spark.table(run.name)

    def close(self) -> None:
        """Unregister the runs from the session catalog, leaving the index files intact."""
        self._unregister(self.runs)

    def _unregister(self, runs: list[SortedRun]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")

    def _absent_from(self, occurrences: DataFrame, run: SortedRun) -> DataFrame:
        return occurrences.join(
            self.read_run(run).hint("merge"), "line_hash", "left_anti"
        )

    def _compact(self, runs: list[SortedRun], commit: Commit) -> list[SortedRun]:
        """Recursively compact full levels, re-aggregating repeat occurrences when level 0 fills."""
        level = runs[-1].level
        level_runs = [run for run in runs if run.level == level]
        if len(level_runs) < self._fan_in:
            return runs
        if level == 0:
            commit.replace(
                _REPEAT_OCCURRENCES, _totals(commit.read(_REPEAT_OCCURRENCES))
            )
        merged_run = self._write_run(
            level + 1, self._bucketed(_union(map(self.read_run, level_runs)))
        )
        self._unregister(level_runs)
        return self._compact([*runs[: -len(level_runs)], merged_run], commit)

    def _write_run(self, level: int, df: DataFrame) -> SortedRun:
        """Write a run as an external table, so dropping the table does not delete its files."""
        run = SortedRun(level, f"line_run_{uuid4().hex}")
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(run.name, format="parquet", path=self._location(run))
        return run

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "line_hash").sortWithinPartitions(
            "line_hash"
        )

    def _location(self, run: SortedRun) -> str:
        return f"{self._store.location}/runs/level-{run.level}/{run.name}"


def _totals(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("line_hash").agg(
        F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
