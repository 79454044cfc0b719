"""An output store with atomic multi-table commits.

Every write goes to a new subdirectory, ``<table>/_parts/version=<n>-<token>``. It becomes visible
once listed in a small manifest, ``_commits/<n>.json``. A run that stops before committing leaves
the previous state intact, and files are never overwritten or deleted. A store supports only one
writer at a time.

Readers skip directories prefixed with an underscore, so reading ``<table>`` directly can't mix
stale, uncommitted and current rows. Use :meth:`TableStore.read`, ``create_views`` or ``paths``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellermart.session import run_concurrently
from tellermart.sources.csv import read_csv, write_csv
from tellermart.sources.files import Folder
from tellermart.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

MarkerValue = str | int


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: file format, schema and part directories, oldest first."""

    file_format: str
    schema: dict
    parts: list[str]

    def with_parts(self, parts: list[str]) -> StoredTable:
        """Return a copy of this entry with the given part directories."""
        return StoredTable(self.file_format, self.schema, parts)


class TableStore:
    """The tables under ``location``, as of the latest commit when the store was opened.

    ``marks`` holds the progress markers that jobs commit along with their tables.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._log = Folder(spark, f"{self.location}/_commits")
        self.version = self._log.count_numbered(_manifest_name)
        self.marks: dict[str, MarkerValue] = {}
        self.tables: dict[str, StoredTable] = {}
        if self.version:
            manifest = json.loads(self._log.read_text(_manifest_name(self.version)))
            self.marks = manifest["marks"]
            self.tables = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }

    def child(self, name: str) -> TableStore:
        """Open an independent store in a subdirectory."""
        return TableStore(self.spark, f"{self.location}/{name}")

    def read(self, name: str, after_part: str | None = None) -> DataFrame:
        """Read a table, or only the rows appended after ``after_part`` if given."""
        if name not in self.tables:
            raise KeyError(f"{self.location} holds no table {name}")
        table = self.tables[name]
        start_index = table.parts.index(after_part) + 1 if after_part else 0
        return _read_table(self, name, table.with_parts(table.parts[start_index:]))

    def paths(self, name: str) -> list[str]:
        """Return a table's current part directories, for tools that read files directly."""
        return [f"{self.location}/{name}/{part}" for part in self.tables[name].parts]

    def create_views(self) -> None:
        """Register each table's current snapshot as a Spark SQL temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace one table in a single commit and return the written rows."""
        with self.commit() as commit:
            return commit.replace(name, rows, partition_by)

    def record(self, **marks: MarkerValue) -> None:
        """Commit progress markers without changing any table."""
        self._publish(self.tables, marks)

    @contextmanager
    def commit(self, **marks: MarkerValue) -> Iterator[Commit]:
        """Commit the block's writes and ``marks`` atomically, unless the block raises."""
        commit = Commit(self, marks)
        yield commit
        self._publish(commit.tables, commit.marks)

    def _publish(
        self, tables: dict[str, StoredTable], new_marks: Mapping[str, MarkerValue]
    ) -> None:
        marks = {**self.marks, **new_marks}
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps({"marks": marks, "tables": entries})
        self._log.create_text(_manifest_name(self.version + 1), manifest)
        changed = sorted(
            name for name in tables if tables[name] != self.tables.get(name)
        )
        logger.info(
            "committed %s to %s with marks %s", changed, self.location, dict(new_marks)
        )
        self.version, self.marks, self.tables = self.version + 1, marks, tables


class Commit:
    """A set of pending writes. Each write returns its rows, read back from storage."""

    def __init__(self, store: TableStore, marks: Mapping[str, MarkerValue]) -> None:
        self.store = store
        self.marks = dict(marks)
        self.tables = dict(store.tables)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this commit's pending writes."""
        return _read_table(self.store, name, self.tables[name])

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the entire table with ``rows``."""
        part = f"_parts/version={self.store.version + 1}-{uuid4().hex[:8]}"
        path = f"{self.store.location}/{name}/{part}"
        if file_format == "csv":
            write_csv(rows, path)
        else:
            rows.write.parquet(path, partitionBy=partition_by)
        self.tables[name] = StoredTable(
            file_format, rows.schema.toNullable().jsonValue(), [part]
        )
        return _read_table(self.store, name, self.tables[name])

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Replace multiple tables, writing them concurrently."""
        write = partial(self.replace, file_format=file_format)
        jobs = {name: partial(write, name, rows) for name, rows in tables.items()}
        return run_concurrently(self.store.spark, jobs)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed. Existing files are not modified."""
        existing = self.tables.get(name)
        if existing is None:
            return self.replace(name, rows, partition_by)
        if (
            StructType.fromJson(existing.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"rows to append to {name} have other columns or types than the table"
            )
        written_df = self.replace(name, rows, partition_by, existing.file_format)
        self.tables[name] = existing.with_parts(
            existing.parts + self.tables[name].parts
        )
        return written_df

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Iterable[object]
    ) -> DataFrame:
        """Replace the partitions for ``values`` (e.g. days or months) with ``rows``.

        Any other partitions present in ``rows`` are also replaced.
        """
        existing_parts = self.tables[name].parts if name in self.tables else []
        written_df = self.replace(name, rows.hint("rebalance", column), column)
        [part] = self.tables[name].parts
        entries = Folder(
            self.store.spark, f"{self.store.location}/{name}/{part}"
        ).names()
        replaced_partitions = {f"{column}={value}" for value in values}.union(entries)
        retained_parts = [
            path
            for path in existing_parts
            if path.rpartition("/")[2] not in replaced_partitions
        ]
        new_parts = [
            f"{part}/{entry}" for entry in entries if entry.startswith(f"{column}=")
        ]
        self.tables[name] = self.tables[name].with_parts(retained_parts + new_parts)
        return written_df

    def expire(self, name: str, needed: Column) -> None:
        """Drop a table's oldest parts from the manifest until one has a row matching ``needed``."""
        table = self.tables[name]

        def is_expired(part: str) -> bool:
            return (
                _read_table(self.store, name, table.with_parts([part]))
                .where(needed)
                .isEmpty()
            )

        self.tables[name] = table.with_parts(list(dropwhile(is_expired, table.parts)))

    def retire(self, name: str) -> None:
        """Drop a table from the manifest without deleting its files."""
        del self.tables[name]


def open_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open a job's output store at ``output_dir``, or in a scratch directory for a dry run."""
    return TableStore(spark, output_dir or create_scratch_folder(spark))


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _read_table(store: TableStore, name: str, table: StoredTable) -> DataFrame:
    schema = StructType.fromJson(table.schema)
    root = f"{store.location}/{name}"
    paths = [f"{root}/{part}" for part in table.parts]
    if table.file_format == "csv":
        return read_csv(store.spark, paths, schema)
    return (
        store.spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)[schema.names]
    )
