"""Upsert a feed of full-row updates into a stored table.

Each batch is appended to a staging table of pending changes, so ingestion cost depends only on
batch size. Staged changes are merged into the target once per run, regardless of the batch count.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.feeds.arrivals import pending_batches
from tellermart.operators.dedup import get_latest_versions
from tellermart.operators.joins import prefilter
from tellermart.quality.values import broken_checks
from tellermart.sources.schemas import Table
from tellermart.sources.store import MarkerValue, TableStore

CHANGES_TABLE = "pending_changes"
REJECTED_TABLE = "refused_updates"


def upsert(target: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest update for each key and record the outcome in ``merge_action``.

    Any update overwrites a record from the initial load. After that only a newer one does, so
    applying updates is idempotent and order-independent.
    """

    def version(side: str) -> Column:
        return F.struct(f"{side}.updated_at", f"{side}.created_at")

    row_struct = F.struct(*table.columns)
    old = target.select(table.key, row_struct.alias("old"), "merge_action")
    new = get_latest_versions(updates, table.key).select(
        table.key, row_struct.alias("new")
    )

    action = F.col("merge_action")
    has_update = F.col("new").isNotNull()
    first_update = has_update & (action == "kept")
    use_new = (
        action.isNull()
        | first_update
        | (has_update & (version("new") > version("old")))
    )
    outcome = (
        F.when(action.isNull(), "inserted")
        .when(first_update, "updated")
        .otherwise(action)
    )
    return (
        old.join(new, table.key, "full")
        .withColumn("record", F.when(use_new, F.col("new")).otherwise(F.col("old")))
        .select("record.*", outcome.alias("merge_action"))
    )


@dataclass(frozen=True)
class UpsertJob:
    """Upsert job for one table in a dedicated store. ``checked`` enables data quality checks."""

    store: TableStore
    table: Table
    checked: bool = False

    def run(
        self, records: DataFrame, feed: DataFrame, cutoffs: Iterable[datetime]
    ) -> DataFrame:
        """Apply pending updates that arrived before each cutoff and return the stored table."""
        self.start_from(records)
        for batch, marks in pending_batches(self.store, feed, self.table.key, cutoffs):
            self.take_in(batch, **marks)
        return self.fold()

    def start_from(self, records: DataFrame) -> None:
        """Initialize the table from ``records`` (one per key) if it doesn't exist."""
        if self.table.name not in self.store.tables:
            initial_rows = records.select(
                *self.table.columns, F.lit("kept").alias("merge_action")
            )
            self.store.replace(self.table.name, initial_rows)

    def take_in(self, updates: DataFrame, **marks: MarkerValue) -> None:
        """Stage a batch as pending changes and quarantine rejected updates without duplicates."""
        with self.store.commit(**marks) as commit:
            if self.checked:
                validated = updates.withColumn(
                    "broken_checks", broken_checks(self.table)
                )
                is_valid = F.size("broken_checks") == 0
                commit.append(
                    REJECTED_TABLE, self._not_yet_refused(validated.where(~is_valid))
                )
                updates = validated.where(is_valid)
            commit.append(CHANGES_TABLE, updates.select(*self.table.columns))

    def fold(self) -> DataFrame:
        """Upsert the pending changes into the target table and return it."""
        if CHANGES_TABLE in self.store.tables:
            target = self.store.read(self.table.name)
            changes = self.store.read(CHANGES_TABLE)
            with self.store.commit() as commit:
                commit.replace(self.table.name, upsert(target, changes, self.table))
                commit.retire(CHANGES_TABLE)
        return self.store.read(self.table.name)

    def _not_yet_refused(self, rejects: DataFrame) -> DataFrame:
        if REJECTED_TABLE not in self.store.tables:
            return rejects.distinct()
        return rejects.subtract(
            prefilter(self.store.read(REJECTED_TABLE), rejects, self.table.key)
        )
