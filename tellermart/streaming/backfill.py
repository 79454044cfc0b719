"""Replay stored tables through a streaming job in arrival order.

A new job uses this to backfill historical data before it processes live files.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellermart.feeds.arrivals import filter_by_arrival_time, compute_batch_cutoffs
from tellermart.operators.reshape import union_by_name
from tellermart.sources.files import Folder
from tellermart.sources.schemas import Table
from tellermart.sources.store import TableStore
from tellermart.streaming.runner import read_landing

# A time range covers few input splits of a stored table. Small files spread it across all tasks.
ROWS_PER_FILE = 250_000


def backfill(
    landing_store: TableStore,
    history: Mapping[Table, DataFrame],
    start_job: Callable[..., StreamingQuery],
    num_batches: int,
) -> None:
    """Copy history to the landing folder in time-ranged batches, running the job after each.

    ``start_job`` receives one stream per table. Batch cutoffs are persisted before copying, so a
    restart resumes with the same cutoffs, and a later run adds only newly arrived rows.
    """
    spark = landing_store.spark
    cutoffs = _plan_cutoffs(landing_store, history, num_batches)
    for batch_number, (start, end) in enumerate(pairwise([None, *cutoffs]), 1):
        was_written = [
            _write_to_landing(
                filter_by_arrival_time(df, start, end),
                landing_store,
                table,
                f"backfill-{batch_number}",
            )
            for table, df in history.items()
        ]
        if any(was_written) or end == cutoffs[-1]:
            streams = [
                read_landing(spark, landing_store.location, table) for table in history
            ]
            start_job(*streams).awaitTermination()


def _plan_cutoffs(
    landing_store: TableStore, history: Mapping[Table, DataFrame], num_batches: int
) -> list[datetime]:
    saved_cutoffs = [
        datetime.fromisoformat(text)
        for text in landing_store.marks.get("cutoffs", "").split()
    ]
    arrival_times_df = union_by_name(df.select("created_at") for df in history.values())
    new_cutoffs = [
        end
        for end in compute_batch_cutoffs(arrival_times_df, num_batches)
        if not saved_cutoffs or end > saved_cutoffs[-1]
    ]
    if new_cutoffs:
        landing_store.record(
            cutoffs=" ".join(end.isoformat() for end in saved_cutoffs + new_cutoffs)
        )
    return saved_cutoffs + new_cutoffs


def _write_to_landing(
    df: DataFrame, landing_store: TableStore, table: Table, batch_name: str
) -> bool:
    """Atomically write a batch to a table's landing folder. Return False if it already exists."""
    folder = Folder(landing_store.spark, f"{landing_store.location}/{table.name}")
    if folder.has(batch_name):
        return False
    staging_name = f"_draft-{uuid4().hex}"
    writer = df.select(*table.columns).write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.parquet(folder.path(staging_name))
    folder.rename(staging_name, batch_name)
    return True
