"""Split a feed into batches by arrival time and track which deliveries have been ingested."""

import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions.dates import timestamp_literal
from tellermart.sources.store import MarkerValue, TableStore

_INGESTED_DELIVERIES = "deliveries"
_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
_MIN_ARRIVAL_TIME = datetime(1900, 1, 1)


def compute_batch_cutoffs(feed: DataFrame, num_batches: int) -> list[datetime]:
    """Split the feed's arrival time range into equal intervals and return their end times."""
    if num_batches < 1:
        raise ValueError(f"a feed needs at least one batch, got {num_batches}")
    earliest, latest = feed.agg(F.min("created_at"), F.max("created_at")).first()
    if earliest is None:
        return [_MIN_ARRIVAL_TIME]
    span = latest - earliest + timedelta(microseconds=1)
    return sorted(
        {earliest + span * i // num_batches for i in range(1, num_batches + 1)}
    )


def filter_by_arrival_time(
    feed: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return rows that arrived in ``[start, end)``, with no lower bound if ``start`` is None."""
    df = feed.where(F.col("created_at") < timestamp_literal(end))
    return df.where(F.col("created_at") >= timestamp_literal(start)) if start else df


def pending_batches(
    store: TableStore, feed: DataFrame, key: str, cutoffs: Iterable[datetime]
) -> Iterator[tuple[DataFrame, dict[str, MarkerValue]]]:
    """Yield the unprocessed batch before each cutoff, along with the markers to commit with it.

    The store tracks a checksum per daily delivery. If a day gains rows, however old their
    timestamps, the whole day is replayed, so ingestion must be idempotent.
    A store's first batch is yielded even if it is empty.
    """
    cutoffs = sorted(cutoffs)
    arrivals = filter_by_arrival_time(feed, None, cutoffs[-1])
    arrival_date = F.col("created_at").cast("date").cast("string")
    row_hash = F.xxhash64(
        key, *(name for name in feed.columns if name in _TIMESTAMP_COLUMNS)
    )
    checksum = F.xxhash64(F.count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    deliveries = (
        arrivals.groupBy(arrival_date).agg(checksum, F.max("created_at")).collect()
    )

    ingested = json.loads(store.marks.get(_INGESTED_DELIVERIES, "{}"))
    for end in cutoffs:
        complete = {
            day: day_checksum
            for day, day_checksum, latest in deliveries
            if latest < end
        }
        pending = dict(complete.items() - ingested.items())
        if pending or _INGESTED_DELIVERIES not in store.marks:
            ingested |= pending
            start = datetime.fromisoformat(min(pending)) if pending else None
            batch = filter_by_arrival_time(arrivals, start, end).where(
                arrival_date.isin(list(pending))
            )
            yield batch, {_INGESTED_DELIVERIES: json.dumps(ingested)}
