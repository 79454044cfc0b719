"""Read a landing folder as a stream, and commit each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellermart.sources.files import Folder
from tellermart.sources.schemas import Table
from tellermart.sources.store import Commit, TableStore

_LAST_BATCH_KEY = "last_batch"
_CHECKPOINT_DIR = "_checkpoint"

# The state holds an entry for every record ever seen, so keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def read_landing(spark: SparkSession, landing_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<table>`` as a stream with the table's schema.

    Files must appear atomically and in ``created_at`` order.
    """
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    return reader.parquet(f"{landing_dir}/{table.name}")


def start(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` every ``interval``, or if unset, process all available data and stop.

    The batch ID is committed together with the batch's writes, so a batch that Spark replays after
    a restart is detected and writes nothing.
    """
    folder = Folder(store.spark, store.location)
    if _LAST_BATCH_KEY in store.marks and not folder.has(_CHECKPOINT_DIR):
        raise FileNotFoundError(
            f"{folder.path(_CHECKPOINT_DIR)} is gone; start over in a new folder"
        )

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(_LAST_BATCH_KEY, -1):
            # Spark commits the streaming state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(**{_LAST_BATCH_KEY: batch_id}) as commit:
            process_batch(batch_df, commit)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", folder.path(_CHECKPOINT_DIR))
        .trigger(**trigger)
        .foreachBatch(commit_batch_once)
    )
    with _QUERY_START_LOCK, _default_state_settings(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
