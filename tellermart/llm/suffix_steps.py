"""Helpers for running suffix tree steps with low memory and disk usage."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tellermart.sources.scratch import materialize

# Clean up shuffle files once a step is materialized, and read task input in small batches.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(7 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, temporarily applying any step settings the session has not set."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STEP_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STEP_SETTINGS[key])
    try:
        return materialize(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. A worker would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
