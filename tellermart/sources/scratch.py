"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tellermart.session import is_local_mode
from tellermart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors and deleted on application exit."""
    return Folder(spark, _get_shared_folder(spark)).create_temporary("tellermart")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame, location: str) -> Iterator[DataFrame]:
    """Stage ``rows`` in a new hidden directory under ``location`` until the context exits.

    Unlike a cache, the staged Parquet table is compressed and columnar even for nested fields.
    """
    with Folder(rows.sparkSession, location).temporary("_staged") as folder:
        yield _write_and_read(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
