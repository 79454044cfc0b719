"""Reader for tables stored as ``<table>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from tellermart.sources.schemas import Table


def get_parquet_name(table: Table) -> str:
    """Return the name of a table's Parquet file or directory."""
    return f"{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(
        f"{data_dir}/{get_parquet_name(table)}"
    )
