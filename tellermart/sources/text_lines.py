"""Readers that load incoming text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellermart.operators.ordering import with_file_position
from tellermart.sources.files import Folder
from tellermart.sources.parquet import read_table
from tellermart.sources.schemas import EXTRACT_LINES

EXTRACTS_DIR = "transaction_extracts"


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily transaction extract lines from text files if present, otherwise from Parquet."""
    folder = Folder(spark, data_dir)
    if folder.has(EXTRACTS_DIR):
        return read_numbered_lines(spark, folder.path(EXTRACTS_DIR))
    return read_table(spark, data_dir, EXTRACT_LINES)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's files as numbered lines, using modification time as ``received_at``."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("raw_line"),
    )
    line_no = (F.col("rows_before") + 1).cast("int")
    numbered_lines = with_file_position(lines, "file_name").withColumn(
        "line_no", line_no
    )
    return numbered_lines.select(*EXTRACT_LINES.columns)
