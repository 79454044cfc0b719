"""CSV reader and writer for lossless round trips.

Files are UTF-8 with a header. Quotes are doubled inside quoted fields. A null is an empty field
and an empty string is ``""``.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A multiline CSV file is read by a single task, so keep files small.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


class LineFormat(NamedTuple):
    """A file's line separator and whether quoted fields may contain line breaks.

    Multiline files are not splittable, so large tables should be delivered as many files.
    """

    end: str = "\n"
    break_in_fields: bool = True


DEFAULT_LINE_FORMAT = LineFormat()


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV to a new directory, with at most ``ROWS_PER_FILE`` rows per file."""
    writer = rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Read CSV files, failing the job if a header or value doesn't match the schema."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        paths,
        schema=StructType([StructField(name, StringType()) for name in schema.names]),
        lineSep=line_format.end,
        multiLine=line_format.break_in_fields,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
        nullValue=uuid4().hex,
    )
    return raw_df.select(*(_cast_field(field).alias(field.name) for field in schema))


def _cast_field(field: StructField) -> Column:
    """Cast a field without precision loss. Spark's CSV reader would round it or strip commas."""
    raw_value = F.col(field.name)
    data_type = field.dataType
    match data_type:
        case StringType():
            return raw_value
        case IntegralType():
            pattern = r"(-?\d+)(?:\.0+)?"
        case DecimalType():
            pattern = rf"(-?\d+(?:\.\d{{0,{data_type.scale}}}0*)?)"
        case DateType():
            pattern = f"({_DATE_PATTERN})"
        case TimestampNTZType():
            pattern = rf"({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}}0*)?)"
        case _:
            pattern = "(.+)"
    parsed_value = F.regexp_extract(raw_value, rf"\A{pattern}\z", 1).try_cast(data_type)
    error_message = F.concat(
        F.lit(f"{field.name} is not a valid {data_type.simpleString()}: "), raw_value
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(parsed_value, F.raise_error(error_message))
    )
