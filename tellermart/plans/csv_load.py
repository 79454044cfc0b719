"""Load the seven CSV extracts into typed mart tables, and export a mart in the same format."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tellermart.cleaning.impute import apply_defaults
from tellermart.functions.aggregates import money_total, total
from tellermart.functions.dates import timestamp_literal
from tellermart.mart import Mart, Stage
from tellermart.operators.ordering import with_file_position, with_position
from tellermart.operators.repeats import count_duplicate_keys
from tellermart.operators.reshape import union_with_source
from tellermart.session import run_concurrently
from tellermart.sources import schemas
from tellermart.sources.csv import DEFAULT_LINE_FORMAT, LineFormat, read_csv, write_csv
from tellermart.sources.schemas import Table
from tellermart.sources.store import TableStore

# For each table, the amount column whose sum is reconciled against the source system.
CONTROL_COLUMNS = {
    schemas.CUSTOMERS: "annual_income",
    schemas.BRANCHES: "monthly_deposit_target",
    schemas.TRANSACTIONS: "amount",
    schemas.LOANS: "outstanding_balance",
    schemas.CARDS: "current_balance",
    schemas.PERFORMANCE: "actual_deposits",
    schemas.FLAGS: "loss_amount",
}


def export_extracts(mart: Mart, csv_dir: str) -> None:
    """Write each table to a new directory ``<csv_dir>/<table>.csv``."""
    jobs = {
        table.name: partial(
            write_csv, mart[table].select(*table.columns), _csv_path(csv_dir, table)
        )
        for table in schemas.MART_TABLES
    }
    run_concurrently(mart.spark, jobs)


def read_extract(
    spark: SparkSession,
    path: str,
    table: Table,
    loaded_at: datetime | None = None,
    lines: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Read a CSV extract, failing on a header mismatch, malformed value or missing required value.

    Without ``loaded_at``, the files must contain all columns and are read as is. With it, they are
    treated as raw source extracts: audit columns are added and declared defaults are applied.
    """
    if loaded_at is None:
        df = read_csv(spark, path, table.schema, lines)
    else:
        source_fields = [
            field for field in table.schema if field.name not in schemas.AUDIT_COLUMNS
        ]
        df = apply_defaults(
            read_csv(spark, path, StructType(source_fields), lines), table
        )
        df = _with_audit_columns(df, table, loaded_at)
    not_null_checks = {
        name: F.coalesce(
            name, F.raise_error(f"{table.name}.{name} is required but empty")
        )
        for name in table.columns
        if name not in table.optional
    }
    return df.withColumns(not_null_checks).select(*table.columns)


def load_extracts(
    store: TableStore,
    csv_dir: str,
    loaded_at: datetime | None = None,
    lines: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Atomically replace all seven tables in the store and return their control totals."""
    extracts = {
        table.name: read_extract(
            store.spark, _csv_path(csv_dir, table), table, loaded_at, lines
        )
        for table in schemas.MART_TABLES
    }
    with store.commit(stage=Stage.LOADED.name) as commit:
        written_dfs = commit.replace_all(extracts)
    totals = {
        table.name: compute_control_totals(written_dfs[table.name], table)
        for table in CONTROL_COLUMNS
    }
    return union_with_source(totals, "table_name")


def compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Return one row of counts and sums used to detect data lost or altered during a load."""
    string_cols = [
        name
        for name, data_type in table.columns.items()
        if isinstance(data_type, StringType)
    ]
    null_count = sum(F.col(name).isNull().cast("int") for name in table.columns)
    char_count = sum(F.coalesce(F.char_length(name), F.lit(0)) for name in string_cols)
    duplicate_keys_df = count_duplicate_keys(df, table.key).dropna(subset=table.key)
    duplicate_count = duplicate_keys_df.agg(total(F.col("copies") - 1)).scalar()
    return df.agg(
        F.count("*").alias("row_count"),
        (F.count(table.key) - duplicate_count).alias("distinct_ids"),
        total(null_count).alias("null_cells"),
        total(char_count).alias("text_chars"),
        money_total(CONTROL_COLUMNS[table]).alias("control_total"),
    )


def _csv_path(csv_dir: str, table: Table) -> str:
    return f"{csv_dir}/{table.name}.csv"


def _with_audit_columns(df: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    created_at = timestamp_literal(loaded_at)
    if table in schemas.RELOADED_TABLES:
        # Space duplicates a microsecond apart so the first in file order counts as the first load.
        df = with_file_position(df, table.key)
        created_at = F.timestamp_add("MICROSECOND", "rows_before", created_at)
    elif table.key not in df.columns:
        df = with_position(df, df.columns).withColumn(
            table.key, F.col("rows_before") + 1
        )
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return df.withColumns({"created_at": created_at, "updated_at": null_timestamp})
