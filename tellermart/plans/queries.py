"""Named queries that run the multi-stage pipelines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.mart import Mart, Stage
from tellermart.plans.analytics_run import run_analytics
from tellermart.plans.csv_load import load_extracts
from tellermart.plans.kpi_batch import open_kpi_store, publish_kpis
from tellermart.plans.nightly import CLEANED_MART, Feeds, run_nightly_refresh
from tellermart.plans.quality_gate import SCORECARD_TABLE, run_quality_gate
from tellermart.plans.scheduled_reports import publish_due_reports
from tellermart.sources.csv import LineFormat
from tellermart.sources.parquet import read_table
from tellermart.sources.schemas import CUSTOMER_UPDATES, LOAN_UPDATES
from tellermart.sources.store import open_output_store
from tellermart.sources.text_lines import read_extract_lines


def mart_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    crlf: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Load the seven CSV extracts into a typed mart, and return control totals.

    Each extract is a file or directory named ``<table>.csv``. Pass ``loaded_at`` for extracts
    without audit columns, and ``crlf`` for Windows line endings. If there are no multiline fields,
    set ``splittable`` so that multiple tasks can read a large file in parallel.
    """
    line_format = LineFormat("\r\n" if crlf else "\n", break_in_fields=not splittable)
    return load_extracts(
        open_output_store(spark, output_dir), data_dir, loaded_at, line_format
    )


def mart_clean_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = defaults.CLEANING_TIME,
) -> DataFrame:
    """Write the cleaned mart and its exception reports, and return the quality scorecard."""
    store = open_output_store(spark, output_dir)
    run_quality_gate(store, Mart.open(spark, data_dir), run_time)
    return store.read(SCORECARD_TABLE)


def kpi_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    run_time: datetime = defaults.CLEANING_TIME,
) -> DataFrame:
    """Publish the fifteen KPI reports for a date, cleaning the mart first if needed."""
    mart = Mart.open(spark, data_dir)
    output_store = open_output_store(spark, output_dir)
    if mart.stage is not Stage.CLEANED:
        cleaned_store = output_store.child(CLEANED_MART)
        run_quality_gate(cleaned_store, mart, run_time)
        data_dir = cleaned_store.location
    return publish_kpis(open_kpi_store(output_store, as_of), data_dir, as_of)


def analytics_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write the six analytics reports as CSV, and return their row counts."""
    return run_analytics(
        open_output_store(spark, output_dir), Mart.open(spark, data_dir), seed
    )


def scheduled_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = defaults.SCHEDULE_START,
    end: date = defaults.AS_OF,
) -> DataFrame:
    """Publish every daily fraud, weekly loan and monthly branch report due in a date range."""
    mart = Mart.open(spark, data_dir)
    output_store = open_output_store(spark, output_dir)
    return publish_due_reports(output_store, mart, start, end)


def nightly_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = defaults.REFRESH_TIME,
    accept_new_customers: bool = False,
) -> DataFrame:
    """Merge the feeds, clean the mart and publish the KPIs, resuming any interrupted run.

    Transactions for customers added by the feed are quarantined unless ``accept_new_customers``
    is set.
    """
    feeds = Feeds(
        read_extract_lines(spark, data_dir),
        read_table(spark, data_dir, LOAN_UPDATES),
        read_table(spark, data_dir, CUSTOMER_UPDATES),
    )
    mart = Mart.open(spark, data_dir)
    output_store = open_output_store(spark, output_dir)
    return run_nightly_refresh(
        output_store, mart, feeds, run_time, accept_new_customers
    )
