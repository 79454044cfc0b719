"""Publish the daily, weekly and monthly reports due in a date range.

Each report is a table partitioned by ``due_date``. A run reads each input once, regardless of how
many dates it backfills, and commits all partitions atomically.
"""

from calendar import SUNDAY
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.mart import Mart
from tellermart.operators.reshape import sum_by_keys, union_by_name, union_with_source
from tellermart.reports.branches import branch_performance
from tellermart.reports.fraud import summarize_fraud_flags
from tellermart.reports.loans import compute_weekly_loan_risk
from tellermart.session import run_concurrently
from tellermart.sources.store import TableStore

DAILY = "report_fraud_summary"
WEEKLY = "report_loan_risk"
MONTHLY = "report_branch_performance"
DUE_DATE_COLUMN = "due_date"

# For each report, the columns summed to produce a partition's control totals.
_CONTROL_COLUMNS = {
    DAILY: ("flag_count", "total_flagged_amount"),
    WEEKLY: ("loan_count", "total_outstanding"),
    MONTHLY: ("months_reported", "total_actual_deposits"),
}


def get_due_dates(start: date, end: date) -> dict[str, list[date]]:
    """Return each report's due dates in the range: every day, Sundays or month ends."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
    return {
        DAILY: days,
        WEEKLY: [day for day in days if day.weekday() == SUNDAY],
        MONTHLY: [day for day in days if (day + timedelta(1)).day == 1],
    }


def publish_due_reports(
    store: TableStore, mart: Mart, start: date, end: date
) -> DataFrame:
    """Overwrite the partitions from ``start`` through ``end`` and return their control totals."""
    due_dates = get_due_dates(start, end)
    with store.commit() as commit:
        jobs = {
            report: partial(
                commit.replace_partitions,
                report,
                df,
                DUE_DATE_COLUMN,
                due_dates[report],
            )
            for report, df in _build_due_reports(
                mart.corrected(), start, end, due_dates[MONTHLY]
            ).items()
        }
        written_dfs = run_concurrently(store.spark, jobs)
    control_dfs = {
        name: _build_control_rows(written_dfs[name], name, due_dates[name])
        for name in written_dfs
    }
    return sum_by_keys(
        union_with_source(control_dfs, "report"), "report", DUE_DATE_COLUMN
    )


def _build_due_reports(
    mart: Mart, start: date, end: date, month_ends: list[date]
) -> dict[str, DataFrame]:
    flags_df = mart.flags.withColumn(DUE_DATE_COLUMN, F.col("flag_date"))
    first_sunday = start + timedelta(SUNDAY - start.weekday())
    is_due = F.col("report_month").isin([f"{day:%Y-%m}" for day in month_ends])
    month_end = F.last_day(F.try_to_date("report_month", "yyyy-MM"))
    performance_df = mart.performance.where(is_due).withColumn(
        DUE_DATE_COLUMN, month_end
    )
    month_range = f"{start:%Y-%m}", f"{end:%Y-%m}"
    return {
        DAILY: summarize_fraud_flags(flags_df, start, end, per=[DUE_DATE_COLUMN]),
        WEEKLY: compute_weekly_loan_risk(mart.loans, mart.customers, first_sunday, end),
        MONTHLY: branch_performance(
            performance_df, mart.branches, *month_range, per=[DUE_DATE_COLUMN]
        ),
    }


def _build_control_rows(
    report_df: DataFrame, report: str, days: list[date]
) -> DataFrame:
    """Return each row's contribution to the control totals, plus a placeholder row per due date."""
    count_col, amount_col = _CONTROL_COLUMNS[report]
    control_df = report_df.select(
        DUE_DATE_COLUMN,
        F.lit(1).cast("long").alias("row_count"),
        F.col(count_col).alias("record_count"),
        F.col(amount_col).cast("decimal(38,2)").alias("control_total"),
    )
    exploded_dates = F.explode(F.lit(days).cast("array<date>")).alias(DUE_DATE_COLUMN)
    return union_by_name(
        [control_df, report_df.sparkSession.range(1).select(exploded_dates)]
    )
