"""The reporting calendar, and the relative periods used by time-shifted measures."""

from collections.abc import Collection
from datetime import date
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tellermart.operators.reshape import union_with_source
from tellermart.sources.schemas import Table

CALENDAR = Table("calendar", {"calendar_date": DateType()})

# Twenty years. Tables derived from a calendar of at most this many days are broadcast.
MAX_BROADCAST_DAYS = 7_305

DateRange = tuple[date, date]


class Period(Enum):
    """A period relative to the dates that a result cell covers."""

    CURRENT = auto()
    PRIOR_MONTH = auto()
    PRIOR_YEAR = auto()
    YEAR_TO_DATE = auto()
    TRAILING_QUARTER = auto()


def get_year_ranges(df: DataFrame) -> list[DateRange]:
    """Return a date range for each year in a single-column DataFrame.

    The first year of each gap is included too, because its lookback periods reach the year before.
    """
    years = {year for [year] in df.dropna().distinct().collect()}
    years |= {year + 1 for year in years if year < max(years)}
    return [(date(year, 1, 1), date(year, 12, 31)) for year in sorted(years)]


def build_calendar(
    spark: SparkSession, date_ranges: Collection[DateRange]
) -> DataFrame:
    """Return one row per ``calendar_date`` in the date ranges, which must not overlap."""
    if any(end < start for start, end in date_ranges):
        raise ValueError("a calendar can't end before it begins")
    days = F.array(
        *(F.sequence(F.lit(start), F.lit(end)) for start, end in date_ranges)
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(F.flatten(days.cast("array<array<date>>"))).alias(CALENDAR.key)
    )


def expand_period_days(
    cells: DataFrame, day_column: str, periods: Collection[Period]
) -> DataFrame:
    """Expand each result cell into one row per ``period`` and day in that period.

    ``cells`` has one row per day, and its other columns identify the cell the day belongs to.
    """
    group_columns = [name for name in cells.columns if name != day_column]
    day = F.col(day_column)
    is_month_end = day == F.last_day(day)

    def explode_date_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
        date_ranges = df.select(*group_columns, F.sequence(start, end).alias("days"))
        return date_ranges.select(*group_columns, F.explode("days").alias(day_column))

    def shift_back(months: int) -> DataFrame:
        # A full month maps to a full month, even if the target month is longer.
        month_window = Window.partitionBy(*group_columns, F.trunc(day, "month"))
        completes_month = is_month_end & (
            F.count("*").over(month_window) == F.dayofmonth(day)
        )
        shifted_day = F.add_months(day, -months)
        end = F.when(completes_month, F.last_day(shifted_day)).otherwise(shifted_day)
        return explode_date_range(cells, shifted_day, end).distinct()

    def expand_to_last_day(start: Column) -> DataFrame:
        return explode_date_range(
            cells.groupBy(*group_columns).agg(F.max(day).alias(day_column)), start, day
        )

    quarter_ago = F.add_months(day, -3)
    quarter_start = F.date_add(
        F.when(is_month_end, F.last_day(quarter_ago)).otherwise(quarter_ago), 1
    )
    builders = {
        Period.CURRENT: lambda: cells,
        Period.PRIOR_MONTH: lambda: shift_back(1),
        Period.PRIOR_YEAR: lambda: shift_back(12),
        Period.YEAR_TO_DATE: lambda: expand_to_last_day(F.trunc(day, "year")),
        Period.TRAILING_QUARTER: lambda: expand_to_last_day(quarter_start),
    }
    days_by_period = {
        period.name: build() for period, build in builders.items() if period in periods
    }
    return union_with_source(days_by_period, "period")
