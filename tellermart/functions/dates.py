"""Calendar labels and date arithmetic that don't depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type of the mart's timestamps."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_label(column: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2025-07``."""
    return F.date_format(column, "yyyy-MM")


def quarter_label(column: Column | str) -> Column:
    """Format a date as a quarter label, e.g. ``2025Q3``."""
    return F.concat(
        F.year(column).cast("string"), F.lit("Q"), F.quarter(column).cast("string")
    )


def months_before(as_of: date, months: int) -> Column:
    """Subtract ``months`` from ``as_of``, clamping to the last day of a shorter month."""
    return F.add_months(F.lit(as_of), -months)


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, e.g. 1 for 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return month start dates from ``start``, which must be the first of a month, to ``end``."""
    return F.sequence(start, end, F.make_ym_interval(months=F.lit(1)))
