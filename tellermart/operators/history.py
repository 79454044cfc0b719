"""Reconstruct record history from a table and its change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart.operators.dedup import get_latest_versions


def as_initial_versions(records: DataFrame) -> DataFrame:
    """Set ``updated_at`` to null so that any update supersedes the stored records."""
    return records.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))


def build_validity_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Keep the latest version per key and ``since`` period, and add its end bound ``until``.

    ``until`` is the period of the next change, or null. Versions are deduplicated per period
    first, so a record's history is never longer than the number of periods.
    """
    key_window = Window.partitionBy(key).orderBy("since")
    latest_per_period = get_latest_versions(versions, key, "since")
    return latest_per_period.withColumn("until", F.lead("since").over(key_window))
