"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tellermart.operators import repeats
from tellermart.operators.joins import split_by_keys
from tellermart.operators.reshape import union_by_name
from tellermart.sources.scratch import materialize

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
_WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
_NUM_SALTS = 1_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles only a few rows even for a hot key. A larger limit is
    first applied per salted key to avoid skew.
    """
    if n > _WINDOW_GROUP_LIMIT_THRESHOLD:
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALTS))
        salted_row_number = F.row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order_by)
        )
        rows = rows.withColumn(rank_column, salted_row_number).where(
            F.col(rank_column) <= n
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order_by`` must be exact duplicates."""
    return top_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def first_loads(rows: DataFrame, key: str, loaded_at: str = "created_at") -> DataFrame:
    """Deduplicate by key, keeping the earliest loaded record.

    If all non-key columns are fixed-width, this uses a hash aggregate, which avoids a sort and
    takes about half the time.
    """
    value_fields = [field for field in rows.schema if field.name != key]
    if not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        return first_per_key(rows, [key], [loaded_at])
    earliest_values = (
        F.min_by(field.name, loaded_at).alias(field.name) for field in value_fields
    )
    return rows.groupBy(key).agg(*earliest_values).select(*rows.columns)


def all_first_loads(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`first_loads`, for jobs that need every row and column of a stored table.

    Keys are counted eagerly so that only duplicated records need to be shuffled and sorted.
    """
    unique_df, duplicate_parts = split_duplicates(rows, key)
    return union_by_name(
        [unique_df, *(first_loads(part, key) for part in duplicate_parts)]
    )


def split_duplicates(
    rows: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> tuple[DataFrame, list[DataFrame]]:
    """Split rows into those with a known unique key and possible duplicates.

    Possible duplicates are split further by :func:`partition_by_key`. The input is read several
    times and must be deterministic. ``duplicate_keys`` may supply the duplicated keys with their
    counts in ``copies``. Otherwise they are computed, unless the input fits in a single task.
    """
    if duplicate_keys is None:
        if repeats.estimate_task_count(rows.count()) == 1:
            return rows.limit(0), [rows]
        duplicate_keys = materialize(repeats.count_duplicate_keys(rows, key))
    possible_duplicates, unique_df = split_by_keys(rows, duplicate_keys, key)
    row_count = duplicate_keys.agg(F.sum("copies")).first()[0] or 0
    hot_keys = duplicate_keys.where(F.col("copies") > repeats.ROWS_PER_TASK)
    return unique_df, repeats.partition_by_key(
        possible_duplicates, key, row_count, hot_keys
    )


def get_latest_versions(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key by source update time, breaking ties by latest arrival."""
    return first_per_key(updates, keys, [F.desc("updated_at"), F.desc("created_at")])
