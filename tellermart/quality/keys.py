"""Key uniqueness and referential integrity checks.

All stored rows are counted, including duplicates.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions.aggregates import total
from tellermart.mart import Mart
from tellermart.operators.dedup import split_duplicates
from tellermart.operators.joins import prefilter
from tellermart.operators.reshape import union_by_name, union_with_source
from tellermart.sources import schemas
from tellermart.sources.schemas import Table


class ForeignKey(NamedTuple):
    """A column whose non-null values must match a key in the parent table."""

    table: Table
    column: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(schemas.TRANSACTIONS, "customer_id", schemas.CUSTOMERS),
    ForeignKey(schemas.TRANSACTIONS, "branch_id", schemas.BRANCHES),
    ForeignKey(schemas.LOANS, "customer_id", schemas.CUSTOMERS),
    ForeignKey(schemas.LOANS, "branch_originated", schemas.BRANCHES),
    ForeignKey(schemas.CARDS, "customer_id", schemas.CUSTOMERS),
    ForeignKey(schemas.PERFORMANCE, "branch_id", schemas.BRANCHES),
    ForeignKey(schemas.FLAGS, "transaction_id", schemas.TRANSACTIONS),
    ForeignKey(schemas.FLAGS, "customer_id", schemas.CUSTOMERS),
)

# Tables that must be unique on a natural key rather than on their first column.
NATURAL_KEYS = {schemas.PERFORMANCE: ("branch_id", "report_month")}


def count_keys(mart: Mart) -> DataFrame:
    """Count each table's stored rows, distinct ids and rows that deduplication would remove."""
    counts = {
        table.name: mart[table].agg(
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_ids"),
        )
        for table in schemas.MART_TABLES
    }
    return union_with_source(counts, "table_name").withColumn(
        "repeated_rows", F.col("row_count") - F.col("distinct_ids")
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Find duplicate keys and count the distinct row versions for each.

    Key counts are computed eagerly. Rows with duplicate keys are then compared by content hash,
    so only the key and the hash are shuffled.
    """
    content_cols = [
        F.col(name) for name in table.columns if name not in schemas.AUDIT_COLUMNS
    ]
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = F.xxhash64(*content_cols, *(col.isNull() for col in content_cols))
    key_value = F.concat_ws("/", *NATURAL_KEYS.get(table, [table.key]))
    hashed_df = df.select(key_value.alias("key_value"), row_hash.alias("fingerprint"))
    _, candidate_dfs = split_duplicates(hashed_df, "key_value")
    return union_by_name(
        candidate_df.groupBy("key_value").agg(
            F.count("*").alias("duplicate_count"),
            F.count_distinct("fingerprint").alias("version_count"),
        )
        for candidate_df in candidate_dfs
    ).where(F.col("duplicate_count") > 1)


def find_all_duplicate_keys(mart: Mart) -> DataFrame:
    """Run :func:`find_duplicate_keys` on all seven tables."""
    reports = {
        table.name: find_duplicate_keys(mart[table], table)
        for table in schemas.MART_TABLES
    }
    return union_with_source(reports, "table_name")


def count_orphans(mart: Mart, foreign_key: ForeignKey) -> DataFrame:
    """Return one row with the counts of orphan rows and distinct orphan values for a foreign key.

    Rows are pre-aggregated by key, so a hot key contributes only one row to the join.
    """
    table, column, parent = foreign_key
    child_keys_df = mart[table].select(F.col(column).alias(parent.key))
    parent_keys_df = mart[parent].select(parent.key)
    if parent is schemas.TRANSACTIONS:
        parent_keys_df = prefilter(parent_keys_df, child_keys_df, parent.key)
    lookup_df = parent_keys_df.distinct().withColumn("known", F.lit(True))

    join_key = F.col(parent.key)
    is_orphan = join_key.isNotNull() & F.col("known").isNull()
    return (
        child_keys_df.groupBy(parent.key)
        .agg(F.count("*").alias("uses"))
        .join(lookup_df, parent.key, "left")
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            total("uses").alias("total_rows"),
            total("uses", join_key.isNull()).alias("null_rows"),
            total("uses", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def count_all_orphans(mart: Mart) -> DataFrame:
    """Run :func:`count_orphans` on every declared foreign key."""
    return union_by_name(
        count_orphans(mart, foreign_key) for foreign_key in FOREIGN_KEYS
    )
