"""Merge the daily transaction files into the stored transaction table.

The table is append-only: a merge writes its new rows and reads only the IDs of existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.feeds.extract_lines import (
    ACCEPTED,
    FIELDS,
    HEADER,
    QUARANTINE_TABLE,
    validate_lines,
    get_quarantined_lines,
)
from tellermart.mart import Mart
from tellermart.operators.dedup import first_per_key
from tellermart.operators.joins import lookup, prefilter
from tellermart.operators.reshape import sum_by_keys, union_by_name
from tellermart.sources.schemas import CUSTOMERS, TRANSACTIONS
from tellermart.sources.scratch import materialize
from tellermart.sources.store import TableStore

LEDGER_TABLE = "merged_files"
ORPHAN = "orphan"

_DELIVERY_KEYS = ("file_name", "received_at")


def merge_files(
    store: TableStore, mart: Mart, lines: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Merge all files that aren't in the ledger yet and return the ledger totals per file.

    The first merge seeds the table from the mart's transactions. New rows, quarantined lines and
    ledger entries are committed atomically, so an interrupted merge is safe to retry. Lines are
    validated against ``customers`` (one row per customer), which defaults to the mart's customers.
    """
    mart = mart.deduplicated()
    if customers is None:
        customers = mart.select(CUSTOMERS, "customer_id")
    if TRANSACTIONS.name not in store.tables:
        null_file_name = F.lit(None).cast("string").alias("file_name")
        initial_rows = mart.whole(TRANSACTIONS).select(
            *TRANSACTIONS.columns, null_file_name
        )
        store.replace(TRANSACTIONS.name, initial_rows)
    if LEDGER_TABLE in store.tables:
        processed = store.read(LEDGER_TABLE).select(*_DELIVERY_KEYS)
        lines = lookup(lines, processed, *_DELIVERY_KEYS, how="left_anti").select(
            *lines.columns
        )

    validated = materialize(
        _flag_orphans(validate_lines(lines), customers, mart.branches)
    )
    if LEDGER_TABLE not in store.tables or not validated.isEmpty():
        with store.commit() as commit:
            new_rows = _new_transactions(validated, store.read(TRANSACTIONS.name))
            inserted = commit.append(TRANSACTIONS.name, new_rows)
            commit.append(QUARANTINE_TABLE, get_quarantined_lines(validated))
            commit.append(LEDGER_TABLE, _build_ledger_entries(validated, inserted))
    return sum_by_keys(store.read(LEDGER_TABLE).drop("received_at"), "file_name")


def _flag_orphans(
    validated: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Flag accepted lines that reference an unknown customer or branch as orphans."""
    customers = customers.select("customer_id", F.lit(True).alias("has_customer"))
    branches = branches.select("branch_id", F.lit(True)).toDF(
        "branch_key", "has_branch"
    )
    # Most branch IDs are null. Salt them to avoid join skew; matches on salted keys are ignored.
    branch_key = F.coalesce("branch_id", F.col("line_no").cast("string"))
    joined = lookup(validated, customers, "customer_id", how="left")
    joined = lookup(
        joined.withColumn("branch_key", branch_key), branches, "branch_key", how="left"
    )
    orphaned = F.col("has_customer").isNull() | (
        F.col("branch_id").isNotNull() & F.col("has_branch").isNull()
    )
    verdict = F.when((F.col("verdict") == ACCEPTED) & orphaned, ORPHAN).otherwise(
        F.col("verdict")
    )
    return joined.withColumn("verdict", verdict).select(*validated.columns)


def _new_transactions(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest accepted line for each transaction not already in the table."""
    key = TRANSACTIONS.key
    accepted = validated.where(F.col("verdict") == ACCEPTED)
    return (
        first_per_key(accepted, [key], ["received_at", "file_name", "line_no"])
        .join(prefilter(existing.select(key), accepted, key), key, "left_anti")
        .select(*FIELDS, F.col("received_at").alias("created_at"), "file_name")
    )


def _build_ledger_entries(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Summarize each delivery with its line counts by outcome and its inserted amount."""
    verdict = F.col("verdict")
    line_counts = validated.groupBy(*_DELIVERY_KEYS).agg(
        F.count_if(verdict != HEADER).alias("data_lines"),
        F.count_if(~verdict.isin(HEADER, ACCEPTED, ORPHAN)).alias("rejected"),
        F.count_if(verdict == ORPHAN).alias("orphans"),
        F.count_if(verdict == ACCEPTED).alias("accepted"),
    )
    insert_totals = inserted.groupBy(
        "file_name", F.col("created_at").alias("received_at")
    ).agg(F.count("*").alias("inserted"), F.sum("amount").alias("inserted_amount"))
    return sum_by_keys(
        union_by_name([line_counts, insert_totals]), *_DELIVERY_KEYS
    ).select(
        *_DELIVERY_KEYS,
        "data_lines",
        "rejected",
        "orphans",
        (F.col("accepted") - F.col("inserted")).alias("known"),
        "inserted",
        "inserted_amount",
    )
