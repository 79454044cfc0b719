"""Open a case for every transaction that is marked as fraud and has no case yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.mart import Mart
from tellermart.operators.ordering import with_position
from tellermart.sources.schemas import FLAGS, TRANSACTIONS
from tellermart.sources.store import TableStore

CASES_TABLE = "fraud_cases"

# A case ID is this prefix plus a zero-padded sequence number, 15 characters in total.
_CASE_ID_PREFIX = "FC"
_CASE_ID_DIGITS = 13


def build_new_cases(marked: DataFrame, flags: DataFrame) -> DataFrame:
    """Build a pending case per marked transaction not in ``flags``, continuing the ID sequence."""
    seq = F.regexp_extract(
        "flag_id", rf"\A{_CASE_ID_PREFIX}([0-9]{{{_CASE_ID_DIGITS}}})\z", 1
    )
    max_seq = flags.agg(F.coalesce(F.max(seq.try_cast("bigint")), F.lit(0))).scalar()
    unflagged = marked.select(
        "transaction_id", "customer_id", "transaction_date", "amount"
    ).join(flags.select("transaction_id").distinct(), "transaction_id", "left_anti")
    new_seq = max_seq + F.col("rows_before") + 1
    flag_id = F.when(
        new_seq < 10**_CASE_ID_DIGITS,
        F.format_string(f"{_CASE_ID_PREFIX}%0{_CASE_ID_DIGITS}d", new_seq),
    )
    return with_position(unflagged, ["transaction_date", "transaction_id"]).select(
        "transaction_id",
        flag_id.otherwise(F.raise_error("the case numbers have run out")).alias(
            "flag_id"
        ),
        "customer_id",
        F.col("transaction_date").alias("flag_date"),
        F.col("amount").alias("flagged_amount"),
        *(
            F.lit(default).cast(FLAGS.columns[name]).alias(name)
            for name, default in FLAGS.defaults.items()
        ),
    )


def open_cases(store: TableStore, mart: Mart) -> DataFrame:
    """Append and return new cases, skipping those already in the mart or the store."""
    marked = mart.deduplicated().find(TRANSACTIONS, rules.is_marked_fraud())
    existing = mart.flags.select("flag_id", "transaction_id")
    if CASES_TABLE in store.tables:
        existing = existing.union(store.read(CASES_TABLE).select(*existing.columns))
    with store.commit() as commit:
        return commit.append(CASES_TABLE, build_new_cases(marked, existing))
