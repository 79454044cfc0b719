"""Join a stream of fraud flags to a stream of transactions.

A stream-stream join can't distinguish a transaction's first load from a duplicate that arrives
after the watermark. Instead, :mod:`first_arrivals` deduplicates transactions, and each batch is
joined with the other side's stored rows. Rows expire once the other stream passes their window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellermart.functions.dates import timestamp_literal
from tellermart.operators.joins import sparse_lookup
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import staged
from tellermart.sources.store import Commit, TableStore
from tellermart.streaming import runner
from tellermart.streaming.first_arrivals import deduplicate_batch, with_duplicate_counts

MATCH_WINDOW_DAYS = 30

FLAGS_TABLE = "arrived_flags"
TRANSACTIONS_TABLE = "arrived_transactions"
MATCHES_TABLE = "flag_matches"

_TRANSACTION_OUTPUT_COLUMNS = (
    "customer_id",
    "transaction_date",
    "transaction_type",
    "amount",
)


def start_flag_matching(
    flags: DataFrame,
    transactions: DataFrame,
    store: TableStore,
    days: int = MATCH_WINDOW_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each flag joined to its transaction, if the two arrive at most ``days`` apart.

    A match is written by the batch that contains the later of the two records.
    """
    key = TRANSACTIONS.key

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        is_flag = F.col("flag").isNotNull()
        with staged(batch_df, store.location) as staged_df:
            deduped_df = deduplicate_batch(staged_df.where(~is_flag), key)
            new_transactions_df = commit.append(TRANSACTIONS_TABLE, deduped_df)
            new_flags_df = commit.append(
                FLAGS_TABLE, staged_df.where(is_flag).select("flag.*")
            )
        in_lookback = _is_within_lookback(new_flags_df, days)
        commit.expire(TRANSACTIONS_TABLE, in_lookback)
        matches_df = _match_flags(
            new_flags_df, commit.read(TRANSACTIONS_TABLE).where(in_lookback), days
        )
        if FLAGS_TABLE in store.tables:
            in_lookback = _is_within_lookback(new_transactions_df, days)
            commit.expire(FLAGS_TABLE, in_lookback)
            buffered_flags_df = store.read(FLAGS_TABLE).where(in_lookback)
            matches_df = matches_df.unionByName(
                _match_flags(buffered_flags_df, new_transactions_df, days)
            )
        commit.append(MATCHES_TABLE, matches_df)

    flag_struct = F.struct(
        "flag_id", key, "customer_id", "flag_date", "flag_category", "created_at"
    )
    combined_df = with_duplicate_counts(
        transactions, key, _TRANSACTION_OUTPUT_COLUMNS
    ).unionByName(flags.select(flag_struct.alias("flag")), allowMissingColumns=True)
    return runner.start(combined_df, store, process_batch, interval)


def _is_within_lookback(new_df: DataFrame, days: int) -> Column:
    """Return a predicate for the other stream's rows that can match ``new_df`` or later rows."""
    min_created_at = new_df.agg(F.min("created_at")).first()[0]
    if min_created_at is None:
        return F.lit(True)
    return F.col("created_at") >= timestamp_literal(min_created_at - timedelta(days))


def _match_flags(flags: DataFrame, transactions: DataFrame, days: int) -> DataFrame:
    renamed_flags_df = flags.withColumnsRenamed(
        {"customer_id": "named_customer", "created_at": "flagged_at"}
    )
    arrival_gap = F.abs(F.col("flagged_at") - F.col("created_at"))
    return (
        sparse_lookup(renamed_flags_df, transactions, TRANSACTIONS.key)
        .where(arrival_gap <= F.make_dt_interval(F.lit(days)))
        .select(
            "flag_id",
            TRANSACTIONS.key,
            "flag_date",
            "flag_category",
            *_TRANSACTION_OUTPUT_COLUMNS,
            (F.col("named_customer") == F.col("customer_id")).alias("same_customer"),
        )
    )
