"""Streaming ingestion of transactions into a cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellermart.cleaning.corrections import correct
from tellermart.feeds.running_totals import accumulate
from tellermart.functions import rules
from tellermart.functions.aggregates import money_total
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import staged
from tellermart.sources.store import Commit, TableStore
from tellermart.streaming import runner
from tellermart.streaming.first_arrivals import deduplicate_batch, with_duplicate_counts

TOTALS_TABLE = "daily_channel_totals"


def start_ingest(
    transactions: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, clean and append transactions, and maintain daily totals per channel."""
    key = TRANSACTIONS.key

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with staged(batch_df, store.location) as staged_df:
            deduped_df = deduplicate_batch(staged_df, key).select(*TRANSACTIONS.columns)
            appended_df = commit.append(
                TRANSACTIONS.name, correct(TRANSACTIONS, deduped_df)
            )
        accumulate(
            commit,
            TOTALS_TABLE,
            _aggregate_by_channel(appended_df),
            "transaction_date",
            "channel",
        )

    payload_columns = [
        name for name in TRANSACTIONS.columns if name not in (key, "created_at")
    ]
    return runner.start(
        with_duplicate_counts(transactions, key, payload_columns),
        store,
        process_batch,
        interval,
    )


def _aggregate_by_channel(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("transaction_date", "channel").agg(
        F.count("*").alias("txn_count"),
        F.count_if(rules.is_completed()).alias("completed_count"),
        money_total("amount", rules.is_completed()).alias("completed_volume"),
        F.count_if(rules.is_outlier_amount()).alias("outlier_count"),
    )
