"""Alerts for days whose fraud rate exceeds the limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellermart import policy
from tellermart.feeds.running_totals import accumulate
from tellermart.functions import rules
from tellermart.functions.ratio import Ratio
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import staged
from tellermart.sources.store import Commit, TableStore
from tellermart.streaming import runner
from tellermart.streaming.first_arrivals import deduplicate_batch, with_duplicate_counts

COUNTS_TABLE = "daily_fraud_counts"
ALERTS_TABLE = "fraud_rate_alerts"


def start_fraud_rate_alerts(
    transactions: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of days over the fraud rate limit. Late data can raise or retract alerts."""
    key = TRANSACTIONS.key

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with staged(batch_df, store.location) as staged_df:
            deduped_df = deduplicate_batch(staged_df, key)
            increments_df = deduped_df.groupBy("transaction_date").agg(
                F.count_if(rules.is_marked_fraud()).alias("flagged_txns"),
                F.count_if(rules.is_completed()).alias("completed_txns"),
            )
            daily_counts_df = accumulate(
                commit, COUNTS_TABLE, increments_df, "transaction_date"
            )
        rate = Ratio.of("flagged_txns", "completed_txns").or_zero()
        over_limit_df = daily_counts_df.where(~rate.at_most(policy.FRAUD_RATE_LIMIT))
        commit.replace(
            ALERTS_TABLE, over_limit_df.withColumn("fraud_rate", rate.value())
        )

    counted_df = with_duplicate_counts(
        transactions, key, ["transaction_date", "status", "is_fraud_flag"]
    )
    return runner.start(counted_df, store, process_batch, interval)
