"""Alerts for days on which a product's non-performing loan (NPL) ratio exceeds the limit.

The job stores daily balance deltas per product. Each batch retracts the previous contributions of
its loans and adds their current ones, so a late update restates earlier days without reprocessing
any other loan.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellermart import policy
from tellermart.feeds.running_totals import accumulate
from tellermart.functions import rules
from tellermart.functions.aggregates import MONEY_TYPE, global_window
from tellermart.functions.ratio import Ratio
from tellermart.operators.dedup import get_latest_versions
from tellermart.operators.history import as_initial_versions, build_validity_intervals
from tellermart.operators.joins import lookup, prefilter
from tellermart.sources.store import Commit, TableStore
from tellermart.streaming import runner

VERSIONS_TABLE = "loan_versions"
CHANGES_TABLE = "daily_balance_changes"
ALERTS_TABLE = "npl_alerts"
LOANS_PER_BUCKET = 1_000_000

_BUCKET_COLUMN = "bucket"
_BALANCE_COLUMNS = ("loan_balance", "npl_balance")
# Sentinel date for opening balances. It precedes every update and is never reported.
_OPENING_BALANCE_DATE = date(1900, 1, 1)


def start_npl_alerts(
    updates: DataFrame,
    loans: DataFrame,
    store: TableStore,
    interval: str | None = None,
    loans_per_bucket: int = LOANS_PER_BUCKET,
) -> StreamingQuery:
    """Maintain the NPL alerts table. ``loans`` is the static initial snapshot, one row per loan.

    Versions are hash-bucketed by loan ID, with the bucket count fixed on the first run. A batch
    scans only the buckets that contain its loans, and shuffles only those loans' versions.
    """
    num_buckets = store.marks.get("buckets") or loans.count() // loans_per_bucket + 1

    def append_versions(commit: Commit, versions_df: DataFrame) -> DataFrame:
        bucketed_df = versions_df.withColumn(
            _BUCKET_COLUMN, F.pmod(F.xxhash64("loan_id"), F.lit(num_buckets))
        )
        return commit.append(
            VERSIONS_TABLE,
            bucketed_df.hint("rebalance", _BUCKET_COLUMN),
            _BUCKET_COLUMN,
        )

    if VERSIONS_TABLE not in store.tables:
        with store.commit(buckets=num_buckets) as initial_commit:
            versions_df = append_versions(
                initial_commit, _build_loan_versions(as_initial_versions(loans))
            )
            balances_df = versions_df.select(
                F.col("since").alias("day"), "loan_type", *_BALANCE_COLUMNS
            )
            accumulate(initial_commit, CHANGES_TABLE, balances_df, "day", "loan_type")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_versions_df = append_versions(
            commit,
            get_latest_versions(_build_loan_versions(batch_df), "loan_id", "since"),
        )
        affected_buckets = [
            bucket
            for [bucket] in new_versions_df.select(_BUCKET_COLUMN).distinct().collect()
        ]
        candidates_df = store.read(VERSIONS_TABLE).where(
            F.col(_BUCKET_COLUMN).isin(affected_buckets)
        )
        loan_ids_df = new_versions_df.select("loan_id")
        prior_versions_df = lookup(
            prefilter(candidates_df, loan_ids_df, "loan_id"),
            loan_ids_df,
            "loan_id",
            how="left_semi",
        )
        corrections_df = _compute_balance_changes(
            prior_versions_df.unionByName(new_versions_df)
        ).unionByName(_compute_balance_changes(prior_versions_df, sign=-1))
        changes_df = accumulate(
            commit, CHANGES_TABLE, corrections_df, "day", "loan_type"
        )
        commit.replace(ALERTS_TABLE, _compute_alerts(changes_df))

    return runner.start(updates, store, process_batch, interval)


def _build_loan_versions(loans: DataFrame) -> DataFrame:
    def balance_if(condition: Column) -> Column:
        return (
            F.when(condition, F.abs("outstanding_balance"))
            .otherwise(0)
            .cast(MONEY_TYPE)
        )

    return loans.select(
        "loan_id",
        F.coalesce(
            F.col("updated_at").cast("date"), F.lit(_OPENING_BALANCE_DATE)
        ).alias("since"),
        "updated_at",
        "created_at",
        "loan_type",
        balance_if(rules.is_active_loan()).alias("loan_balance"),
        balance_if(rules.is_npl()).alias("npl_balance"),
    )


def _compute_balance_changes(versions_df: DataFrame, sign: int = 1) -> DataFrame:
    """Add each version's balances on its start date, and subtract them when it is superseded."""

    def build_delta(date_column: str, multiplier: int) -> Column:
        amounts = (
            (F.col(name) * multiplier).cast(MONEY_TYPE).alias(name)
            for name in _BALANCE_COLUMNS
        )
        return F.struct(F.col(date_column).alias("day"), *amounts)

    return (
        build_validity_intervals(versions_df, "loan_id")
        .select(
            "loan_type",
            F.inline(F.array(build_delta("since", sign), build_delta("until", -sign))),
        )
        .where(F.col("day").isNotNull())
    )


def _compute_alerts(changes_df: DataFrame) -> DataFrame:
    """Return the products over the NPL limit on each day that has an update for any product."""
    product_window = Window.partitionBy("loan_type").orderBy("day")
    last_day = F.coalesce(
        F.date_sub(F.lead("day").over(product_window), 1),
        F.max("day").over(global_window()),
    )
    ratio = Ratio.of("npl_balance", "loan_balance").or_zero()
    has_update = F.col("day") > _OPENING_BALANCE_DATE
    first_day = F.greatest(
        "day", F.min(F.when(has_update, F.col("day"))).over(global_window())
    )
    update_days_df = changes_df.where(has_update).select("day").toDF("alert_date")
    return (
        changes_df.select(
            "loan_type",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            *(
                F.sum(name).over(product_window).cast(MONEY_TYPE).alias(name)
                for name in _BALANCE_COLUMNS
            ),
        )
        .where(
            ~ratio.at_most(policy.NPL_LIMIT) & (F.col("first_day") <= F.col("last_day"))
        )
        .withColumn("alert_date", F.explode(F.sequence("first_day", "last_day")))
        .join(update_days_df, "alert_date", "left_semi")
        .select(
            "alert_date",
            "loan_type",
            *_BALANCE_COLUMNS,
            ratio.value().alias("npl_ratio"),
        )
    )
