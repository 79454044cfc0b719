"""Branch performance benchmarks and peer comparisons."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.aggregates import money_total
from tellermart.functions.dates import month_label
from tellermart.functions.ratio import Ratio
from tellermart.kpis.operations import BRANCH_GROUP_KEYS, aggregate_branch_metrics
from tellermart.mart import Mart
from tellermart.operators import ordering
from tellermart.operators.joins import lookup, lookup_category
from tellermart.operators.reshape import sum_by_keys
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import materialize

# Width of the headcount buckets used to group branches by size.
STAFF_BUCKET_SIZE = 10

_PEER_GROUP_KEYS = ("branch_type", "report_month")
_PEER_RATIOS = {
    "attainment": ("actual_deposits", "deposit_target"),
    "accounts_per_head": ("new_accounts_opened", "num_employees"),
    "loans_per_head": ("loan_originations", "num_employees"),
}


def attainment_gaps(performance: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Summarise recent attainment by region and by quartile, with the gap to the best average."""
    metrics = aggregate_branch_metrics(performance, as_of, months).select(
        *BRANCH_GROUP_KEYS, "attainment"
    )
    ranked = ordering.with_position(metrics, [F.desc("attainment"), *BRANCH_GROUP_KEYS])
    with_quartile = ranked.select(
        F.col("attainment").cast("double"),
        "region",
        ordering.ntile(4).cast("string").alias("quartile"),
    )
    best_avg = F.max("avg_attainment").over(Window.partitionBy("breakdown"))
    return (
        with_quartile.unpivot(
            "attainment", ["region", "quartile"], "breakdown", "label"
        )
        .groupBy("breakdown", "label")
        .agg(
            F.count("*").alias("branch_count"),
            F.min("attainment").alias("min_attainment"),
            F.max("attainment").alias("max_attainment"),
            F.avg("attainment").alias("avg_attainment"),
        )
        .withColumn("gap_to_best", best_avg - F.col("avg_attainment"))
    )


def compare_to_peers(
    performance: DataFrame, branches: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Compare each active branch's recent results with branches of the same type and size.

    Per-employee metrics show whether an attainment gap coincides with lower sales or lower lending.
    """
    peer_keys = ["branch_type", "staff_band"]
    staff_band = F.floor(F.col("num_employees") / STAFF_BUCKET_SIZE) * STAFF_BUCKET_SIZE
    active = branches.where(rules.is_active()).withColumn("staff_band", staff_band)
    input_cols = sorted(
        {column for columns in _PEER_RATIOS.values() for column in columns}
    )
    recent = performance.where(rules.reported_since(as_of, months)).select(
        "branch_id", *input_cols
    )
    branch_totals = sum_by_keys(recent, "branch_id").join(
        active.select("branch_id", *peer_keys), "branch_id"
    )

    def build_ratios(prefix: str) -> list[Column]:
        return [
            Ratio.of(*_PEER_RATIOS[name]).value().alias(prefix + name)
            for name in _PEER_RATIOS
        ]

    peer_totals = branch_totals.groupBy(*peer_keys).agg(
        F.count("*").alias("peer_count"),
        *(F.sum(name).alias(name) for name in input_cols),
    )
    joined = lookup_category(
        branch_totals.select("branch_id", *peer_keys, *build_ratios("")),
        peer_totals.select(*peer_keys, "peer_count", *build_ratios("peer_")),
        *peer_keys,
    )
    return joined.select(
        "branch_id", *(name for name in joined.columns if name != "branch_id")
    )


def transaction_benchmark(mart: Mart) -> DataFrame:
    """Benchmark each branch's monthly completed transactions against branches of the same type."""
    monthly_txns = materialize(_aggregate_monthly_transactions(mart.deduplicated()))
    latest_attainment = mart.performance.groupBy("branch_id", "report_month").agg(
        F.max_by("deposit_attainment", "perf_id").alias("deposit_attainment")
    )
    return (
        lookup(
            monthly_txns,
            _rank_within_peer_group(monthly_txns),
            *_PEER_GROUP_KEYS,
            "txn_count",
        )
        .join(latest_attainment, ["branch_id", "report_month"], "left")
        .select(
            *monthly_txns.columns,
            "peer_avg_txn_count",
            "peer_rank",
            "deposit_attainment",
        )
    )


def _aggregate_monthly_transactions(mart: Mart) -> DataFrame:
    columns = ["branch_id", "transaction_date", "amount", "customer_id"]
    is_completed_branch_txn = rules.is_completed() & F.col("branch_id").isNotNull()
    return (
        mart.select(TRANSACTIONS, *columns, where=is_completed_branch_txn)
        .groupBy("branch_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            money_total("amount").alias("txn_volume"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .join(mart.branches, "branch_id")
        .select(
            "branch_id",
            month_label("month").alias("report_month"),
            "branch_type",
            "txn_count",
            "txn_volume",
            "customer_count",
        )
    )


def _rank_within_peer_group(monthly_txns: DataFrame) -> DataFrame:
    """Rank the distinct transaction counts in each peer group and add the group mean.

    Windowing over distinct counts instead of branches keeps partitions small: n transactions
    produce fewer than sqrt(2n) distinct counts.
    """
    window = Window.partitionBy(*_PEER_GROUP_KEYS)
    branch_count = F.col("branches")
    peer_avg = Ratio(
        F.sum(branch_count * F.col("txn_count")).over(window),
        F.sum(branch_count).over(window),
    )
    branches_above = (
        F.sum(branch_count).over(window.orderBy(F.desc("txn_count"))) - branch_count
    )
    return (
        monthly_txns.groupBy(*_PEER_GROUP_KEYS, "txn_count")
        .agg(F.count("*").alias("branches"))
        .select(
            *_PEER_GROUP_KEYS,
            "txn_count",
            peer_avg.value().alias("peer_avg_txn_count"),
            (branches_above + 1).cast("int").alias("peer_rank"),
        )
    )
