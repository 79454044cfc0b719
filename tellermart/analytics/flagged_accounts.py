"""Daily rolling-window metrics for flagged accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.aggregates import MONEY_TYPE, global_window
from tellermart.functions.derivations import indicator
from tellermart.operators.reshape import sum_by_keys

_GROUP_KEYS = ("breakdown", "flag_category")
_METRIC_COLUMNS = (
    "flag_count",
    "flagged_amount",
    "flagged_accounts",
    "repeat_accounts",
)


def rolling_flag_metrics(
    flags: DataFrame, days: int = policy.RECENT_FLAG_DAYS
) -> DataFrame:
    """Compute daily rolling flag totals and exact counts of flagged and repeat-flagged customers.

    Each flag emits a delta when it enters the window and when it leaves, instead of a row per day.
    """
    group_window = Window.partitionBy(*_GROUP_KEYS).orderBy("day")
    last_flag_day = F.date_sub(F.max("day").over(global_window()), days)
    running_totals = _compute_daily_deltas(flags, days).select(
        *_GROUP_KEYS,
        "day",
        F.least(F.date_sub(F.lead("day").over(group_window), 1), last_flag_day).alias(
            "until"
        ),
        *(F.sum(name).over(group_window).alias(name) for name in _METRIC_COLUMNS),
    )
    date_window = Window.partitionBy(*_GROUP_KEYS).orderBy(F.unix_date("report_date"))
    prior_accounts = F.max("flagged_accounts").over(
        date_window.rangeBetween(-days, -days)
    )
    return (
        running_totals.where(
            (F.col("flag_count") > 0) & (F.col("day") <= F.col("until"))
        )
        .select(
            F.explode(F.sequence("day", "until")).alias("report_date"),
            *_GROUP_KEYS,
            *_METRIC_COLUMNS,
        )
        .withColumn("flagged_amount", F.col("flagged_amount").cast(MONEY_TYPE))
        .withColumn("prior_accounts", F.zeroifnull(prior_accounts))
        .withColumn("is_rising", F.col("flagged_accounts") > F.col("prior_accounts"))
    )


def _compute_daily_deltas(flags: DataFrame, days: int) -> DataFrame:
    """Compute daily metric deltas. Flags are aggregated by day before the per-customer window."""

    def build_event(offset_days: int, sign: int) -> Column:
        return F.struct(
            F.date_add("flag_date", offset_days).alias("day"),
            F.lit(sign).cast("long").alias("flag_count"),
            (F.col("flagged_amount") * sign).cast(MONEY_TYPE).alias("flagged_amount"),
        )

    def detect_crossing(threshold: int) -> Column:
        after = F.col("in_window")
        before = F.col("in_window") - F.col("flag_count")
        return (indicator(after >= threshold) - indicator(before >= threshold)).cast(
            "long"
        )

    events = flags.select(
        "customer_id",
        F.inline(F.array(build_event(0, 1), build_event(days, -1))),
        F.col("flag_category").alias("category"),
        F.lit(policy.ALL).alias("total"),
    ).unpivot(
        ["customer_id", "day", "flag_count", "flagged_amount"], None, *_GROUP_KEYS
    )
    customer_window = Window.partitionBy(*_GROUP_KEYS, "customer_id").orderBy("day")
    deltas = (
        sum_by_keys(events, *_GROUP_KEYS, "customer_id", "day")
        .withColumn("in_window", F.sum("flag_count").over(customer_window))
        .withColumns(
            {
                "flagged_accounts": detect_crossing(1),
                "repeat_accounts": detect_crossing(2),
            }
        )
    )
    return sum_by_keys(
        deltas.select(*_GROUP_KEYS, "day", *_METRIC_COLUMNS), *_GROUP_KEYS, "day"
    )
