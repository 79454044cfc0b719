"""Monthly revenue and cost KPIs for regions and branches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import MONEY_TYPE, mean
from tellermart.functions.dates import month_label
from tellermart.functions.derivations import estimated_revenue
from tellermart.functions.ratio import Ratio
from tellermart.mart import Mart
from tellermart.operators import ordering
from tellermart.operators.rollup import aggregate_by_customer_attributes
from tellermart.sources.schemas import TRANSACTIONS


def regional_efficiency(mart: Mart) -> DataFrame:
    """Compute monthly per-employee revenue and cost, SLA and digital adoption by region."""
    mart = mart.deduplicated()
    avg_sla = mean("sla_adherence_rate")
    regional_metrics = mart.performance.groupBy("region", "report_month").agg(
        F.count_distinct("branch_id").alias("branch_count"),
        F.sum("num_employees").alias("employees"),
        estimated_revenue(F.sum("actual_deposits")).alias("est_revenue"),
        F.sum("operating_expenses").alias("opex"),
        avg_sla.value().alias("avg_sla"),
        avg_sla.at_least(policy.SLA_TARGET).alias("sla_on_target"),
    )
    completed_transactions = mart.select(
        TRANSACTIONS,
        "customer_id",
        month=F.trunc("transaction_date", "month"),
        is_digital=rules.is_digital(),
        where=rules.is_completed(),
    )
    channel_counts = aggregate_by_customer_attributes(
        completed_transactions,
        mart.customers,
        by=["region", "month"],
        digital=F.count_if("is_digital"),
        completed=F.count("*"),
    ).withColumn("report_month", month_label("month"))
    month_window = Window.partitionBy("report_month")
    per_employee_ratios = {
        "revenue_per_employee": Ratio.of("est_revenue", "employees"),
        "opex_per_employee": Ratio.of("opex", "employees"),
        "bank_revenue_per_employee": Ratio(
            F.sum("est_revenue").over(month_window),
            F.sum("employees").over(month_window),
        ),
    }
    return regional_metrics.join(
        channel_counts, ["region", "report_month"], "left"
    ).select(
        "region",
        "report_month",
        "branch_count",
        "employees",
        "est_revenue",
        *(
            ratio.or_zero().value().alias(name)
            for name, ratio in per_employee_ratios.items()
        ),
        "avg_sla",
        "sla_on_target",
        Ratio.of("digital", "completed")
        .or_zero()
        .value()
        .alias("digital_adoption_rate"),
    )


def cost_overruns(performance: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the months in which each branch exceeded the cost-to-income limit.

    ``months_running`` counts the reported months since the branch was last within the limit.
    """
    expenses = F.sum("operating_expenses")
    deposits = F.sum("actual_deposits")
    excess_cost = expenses - deposits * (
        policy.DEPOSIT_MARGIN * policy.COST_TO_INCOME_LIMIT
    )
    branch_window = Window.partitionBy("branch_id").orderBy("report_month")
    last_row_within_limit = F.max(
        F.when(~F.col("overruns"), F.col("number")).otherwise(0)
    ).over(branch_window)
    overruns = (
        performance.groupBy("branch_id", "report_month")
        .agg(
            expenses.alias("operating_expenses"),
            estimated_revenue(deposits).alias("est_revenue"),
            F.round(excess_cost, 2).cast(MONEY_TYPE).alias("overrun_amount"),
            (excess_cost > 0).alias("overruns"),
        )
        .withColumn("number", F.row_number().over(branch_window))
        .withColumn("months_running", F.col("number") - last_row_within_limit)
        .where("overruns")
        .join(
            branches["branch_id", "branch_name", "branch_type", "region"],
            "branch_id",
            "left",
        )
    )
    ranked = ordering.with_rank(
        overruns, "overrun_amount", ["branch_id"], ["report_month"]
    )
    return ranked.select(
        "branch_id",
        "report_month",
        "branch_name",
        "branch_type",
        "region",
        "operating_expenses",
        "est_revenue",
        "overrun_amount",
        Ratio.of("operating_expenses", "est_revenue").value().alias("cost_to_income"),
        "months_running",
        ordering.rank().alias("overrun_rank"),
    )
