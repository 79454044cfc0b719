"""Columns that follow from other columns of the same record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.ratio import Ratio


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def region_of_state() -> Column:
    """Map ``state`` to its sales region, or null if the bank doesn't serve that state."""
    return F.coalesce(
        *(
            F.when(F.col("state").isin(*states), region)
            for region, states in policy.REGION_STATES.items()
        )
    )


def npl_of_status() -> Column:
    """Derive the non-performing loan (NPL) indicator from the loan status."""
    return indicator(F.col("loan_status").isin(*policy.NON_PERFORMING_STATUSES))


def yearly_interest() -> Column:
    """Compute the annual interest on a loan's outstanding balance."""
    return F.col("outstanding_balance") * F.col("interest_rate")


def delinquency_bucket(negative: str = "Unknown", worst: str = "90+ DPD") -> Column:
    """Bucket days past due into 30-day bands, using ``negative`` below 0 and ``worst`` for 90+."""
    days = F.col("days_past_due")
    return (
        F.when(days < 0, negative)
        .when(days == 0, "Current")
        .when(days < 30, "1-29 DPD")
        .when(days < 60, "30-59 DPD")
        .when(days < 90, "60-89 DPD")
        .otherwise(worst)
    )


def card_utilization() -> Column:
    """Divide a card's balance by its credit limit, rounding to four decimal places."""
    return Ratio.of("current_balance", "credit_limit").rounded(4)


def deposit_attainment() -> Column:
    """Divide a branch's monthly deposits by its target, rounding to four decimal places."""
    return Ratio.of("actual_deposits", "deposit_target").rounded(4)


def estimated_revenue(deposits: Column) -> Column:
    """Estimate revenue as deposits times the deposit margin, without rounding."""
    return (deposits * policy.DEPOSIT_MARGIN).cast("decimal(38,5)")


def revenue_per_employee() -> Column:
    """Compute a branch's estimated monthly revenue per employee, rounded to cents."""
    return Ratio(
        estimated_revenue(F.col("actual_deposits")), F.col("num_employees")
    ).rounded(2)
