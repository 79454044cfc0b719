"""Status labels and red/amber/green (RAG) colors for ratios.

Thresholds apply to the unrounded ratio. An undefined ratio falls through to ``otherwise``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.ratio import Ratio

# RAG status colors used by the dashboards.
GREEN = "#1E8449"
AMBER = "#D4A017"
RED = "#C0392B"


def liquidity_status(loan_to_deposit: Ratio) -> Column:
    """Classify the loan-to-deposit ratio as above, within or below its target range."""
    low, high = policy.LOAN_TO_DEPOSIT_RANGE
    return (
        F.when(~loan_to_deposit.at_most(high), "Above Target — Review Liquidity")
        .when(loan_to_deposit.at_least(low), "Within Target")
        .otherwise("Below Target — Underutilized")
    )


def efficiency_status(cost_to_income: Ratio) -> Column:
    """Classify the cost-to-income ratio against its threshold."""
    efficient = cost_to_income.at_most(policy.COST_TO_INCOME_LIMIT)
    return F.when(efficient, "Efficient").otherwise("Above Threshold — Investigate")


def npl_alert(npl: Ratio) -> Column:
    """Return the KPI report's alert label for the non-performing loan (NPL) ratio."""
    within_limit = npl.at_most(policy.NPL_LIMIT)
    return F.when(within_limit, "Within Threshold").otherwise(
        f"ALERT — Exceeds {policy.NPL_LIMIT:.1%} NPL Target"
    )


def npl_status(npl: Ratio) -> Column:
    """Classify the NPL ratio into one of three dashboard status levels."""
    return (
        F.when(npl.at_most(policy.NPL_LIMIT), "✅ Within Target")
        .when(npl.at_most(policy.NPL_TOLERANCE), "⚠️ Approaching Limit")
        .otherwise("🔴 Exceeds Threshold")
    )


def npl_color(npl: Ratio) -> Column:
    """Return the RAG color for the NPL ratio."""
    return _rag_color(npl.at_most(policy.NPL_LIMIT), npl.at_most(policy.NPL_TOLERANCE))


def performance_flag(attainment: Ratio) -> Column:
    """Classify a branch's performance against its deposit target."""
    low, high = policy.ATTAINMENT_ON_TRACK
    return (
        F.when(~attainment.at_least(low), "Underperforming")
        .when(attainment.at_most(high), "On Track")
        .otherwise("Outperforming")
    )


def attainment_color(attainment: Ratio) -> Column:
    """Return the RAG color for deposit attainment."""
    low, high = policy.ATTAINMENT_ON_TRACK
    return _rag_color(attainment.at_least(high), attainment.at_least(low))


def csat_status(csat: Ratio) -> Column:
    """Classify mean customer satisfaction into one of four status levels."""
    return (
        F.when(csat.at_least(policy.CSAT_EXCELLENT), "✅ Excellent")
        .when(csat.at_least(policy.CSAT_GOOD), "👍 Good")
        .when(csat.at_least(policy.CSAT_POOR), "⚠️ Needs Improvement")
        .otherwise("🔴 Critical")
    )


def csat_color(csat: Ratio) -> Column:
    """Return the RAG color for mean customer satisfaction."""
    return _rag_color(
        csat.at_least(policy.CSAT_EXCELLENT), csat.at_least(policy.CSAT_GOOD)
    )


def _rag_color(is_green: Column, is_amber: Column) -> Column:
    return F.when(is_green, GREEN).when(is_amber, AMBER).otherwise(RED)
