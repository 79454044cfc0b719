"""Targets and scorecard for the bank's headline KPIs."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.ratio import Ratio
from tellermart.mart import Mart
from tellermart.measures import definitions
from tellermart.measures.evaluation import evaluate


class Target(NamedTuple):
    """A KPI and its inclusive lower and upper target bounds."""

    figure: definitions.Quotient
    at_least: Decimal | None = None
    at_most: Decimal | None = None

    def verdict(self, ratio: Ratio) -> Column:
        """Return a struct with the KPI's ``value`` and an ``on_target`` flag."""
        meets_lower_bound = (
            F.lit(True) if self.at_least is None else ratio.at_least(self.at_least)
        )
        meets_upper_bound = (
            F.lit(True) if self.at_most is None else ratio.at_most(self.at_most)
        )
        return F.struct(
            ratio.value().alias("value"),
            (meets_lower_bound & meets_upper_bound).alias("on_target"),
        )


TARGETS = {
    "nim": Target(
        definitions.NET_INTEREST_MARGIN, at_least=policy.NET_INTEREST_MARGIN_TARGET
    ),
    "ldr": Target(definitions.LOAN_TO_DEPOSIT, *policy.LOAN_TO_DEPOSIT_RANGE),
    "cost_to_income": Target(
        definitions.COST_TO_INCOME, at_most=policy.COST_TO_INCOME_LIMIT
    ),
    "npl_ratio": Target(definitions.NPL_RATIO, at_most=policy.NPL_LIMIT),
    "delinquency": Target(definitions.DELINQUENCY, at_most=policy.DELINQUENCY_LIMIT),
    "fraud_rate": Target(definitions.FRAUD_RATE, at_most=policy.FRAUD_RATE_LIMIT),
    "high_risk": Target(definitions.HIGH_RISK_SHARE, at_most=policy.HIGH_RISK_LIMIT),
    "attainment": Target(definitions.ATTAINMENT, at_least=policy.ATTAINMENT_TARGET),
    "digital": Target(
        definitions.DIGITAL_ADOPTION, at_least=policy.DIGITAL_ADOPTION_TARGET
    ),
    "sla": Target(definitions.SLA, at_least=policy.SLA_TARGET),
    "csat": Target(definitions.CSAT, at_least=policy.CSAT_TARGET),
}


def target_scorecard(mart: Mart) -> DataFrame:
    """Return one row per bank-wide KPI, with its value and whether it meets its target."""
    target_checks = {
        name: target.figure.shown(target.verdict) for name, target in TARGETS.items()
    }
    return (
        evaluate(mart, target_checks)
        .unpivot([], None, "kpi", "verdict")
        .select("kpi", "verdict.*")
    )
