"""Predict loan default probability from loan terms and borrower attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.derivations import indicator
from tellermart.models.classifier import (
    ScoringResult,
    fit_probability,
    log_amount,
    one_hot,
    evaluate_auc,
)
from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize

# Allowed model inputs. Status, arrears and balance are excluded to prevent target leakage.
LOAN_COLUMNS = (
    "loan_type",
    "origination_date",
    "loan_amount",
    "interest_rate",
    "term_months",
)
BORROWER_COLUMNS = ("risk_tier", "credit_score", "annual_income", "customer_segment")


def score_loans(
    loans: DataFrame, customers: DataFrame, as_of: date, split_date: date
) -> ScoringResult:
    """Score all active loans with a matching customer, using ``as_of`` as the reference date.

    The model is trained on loans originated before ``split_date`` and evaluated on the rest.
    """
    split = F.when(F.col("origination_date") < split_date, "train").otherwise("test")
    active_loans_df = loans.where(rules.is_active_loan()).select(
        "loan_id",
        "customer_id",
        split.alias("data_split"),
        indicator(rules.is_delinquent() | rules.is_npl()).alias("is_bad"),
        *LOAN_COLUMNS,
    )
    borrowers_df = customers.select("customer_id", *BORROWER_COLUMNS)
    labeled_df = materialize(lookup(active_loans_df, borrowers_df, "customer_id"))

    is_train = F.col("data_split") == "train"
    train_df = labeled_df.where(is_train)
    probability = fit_probability(train_df, _build_features(as_of), "is_bad", "loan_id")
    scored_df = labeled_df.withColumn("probability", probability)
    return ScoringResult(
        scored_df.select("loan_id", "data_split", "is_bad", "probability"),
        evaluate_auc(scored_df.where(~is_train), "is_bad", "probability", "risk_tier"),
    )


def _build_features(as_of: date) -> list[Column]:
    score = F.col("credit_score")
    valid_score = F.when(score.between(*policy.CREDIT_SCORE_RANGE), score)
    days_at_risk = F.greatest(F.datediff(F.lit(as_of), "origination_date"), F.lit(1))
    # Center features on typical values so that nulls, which are imputed as 0, are not outliers.
    return [
        F.col("risk_tier"),
        valid_score - 700,
        F.col("interest_rate") - 0.08,
        F.log(F.col("term_months") / 60),
        F.log(F.col("annual_income") / 60_000),
        log_amount("loan_amount"),
        F.log(days_at_risk),
        *one_hot("loan_type", policy.LOAN_TYPES),
        *one_hot("customer_segment", policy.SEGMENTS),
    ]
