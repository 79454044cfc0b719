"""Scoring models outperform simple baselines on holdout data, without data leakage."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tellermart import Mart, TableStore, defaults
from tellermart.crosscheck import with_shared_ctes
from tellermart.models import queries
from tellermart.models.loan_default import score_loans
from tellermart.models.transaction_fraud import score_transactions
from tellermart.sources.schemas import CUSTOMERS, LOANS
from tests.support import rows
from tests.support.comparison import assert_same_rows, run_sql, values


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Path to the smallest sample dataset with over 100 positive labels in the holdout period."""
    return str(data_root / "sf0.1")


def area_under_curve(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        scores.astype(float).rank()[labels == 1].mean() - (positives + 1) / 2
    ) / negatives


def test_loan_scores_are_calibrated_and_beat_risk_tier_baseline(
    spark, large_dir, output_dir
):
    mart = Mart.open(spark, large_dir).deduplicated()
    tiers = mart.loans.join(mart.customers, "customer_id").select(
        "loan_id", "risk_tier"
    )
    scores = queries.loan_default_scoring(spark, large_dir, output_dir)
    pdf = scores.join(tiers, "loan_id").toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]

    assert pdf.probability.between(0, 1).all()
    assert train.probability.mean() == pytest.approx(train.is_bad.mean(), abs=0.002)
    auc = area_under_curve(test.probability, test.is_bad)
    assert auc > area_under_curve(test.risk_tier, test.is_bad) + 0.03
    metrics = TableStore(spark, output_dir).read("loan_model_quality").first()
    assert (metrics.records, metrics.auc) == (len(test), pytest.approx(auc, abs=1e-9))


def test_fraud_scores_beat_amount_baseline(spark, large_dir, output_dir):
    transactions = Mart.open(spark, large_dir).deduplicated().transactions
    scores = queries.transaction_fraud_scoring(spark, large_dir, output_dir)
    pdf = scores.join(
        transactions["transaction_id", "amount"], "transaction_id"
    ).toPandas()

    assert pdf.score.between(0, 1).all()
    auc = area_under_curve(pdf.score, pdf.is_confirmed)
    assert auc > area_under_curve(pdf.amount, pdf.is_confirmed) + 0.03
    metrics = TableStore(spark, output_dir).read("fraud_model_quality").first()
    assert (metrics.records, metrics.auc) == (len(pdf), pytest.approx(auc, abs=1e-9))


def test_weighted_sampling_preserves_fraud_score_auc_and_calibration(spark, large_dir):
    full, sampled = (
        queries.transaction_fraud_scoring(
            spark, large_dir, rows_per_outcome=limit
        ).toPandas()
        for limit in (10**9, 20_000)
    )
    assert set(sampled.transaction_id) == set(full.transaction_id)
    assert sampled.score.mean() == pytest.approx(full.score.mean(), rel=0.2)
    aucs = [area_under_curve(pdf.score, pdf.is_confirmed) for pdf in (full, sampled)]
    assert aucs[1] == pytest.approx(aucs[0], abs=0.01) and aucs[0] != aucs[1]


def test_loan_scores_ignore_balances_and_holdout_labels(awkward_mart, awkward_dir):
    mart = awkward_mart.deduplicated()
    test_from = defaults.LOAN_TEST_FROM
    scores = score_loans(mart.loans, mart.customers, defaults.AS_OF, test_from).scores
    label_sql = """
        SELECT
            loan_id,
            if(origination_date < '2025-01-01', 'train', 'test') AS data_split,
            (days_past_due >= 30 OR is_npl = 1)::INT AS is_bad
        FROM first_loans JOIN first_customers USING (customer_id)
        WHERE loan_status <> 'Paid Off'
    """
    assert_same_rows(
        scores.drop("probability"), run_sql(awkward_dir, with_shared_ctes(label_sql))
    )

    altered_npl = F.when(F.col("origination_date") >= test_from, 1).otherwise(
        F.col("is_npl")
    )
    altered_loans = mart.loans.withColumns(
        {"is_npl": altered_npl, "outstanding_balance": F.lit(1)}
    )
    rescored = score_loans(
        altered_loans, mart.customers, defaults.AS_OF, test_from
    ).scores
    expected = values(scores, "loan_id", "probability")
    assert values(rescored, "loan_id", "probability") == pytest.approx(expected)


def test_fraud_scores_ignore_is_fraud_flag_and_future_data(awkward_mart, awkward_dir):
    mart = awkward_mart.deduplicated()
    score_from = defaults.FRAUD_SCORE_FROM
    scores = score_transactions(
        mart.transactions, mart.flags, mart.customers, score_from
    ).scores
    label_sql = """
        SELECT transaction_id, transaction_type, (transaction_id IN (
            SELECT transaction_id FROM risk_fraud_flags
            WHERE investigation_status = 'Confirmed Fraud'
        ))::INT AS is_confirmed
        FROM first_transactions
        WHERE transaction_date >= '2025-10-01'
    """
    assert_same_rows(
        scores.drop("score"), run_sql(awkward_dir, with_shared_ctes(label_sql))
    )

    day = F.col("transaction_date")
    subset = mart.transactions.where(day < date(2026, 1, 1)).withColumn(
        "is_fraud_flag", F.lit(1)
    )
    train_flags = mart.flags.join(
        subset.where(day < score_from), "transaction_id", "left_semi"
    )
    rescored = score_transactions(
        subset, train_flags, mart.customers, score_from
    ).scores
    expected = values(
        scores.join(subset, "transaction_id", "semi"), "transaction_id", "score"
    )
    assert values(rescored, "transaction_id", "score") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("earlier_days", "probability"), [([], 0), ([0, 0], 0), ([90], 1)]
)
def test_loan_scores_fall_back_to_base_rate_without_both_classes(
    spark, earlier_days, probability
):
    loans = [
        rows.loan(f"L{i}", origination_date="2020-01-01", days_past_due=days)
        for i, days in enumerate(earlier_days)
    ]
    mart = rows.mart(
        spark, {CUSTOMERS: [rows.customer()], LOANS: [*loans, rows.loan("new")]}
    )
    result = score_loans(
        mart.loans, mart.customers, defaults.AS_OF, defaults.LOAN_TEST_FROM
    )
    assert values(result.scores, "loan_id", "probability")["new"] == probability
    assert result.quality.first().auc is None


@pytest.mark.parametrize(
    "query", [queries.loan_default_scoring, queries.transaction_fraud_scoring]
)
def test_empty_input_returns_no_scores(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
