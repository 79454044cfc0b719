"""Tests for sketch and sampling error bounds, and for statistics on degenerate input."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tellermart import Mart
from tellermart.analytics import forecast, queries
from tellermart.analytics.correlation import CUSTOMER_ATTRIBUTES, correlations
from tellermart.analytics.customers import income_score_sample
from tellermart.analytics.income import income_histogram
from tellermart.analytics.sketches import AMOUNT_PERCENTILES
from tellermart.models.segmentation import scale_features
from tellermart.sources.schemas import CUSTOMERS, TRANSACTIONS
from tests.support import rows
from tests.support.comparison import assert_same_rows, records, values

RANK_ERROR = 0.001


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_sorted_values(df, group_column, value_column):
    return dict(
        df.groupBy(group_column)
        .agg(F.sort_array(F.collect_list(value_column)))
        .collect()
    )


def assert_percentile(estimate, sorted_values, quantile):
    if not sorted_values:
        assert estimate is None
        return
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (quantile + RANK_ERROR) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - RANK_ERROR) * len(
        sorted_values
    )


def test_approx_customer_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    customer_ids_by_group = defaultdict(list)
    transactions = Mart.open(spark, data_dir).cleaned().transactions
    for row in transactions.where(F.col("status") == "Completed").collect():
        customer_ids_by_group["month_channel", row.txn_month, row.channel].append(
            row.customer_id
        )
        customer_ids_by_group["month", row.txn_month, "All"].append(row.customer_id)
        customer_ids_by_group["total", "All", "All"].append(row.customer_id)

    estimates = queries.approx_active_customers(spark, data_dir).collect()
    assert len(estimates) == len(customer_ids_by_group)
    for row in estimates:
        customer_ids = customer_ids_by_group[row[:3]]
        assert row.txn_count == len(customer_ids)
        assert row.approx_customers == pytest.approx(len(set(customer_ids)), rel=0.03)


def test_amount_percentiles_are_within_rank_error(spark, data_dir):
    transactions = Mart.open(spark, data_dir).deduplicated().transactions
    amounts_by_type = collect_sorted_values(transactions, "transaction_type", "amount")
    estimates = queries.approx_amount_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_type)
    for row in estimates:
        sorted_amounts = amounts_by_type[row.transaction_type]
        assert row.txn_count == len(sorted_amounts)
        assert row.outlier_count == sum(amount > 500_000 for amount in sorted_amounts)
        for column, quantile in AMOUNT_PERCENTILES.items():
            assert_percentile(row[column], sorted_amounts, quantile)


def test_segment_percentiles_are_within_rank_error(spark, data_dir):
    customers = Mart.open(spark, data_dir).deduplicated().customers
    scores = collect_sorted_values(customers, "customer_segment", "credit_score")
    incomes = collect_sorted_values(customers, "customer_segment", "annual_income")
    estimates = queries.approx_segment_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(scores)
    for row in estimates:
        segment = row.customer_segment
        assert (row.score_count, row.income_count) == (
            len(scores[segment]),
            len(incomes[segment]),
        )
        assert_percentile(row.median_credit_score, scores[segment], 0.5)
        assert_percentile(row.median_income, incomes[segment], 0.5)
        assert_percentile(row.p97_income, incomes[segment], 0.97)


def test_sample_is_representative_and_independent_of_partitioning(spark, sample_dir):
    customers = Mart.open(spark, sample_dir).cleaned().customers
    sample_df = queries.income_score_sample(spark, sample_dir)
    assert_same_rows(income_score_sample(customers.repartition(5), 2000, 42), sample_df)

    population = sorted(customers[sample_df.columns].dropna().collect())
    sample = set(sample_df.collect())
    assert len(sample) == 2000 and sample <= set(population)
    assert len(sample & set(population[: len(population) // 2])) == pytest.approx(
        1000, abs=60
    )
    sample_counts = Counter(row.customer_segment for row in sample)
    for segment, count in Counter(row.customer_segment for row in population).items():
        assert sample_counts[segment] / 2000 == pytest.approx(
            count / len(population), abs=0.03
        )


def test_histogram_widens_range_and_uses_middle_bin_for_constant_income(spark):
    customers = [rows.customer(key, annual_income="65535.61") for key in "abc"]
    customers.append(rows.customer("d", annual_income=None))
    histogram = records(
        income_histogram(rows.make_dataframe(spark, CUSTOMERS, customers))
    )
    assert values(histogram, "bin_no", "customer_count") == dict.fromkeys(
        range(40), 0
    ) | {20: 4}
    assert values(histogram, "bin_no", "bin_lower")[0] == pytest.approx(
        65535.11, abs=1e-9
    )


@pytest.mark.parametrize(
    ("history", "outlook"),
    [
        ({"2025-12-05": 70}, {"2026-01": 70, "2026-02": 70}),
        (
            {"2025-01-05": 10, "2025-02-05": 20, "2025-11-30": 30},
            {"2025-12": 40, "2026-01": 50},
        ),
    ],
)
def test_linear_forecast_fits_only_observed_months(spark, history, outlook):
    deposits = [
        rows.transaction(day, transaction_date=day, amount=history[day])
        for day in history
    ]
    result = records(
        forecast.linear_forecast(rows.mart(spark, {TRANSACTIONS: deposits}), 2)
    )
    for column in ("forecast_deposits", "lower_bound", "upper_bound"):
        assert values(result, "forecast_month", column) == outlook


def test_constant_column_has_undefined_correlation_and_zero_z_score_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    customer_rows = [
        rows.customer(f"C{n}", annual_income="0.10", age=n, risk_tier=n)
        for n in range(343)
    ]
    customers = rows.make_dataframe(spark, CUSTOMERS, customer_rows).repartition(7)

    pairs = correlations(customers, CUSTOMER_ATTRIBUTES).dropna(subset="r").collect()
    assert {row.col_a for row in pairs} == {"age", "risk_tier"}
    scaled_df = scale_features(customers).select(
        "z_annual_income", "z_is_digital_customer"
    )
    assert scaled_df.distinct().collect() == [(0, 0)]
