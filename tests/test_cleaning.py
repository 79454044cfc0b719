"""Tests for data cleaning, PII masking and fault injection."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tellermart import Mart
from tellermart.cleaning import faults, queries
from tellermart.cleaning.masking import NAME_COLUMNS, mask_names
from tellermart.sources.schemas import CUSTOMERS, RELOADED_TABLES, TRANSACTIONS
from tests.support import rows
from tests.support.comparison import assert_same_rows, records, values
from tests.support.plans import shuffles_only_semi_joined_rows

RUN_TIME = datetime(2026, 5, 1, 6)


def test_imputes_nulls_from_earliest_loaded_records_in_same_segment(spark):
    customers = [
        rows.customer("low", credit_score=700, annual_income="10.00"),
        rows.customer("high", credit_score=703, annual_income="10.01"),
        rows.customer(
            "high", credit_score=850, annual_income=999, created_at="2026-03-02"
        ),
        rows.customer("gap", credit_score=None, annual_income=None, age=None),
        rows.customer("alone", credit_score=None, customer_segment="mass market"),
    ]
    cleaned_rows = records(
        rows.mart(spark, {CUSTOMERS: customers}).cleaned(RUN_TIME).customers
    )
    [imputed] = [row for row in cleaned_rows if row["updated_at"] == RUN_TIME]
    assert (imputed["credit_score"], imputed["annual_income"], imputed["age"]) == (
        701,
        Decimal("10.01"),
        None,
    )
    assert values(cleaned_rows, "customer_id", "credit_score")["alone"] is None


@pytest.mark.parametrize("table", RELOADED_TABLES, ids=lambda table: table.name)
def test_cleaning_is_idempotent(awkward_mart, table):
    cleaned_df = awkward_mart.cleaned(RUN_TIME)[table]
    assert_same_rows(
        Mart.of({table: cleaned_df}).cleaned(datetime(2030, 1, 1))[table], cleaned_df
    )


def test_masked_export_masks_all_names_and_preserves_other_columns(
    spark, awkward_dir, awkward_mart
):
    unmasked_df = awkward_mart.deduplicated().customers
    masked_df = queries.customer_masked_export(spark, awkward_dir)
    assert_same_rows(masked_df.drop(*NAME_COLUMNS), unmasked_df.drop(*NAME_COLUMNS))
    for column in NAME_COLUMNS:
        masked_names = values(masked_df, "customer_id", column)
        for customer_id, name in values(unmasked_df, "customer_id", column).items():
            masked_name = masked_names[customer_id]
            assert (
                masked_name is None
                if name is None
                else masked_name != name and len(masked_name) <= 50
            )


def test_masking_does_not_leak_original_name(spark):
    def get_masked_row(name):
        return mask_names(
            rows.make_dataframe(spark, CUSTOMERS, [rows.customer(last_name=name)])
        ).first()

    masked_name = get_masked_row("Example").last_name
    assert get_masked_row("Other").last_name == masked_name
    assert get_masked_row(masked_name).last_name not in (masked_name, None)


def test_injected_faults_match_configured_duplicate_count_and_null_rates(
    spark, sample_dir
):
    original_df = Mart.open(spark, sample_dir).deduplicated().customers
    originals_by_id = {row["customer_id"]: row for row in records(original_df)}
    dirty_rows = records(queries.dq_inject_faults(spark, sample_dir))

    row_counts = Counter(tuple(row.items()) for row in dirty_rows)
    assert Counter(row_counts.values()) == {1: len(originals_by_id) - 12, 2: 12}
    change_counts = Counter(
        (column, value)
        for row in map(dict, row_counts)
        for column, value in row.items()
        if value != originals_by_id[row["customer_id"]][column]
    )
    assert set(change_counts) == {
        (column, None) for column in faults.CUSTOMER_NULL_RATES
    }
    for column, null_rate in faults.CUSTOMER_NULL_RATES.items():
        expected = null_rate * sum(
            row[column] is not None for row in originals_by_id.values()
        )
        assert abs(change_counts[column, None] - expected) <= 4 * math.sqrt(expected)


def test_injected_faults_depend_on_seed_but_not_partitioning(awkward_mart):
    def inject_customer_faults(df, seed):
        return faults.inject_faults(df, "customer_id", {"age": 0.5}, 5, seed)

    customers = awkward_mart.deduplicated().customers
    assert_same_rows(
        inject_customer_faults(customers.repartition(7), 1),
        inject_customer_faults(customers, 1),
    )
    assert set(inject_customer_faults(customers, 2).collect()) != set(
        inject_customer_faults(customers, 1).collect()
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [(queries.clean_transactions, TRANSACTIONS), (queries.clean_customers, CUSTOMERS)],
)
def test_cleaning_large_table_shuffles_only_duplicates_by_key(
    spark, tmp_path, small_tasks, written_plans, query, table
):
    row_factory = rows.transaction if table is TRANSACTIONS else rows.customer
    input_rows = [
        row_factory("7", created_at="2036-01-01"),
        *(row_factory(str(i)) for i in range(300)),
    ]
    data_dir = rows.write_tables(tmp_path, {table: input_rows})
    assert_same_rows(
        query(spark, data_dir), Mart.open(spark, data_dir).cleaned()[table]
    )
    assert shuffles_only_semi_joined_rows(written_plans[table.name], table.key)
