"""Feed jobs neither drop nor duplicate records across batching, reruns and interruptions."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tellermart import TableStore
from tellermart.feeds import extract_lines, monthly_volume, queries
from tellermart.feeds.fraud_cases import CASES_TABLE
from tellermart.feeds.transaction_merge import merge_files
from tellermart.feeds.upsert import REJECTED_TABLE, UpsertJob
from tellermart.sources import schemas
from tellermart.sources.parquet import read_table
from tellermart.sources.text_lines import EXTRACTS_DIR, read_extract_lines
from tests.support import rows
from tests.support.comparison import assert_same_rows, values
from tests.support.failures import stop_at_commit
from tests.support.plans import shuffles_only_semi_joined_rows

# Synthetic CSV lines, most deliberately invalid, mapped to their expected validation outcome.
EXPECTED_OUTCOMES = {
    rows.make_csv_line(): "accepted",
    rows.make_csv_line(channel='"' + 'long ""text"", ' * 20_000 + '"'): "accepted",
    rows.make_csv_line(transaction_date="2024-02-29", amount="0.01"): "accepted",
    "": "malformed",
    '"' * 8_001: "malformed",
    rows.make_csv_line() + ",": "malformed",
    rows.make_csv_line(channel=' "ATM"'): "malformed",
    rows.make_csv_line(channel='"ATM""'): "malformed",
    rows.make_csv_line(customer_id='""', amount="x"): "missing",
    rows.make_csv_line(transaction_date="2025-02-29", amount=0): "bad_type",
    rows.make_csv_line(amount="5\n"): "bad_type",
    rows.make_csv_line(amount="+5"): "bad_type",
    rows.make_csv_line(amount=".5"): "bad_type",
    rows.make_csv_line(is_fraud_flag="true"): "bad_type",
    rows.make_csv_line(amount="-0.00"): "check",
    rows.make_csv_line(status="Completed "): "check",
}


def make_extract_lines_df(spark, *files):
    lines = [line for file in files for line in rows.make_extract_lines(*file)]
    return rows.make_dataframe(spark, schemas.EXTRACT_LINES, lines)


def test_invalid_lines_are_quarantined_with_first_failure_reason(spark, store):
    extract_lines.load_extract(
        store, make_extract_lines_df(spark, ("a.csv", "2026-04-02", EXPECTED_OUTCOMES))
    )
    invalid = {
        line: outcome
        for line, outcome in EXPECTED_OUTCOMES.items()
        if outcome != "accepted"
    }
    assert (
        values(store.read(extract_lines.QUARANTINE_TABLE), "raw_line", "verdict")
        == invalid
    )
    assert store.read(extract_lines.ACCEPTED_TABLE).count() == len(
        EXPECTED_OUTCOMES
    ) - len(invalid)


def test_fields_are_unquoted_cast_and_defaulted(spark, store):
    line = '"N,1", C1,"",2026-04-01,"Desk ""B""",,"7.5",,"",'
    loaded_df = extract_lines.load_extract(
        store, make_extract_lines_df(spark, ("a.csv", "2026-04-02", [line]))
    )
    day, amount = date(2026, 4, 1), Decimal("7.5")
    expected = (
        "N,1",
        " C1",
        None,
        day,
        'Desk "B"',
        None,
        amount,
        "Completed",
        0,
        "USD",
    )
    assert loaded_df.select(*extract_lines.FIELDS).collect() == [expected]


def test_quoting_is_accepted_only_when_it_round_trips(spark):
    texts = [
        "".join(chars) for length in range(7) for chars in product('a",', repeat=length)
    ]
    decoded = {'"' + text.replace('"', '""') + '"': text for text in texts}
    decoded |= {text: text for text in texts if set(text) <= {"a"}}

    lines_df = make_extract_lines_df(
        spark, ("a.csv", "2026-04-02", [rows.make_csv_line(channel=t) for t in texts])
    )
    validated_rows = (
        extract_lines.validate_lines(lines_df).orderBy("line_no").collect()[1:]
    )
    assert [(row.verdict, row.channel) for row in validated_rows] == [
        ("accepted", decoded[text] or None) if text in decoded else ("malformed", None)
        for text in texts
    ]


def test_line_numbers_are_sequential_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "a.csv": [f"line {number}" for number in range(400)],
        "b.csv": ["head", "", "tail"],
    }
    received_at = datetime(2026, 4, 2, 4, tzinfo=UTC)
    (tmp_path / EXTRACTS_DIR).mkdir()
    for name, lines in files.items():
        (tmp_path / EXTRACTS_DIR / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / EXTRACTS_DIR / name, (0, received_at.timestamp()))

    assert sorted(read_extract_lines(spark, str(tmp_path)).collect()) == [
        (name, line_no, received_at.replace(tzinfo=None), line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_redelivered_file_inserts_no_rows(spark, store):
    tables = {
        schemas.CUSTOMERS: [rows.customer()],
        schemas.BRANCHES: [rows.branch()],
        schemas.TRANSACTIONS: [rows.transaction("old")],
    }
    lines = [
        rows.make_csv_line("new", customer_id="nobody", amount=1),
        rows.make_csv_line("new", amount=2),
        rows.make_csv_line("new", amount=3),
        rows.make_csv_line("old", amount=4),
        "cut,short",
    ]
    mart = rows.mart(spark, tables)
    first_file = ("a.csv", "2026-04-02", lines)
    merge_files(store, mart, make_extract_lines_df(spark, first_file))
    audit_df = merge_files(
        store,
        mart,
        make_extract_lines_df(spark, first_file, ("again.csv", "2026-04-03", lines)),
    )

    assert sorted(audit_df.collect()) == [
        ("a.csv", 5, 1, 1, 2, 1, 2),
        ("again.csv", 5, 1, 1, 3, 0, 0),
    ]
    stored_df = store.read(schemas.TRANSACTIONS.name)
    assert values(stored_df, "transaction_id", "amount") == {"old": 100, "new": 2}
    assert store.read(extract_lines.QUARANTINE_TABLE).count() == 4


def test_upsert_quarantines_invalid_update_and_applies_older_valid_one(spark, store):
    initial_rows = [rows.customer(age=7, updated_at="2030-01-01")]
    updates = [
        rows.customer(age=None, updated_at="2026-04-01"),
        rows.customer(age=17, risk_tier=6, updated_at="2026-04-02"),
    ]
    [customer] = (
        UpsertJob(store, schemas.CUSTOMERS, checked=True)
        .run(
            rows.make_dataframe(spark, schemas.CUSTOMERS, initial_rows),
            rows.make_dataframe(spark, schemas.CUSTOMER_UPDATES, updates),
            [datetime(2026, 5, 1)],
        )
        .collect()
    )
    assert (customer.age, customer.merge_action) == (None, "updated")
    [rejected] = store.read(REJECTED_TABLE).collect()
    assert rejected.broken_checks == ["risk_tier", "age"]


def test_late_transaction_restates_month_but_reload_does_not(spark, store):
    late_batch = [
        rows.transaction("T1", amount=999, created_at="2026-03-05"),
        rows.transaction("T2", amount=5, created_at="2026-03-02"),
    ]
    for batch in ([rows.transaction("T1")], late_batch, late_batch):
        monthly_volume.apply_load(
            store, rows.make_dataframe(spark, schemas.TRANSACTIONS, batch)
        )
    assert store.read(monthly_volume.VOLUME_TABLE).collect() == [("2026-02", 2, 105, 1)]


def test_out_of_order_first_load_replaces_reload(spark, store):
    reload = rows.transaction(
        transaction_date="2026-03-03", amount=999, created_at="2026-03-05"
    )
    for record in (reload, rows.transaction(), reload):
        monthly_volume.apply_load(
            store, rows.make_dataframe(spark, schemas.TRANSACTIONS, [record])
        )
    assert store.read(monthly_volume.VOLUME_TABLE).collect() == [("2026-02", 1, 100, 0)]


def test_fraud_cases_are_opened_once_with_sequential_ids(spark, tmp_path, output_dir):
    def run_intake(*flagged_ids):
        transactions = [rows.transaction(key, is_fraud_flag=1) for key in flagged_ids]
        tables = {schemas.TRANSACTIONS: transactions, schemas.FLAGS: [rows.flag()]}
        data_dir = rows.write_tables(tmp_path / str(len(flagged_ids)), tables)
        new_cases_df = queries.fraud_case_intake(spark, data_dir, output_dir)
        return values(new_cases_df, "transaction_id", "flag_id")

    assert run_intake("T1", "T3") == {"T3": "FC0000000000001"}
    assert run_intake("T1", "T3") == {}
    assert run_intake("T1", "T2", "T3") == {"T2": "FC0000000000002"}
    assert TableStore(spark, output_dir).read(CASES_TABLE).count() == 2


def test_initial_load_shuffles_only_duplicate_transactions(
    spark, awkward_dir, awkward_mart, output_dir, small_tasks, written_plans
):
    table = schemas.TRANSACTIONS
    with stop_at_commit(output_dir, 1, committed=True):
        queries.transaction_daily_merge(spark, awkward_dir, output_dir)
    assert shuffles_only_semi_joined_rows(written_plans[table.name], table.key)
    initial_df = TableStore(spark, output_dir).read(table.name).drop("file_name")
    assert_same_rows(initial_df, awkward_mart.deduplicated().transactions)
