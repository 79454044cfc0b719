"""Streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tellermart import TableStore
from tellermart.catalog import discover_package_queries
from tellermart.sources.schemas import (
    CUSTOMERS,
    FLAGS,
    LOAN_UPDATES,
    LOANS,
    TRANSACTIONS,
)
from tellermart.streaming import flag_matching, fraud_rate, npl, velocity
from tellermart.streaming.queries import stream_transaction_ingest
from tellermart.streaming.runner import read_landing
from tests.support import rows
from tests.support.comparison import assert_same_rows, values
from tests.support.failures import stop_at_commit

JOBS = discover_package_queries("streaming")
TRIGGER_INTERVAL = "100 milliseconds"


class LandingFolder:
    """A landing directory for feeding Parquet files to a streaming source in tests."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def stream(self, table):
        (self.folder / table.name).mkdir(parents=True)
        return read_landing(self.spark, str(self.folder), table)

    def deliver(self, table, *records):
        staging_path = self.folder / "draft"
        pq.write_table(rows.to_arrow(table, records), staging_path)
        staging_path.rename(self.folder / table.name / f"{uuid4()}.parquet")


@pytest.fixture
def landing(spark, tmp_path):
    yield LandingFolder(spark, tmp_path / "landing")
    for query in spark.streams.active:
        query.stop()


def test_uncommitted_batch_is_recovered_on_restart(
    spark, awkward_dir, awkward_mart, output_dir
):
    with stop_at_commit(output_dir, 2):
        stream_transaction_ingest(spark, awkward_dir, output_dir, batches=2)
    stream_transaction_ingest(spark, awkward_dir, output_dir)
    stored = TableStore(spark, output_dir).read(TRANSACTIONS.name)
    assert_same_rows(stored, awkward_mart.cleaned().transactions)


def test_restart_fails_when_checkpoint_is_missing(landing, store):
    store.record(last_batch=3)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        fraud_rate.start_fraud_rate_alerts(landing.stream(TRANSACTIONS), store)


def test_late_rows_retract_fraud_alert_and_duplicates_are_ignored(landing, store):
    query = fraud_rate.start_fraud_rate_alerts(
        landing.stream(TRANSACTIONS), store, TRIGGER_INTERVAL
    )

    def ingest_and_get_alerts(*transactions):
        landing.deliver(TRANSACTIONS, *transactions)
        query.processAllAvailable()
        return values(
            store.read(fraud_rate.ALERTS_TABLE), "flagged_txns", "completed_txns"
        )

    txns = [rows.transaction(f"T{i}", is_fraud_flag=int(i == 0)) for i in range(1_249)]
    assert ingest_and_get_alerts(*txns) == {1: 1_249}
    assert ingest_and_get_alerts(
        *txns[:2], rows.transaction("T5", created_at="2036-01-01")
    ) == {1: 1_249}
    assert (
        ingest_and_get_alerts(rows.transaction("late", created_at="2036-01-02")) == {}
    )


def test_batch_rewrites_velocity_alerts_only_for_affected_cohorts(
    spark, landing, store
):
    open_dates = {"C1": "2025-01-20", "C2": "2026-01-20"}
    customers = [
        rows.customer(key, account_open_date=day) for key, day in open_dates.items()
    ]
    openings = velocity.write_account_openings(
        store, rows.make_dataframe(spark, CUSTOMERS, customers)
    )
    txn_stream = landing.stream(TRANSACTIONS)
    query = velocity.start_velocity_alerts(
        txn_stream, openings, store, 2, TRIGGER_INTERVAL
    )

    def ingest_and_get_alerts(customer_id, *days):
        overrides = {"customer_id": customer_id}
        txns = [
            rows.transaction(uuid4().hex, transaction_date=day, **overrides)
            for day in days
        ]
        landing.deliver(TRANSACTIONS, *txns)
        query.processAllAvailable()
        return values(store.read(velocity.ALERTS_TABLE), "customer_id", "txn_count")

    assert ingest_and_get_alerts("C1", "2025-04-18", "2025-04-20", "2025-04-21") == {
        "C1": 2
    }
    [old_cohort_path] = store.paths(velocity.ALERTS_TABLE)
    assert ingest_and_get_alerts("C2", "2026-02-01", "2026-02-01") == {"C1": 2, "C2": 2}
    assert old_cohort_path in store.paths(velocity.ALERTS_TABLE)
    assert ingest_and_get_alerts("C1", "2025-04-20") == {"C1": 3, "C2": 2}


@pytest.mark.parametrize("per_bucket", [1, npl.LOANS_PER_BUCKET])
def test_late_loan_update_restates_historical_alerts(spark, landing, store, per_bucket):
    loans = rows.make_dataframe(
        spark, LOANS, [rows.loan("L1"), rows.loan("L2", loan_type="Mortgage")]
    )
    query = npl.start_npl_alerts(
        landing.stream(LOAN_UPDATES), loans, store, TRIGGER_INTERVAL, per_bucket
    )

    def ingest_and_get_alerts(*updates):
        landing.deliver(LOAN_UPDATES, *updates)
        query.processAllAvailable()
        return values(store.read(npl.ALERTS_TABLE), "alert_date", "loan_type")

    mortgage_update = rows.loan("L2", loan_type="Mortgage", updated_at="2026-04-03")
    assert (
        ingest_and_get_alerts(mortgage_update, rows.loan("L1", updated_at="2026-04-05"))
        == {}
    )
    late_update = rows.loan(
        "L1", is_npl=1, updated_at="2026-04-01", created_at="2026-06-01"
    )
    assert ingest_and_get_alerts(late_update) == {
        date(2026, 4, 1): "Auto Loan",
        date(2026, 4, 3): "Auto Loan",
    }


def test_flags_join_first_loaded_transaction_within_30_days_in_either_order(
    landing, store
):
    streams = landing.stream(FLAGS), landing.stream(TRANSACTIONS)
    query = flag_matching.start_flag_matching(
        *streams, store, interval=TRIGGER_INTERVAL
    )
    loaded_at = datetime(2026, 2, 1)
    join_window = timedelta(30)
    epsilon = timedelta(microseconds=1)
    events = [
        (FLAGS, rows.flag("too-early", created_at=loaded_at - join_window - epsilon)),
        (FLAGS, rows.flag("early", created_at=loaded_at - join_window)),
        (TRANSACTIONS, rows.transaction(created_at=loaded_at)),
        (TRANSACTIONS, rows.transaction(created_at=loaded_at + join_window, amount=1)),
        (FLAGS, rows.flag("late", created_at=loaded_at + join_window)),
        (FLAGS, rows.flag("too-late", created_at=loaded_at + join_window + epsilon)),
    ]
    for table, record in events:
        landing.deliver(table, record)
        query.processAllAvailable()
    matches = store.read(flag_matching.MATCHES_TABLE)
    assert values(matches, "flag_id", "amount") == {"early": 100, "late": 100}


def test_flag_matching_reads_and_cleans_up_staged_files(landing, store, written_plans):
    streams = landing.stream(FLAGS), landing.stream(TRANSACTIONS)
    landing.deliver(FLAGS, rows.flag())
    landing.deliver(TRANSACTIONS, rows.transaction())
    flag_matching.start_flag_matching(*streams, store).awaitTermination()
    assert values(store.read(flag_matching.MATCHES_TABLE), "flag_id", "amount") == {
        "F1": 100
    }
    assert not [
        name for name, plan in written_plans.items() if "InMemoryTableScan" in plan
    ]
    assert not list(Path(store.location).glob("_staged*"))
