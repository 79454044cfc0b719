"""Ingestion shuffles and sorts only rows with duplicate IDs."""

from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.store import TableStore
from tellermart.streaming.queries import stream_transaction_ingest
from tests.support import rows
from tests.support.comparison import values
from tests.support.plans import shuffles_only_semi_joined_rows


def test_only_duplicate_ids_are_shuffled(
    spark, tmp_path, output_dir, small_tasks, written_plans
):
    keys = ["once", "twice", "late", "hot", None]
    transactions = [rows.transaction(key, created_at="2026-01-01") for key in keys]
    reloads = [("twice", "2026-01-02"), ("late", "2026-03-01"), (None, "2026-03-01")]
    reloads += [("hot", "2026-01-02")] * 250
    transactions += [
        rows.transaction(key, created_at=day, amount=1) for key, day in reloads
    ]
    data_dir = rows.write_tables(tmp_path / "data", {TRANSACTIONS: transactions})

    stream_transaction_ingest(spark, data_dir, output_dir, batches=2)
    stored_df = TableStore(spark, output_dir).read(TRANSACTIONS.name)
    assert values(stored_df, TRANSACTIONS.key, "amount") == dict.fromkeys(keys, 100)
    assert shuffles_only_semi_joined_rows(
        written_plans[TRANSACTIONS.name], TRANSACTIONS.key
    )
