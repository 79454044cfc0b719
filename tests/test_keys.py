"""Duplicate key checks on tables large enough to need multiple tasks."""

from tellermart.quality.keys import find_duplicate_keys
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import materialize
from tests.support import rows
from tests.support.plans import get_physical_plan, shuffles_only_semi_joined_rows


def test_versions_are_compared_only_for_duplicate_keys(spark, small_tasks):
    transactions = [
        rows.transaction(key)
        for key in [*map(str, range(300)), "1", *["3"] * 250, None]
    ]
    transactions += [rows.transaction(key, amount=1) for key in ("2", "3", None)]
    duplicates_df = find_duplicate_keys(
        materialize(rows.make_dataframe(spark, TRANSACTIONS, transactions)),
        TRANSACTIONS,
    )
    assert shuffles_only_semi_joined_rows(get_physical_plan(duplicates_df), "key_value")
    assert sorted(duplicates_df.collect()) == [
        ("", 2, 2),
        ("1", 2, 1),
        ("2", 2, 2),
        ("3", 252, 2),
    ]
