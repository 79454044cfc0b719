"""Incrementally maintain summary tables by adding each batch's totals to the stored totals."""

from pyspark.sql import DataFrame

from tellermart.operators.reshape import sum_by_keys
from tellermart.sources.store import Commit


def accumulate(
    commit: Commit, table_name: str, increments: DataFrame, *keys: str
) -> DataFrame:
    """Add ``increments`` to the stored summary by key and return the updated summary."""
    if table_name in commit.tables:
        increments = commit.read(table_name).unionByName(increments)
    return commit.replace(table_name, sum_by_keys(increments, *keys))
