"""Aggregate facts by customer attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tellermart.operators.joins import lookup
from tellermart.operators.reshape import sum_by_keys


def aggregate_by_customer_attributes(
    facts: DataFrame, customers: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute sums and counts of facts with a matching customer, grouped by either table's columns.

    Facts are pre-aggregated per customer before the join. Even a customer with a third of all facts
    is reduced to a few rows before the shuffle, with the work spread across the scan tasks.

    If ``by`` includes a fact column such as month, pre-aggregation would barely reduce the row
    count and would need its own shuffle. In that case a skew-aware join runs first.
    """
    fact_columns = [name for name in by if name in facts.columns]
    customer_columns = [name for name in by if name not in fact_columns]
    attributes = customers.select("customer_id", *customer_columns)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if fact_columns:
        return sum_by_keys(
            lookup(facts, attributes, "customer_id").groupBy(*by).agg(*agg_exprs), *by
        )
    customer_totals = (
        facts.groupBy("customer_id").agg(*agg_exprs).join(attributes, "customer_id")
    )
    return sum_by_keys(customer_totals.drop("customer_id"), *by)
