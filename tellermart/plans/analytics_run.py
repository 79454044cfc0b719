"""Analytics pipeline: fraud, credit risk, cluster, forecast and correlation reports as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.analytics import correlation, credit, forecast, fraud
from tellermart.cleaning.impute import impute_unrounded
from tellermart.mart import Mart
from tellermart.models import segmentation
from tellermart.operators.reshape import row_counts
from tellermart.sources.schemas import CUSTOMERS, MART_TABLES
from tellermart.sources.scratch import materialize
from tellermart.sources.store import TableStore

INPUTS_TABLE = "input_counts"


def run_analytics(store: TableStore, raw_mart: Mart, seed: int) -> DataFrame:
    """Overwrite the six reports and the input counts table, and return the reports' row counts."""
    mart = raw_mart.deduplicated()
    customer_columns = [
        "customer_id",
        "customer_segment",
        *correlation.CUSTOMER_ATTRIBUTES,
    ]
    customers = materialize(mart.customers.select(*customer_columns))
    clustered = segmentation.cluster_customers(customers, seed)
    losses = fraud.confirmed_loss_by_category(mart.flags)
    delinquency = credit.delinquency_summary(mart.loans, customers)
    reports = {
        "fraud_loss_by_category": losses.orderBy(F.desc("total_loss")),
        "delinquency_summary": delinquency.orderBy("loan_type", "risk_tier"),
        "customer_cluster_profiles": segmentation.cluster_profiles(clustered).orderBy(
            "cluster_id"
        ),
        "customer_cluster_assignments": segmentation.cluster_assignments(clustered),
        "deposit_forecast": forecast.linear_forecast(mart),
        "customer_correlations": correlation.correlations(
            impute_unrounded(customers), correlation.CUSTOMER_ATTRIBUTES
        ),
    }
    with store.commit() as commit:
        commit.replace(INPUTS_TABLE, _count_input_rows(raw_mart, customers))
        written_reports = commit.replace_all(reports, file_format="csv")
    return row_counts(written_reports, "report")


def _count_input_rows(raw_mart: Mart, deduplicated_customers: DataFrame) -> DataFrame:
    """Return each input table's row count and the number of duplicate customer rows removed."""
    counts = row_counts(
        {table.name: raw_mart[table] for table in MART_TABLES}, "table_name"
    )
    duplicate_count = F.col("row_count") - deduplicated_customers.count()
    return counts.withColumn(
        "removed", F.when(F.col("table_name") == CUSTOMERS.name, duplicate_count)
    )
