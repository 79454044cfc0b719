"""Physical plans have the properties needed to scale to large and skewed tables."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tellermart import Mart, defaults
from tellermart.catalog import discover_all_queries, discover_package_queries
from tellermart.cleaning.layout import MONTH_COLUMN, repartition_by_month_and_customer
from tellermart.dashboards import pages
from tellermart.feeds import transaction_merge
from tellermart.feeds.extract_lines import validate_lines
from tellermart.kpis.customers import segment_summary
from tellermart.kpis.geography import state_heatmap
from tellermart.kpis.weighting import Weighting
from tellermart.mart import Stage
from tellermart.measures.model import Between
from tellermart.operators import repeats
from tellermart.operators.dedup import all_first_loads, first_loads, top_per_key
from tellermart.operators.joins import lookup, lookup_category, prefilter
from tellermart.quality.exceptions import find_orphan_transactions
from tellermart.quality.scorecard import build_quality_scorecard
from tellermart.session import run_concurrently
from tellermart.sources.schemas import CARDS, CUSTOMERS, FLAGS, LOANS, TRANSACTIONS
from tellermart.sources.scratch import materialize
from tellermart.sources.text_lines import read_extract_lines
from tests.support import rows
from tests.support.comparison import assert_same_rows
from tests.support.plans import has_broadcast_join_before_shuffle, get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_reports_avoid_cartesian_joins_and_python_udfs(spark, awkward_dir, configure):
    configure(NO_BROADCAST)
    builders = {
        name: lambda query=query: query(spark, awkward_dir)
        for package in ("quality", "kpis", "reports", "analytics", "measures")
        for name, query in discover_package_queries(package).items()
    }
    for name, query in run_concurrently(spark, builders).items():
        plan = get_physical_plan(query)
        assert not [
            node for node in ("Cartesian", "NestedLoop", "Python") if node in plan
        ], name


@pytest.mark.parametrize(
    "name",
    [
        "kpi_ldr_monthly",
        "kpi_rolling_3m_volume",
        "kpi_state_heatmap",
        "kpi_target_scorecard",
        "customer_profiles_all",
        "deposit_forecast_seasonal",
        "deposit_time_intelligence",
        "measures_cross_fact",
        "approx_active_customers",
        "velocity_opening_cohorts",
    ],
)
def test_transactions_are_scanned_once_with_column_pruning(spark, awkward_dir, name):
    plan = get_physical_plan(discover_all_queries()[name](spark, awkward_dir))
    scans = [
        line.split("FileScan parquet")[1]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    columns = [scan.split("]")[0] for scan in scans]
    [txn_columns] = [
        names
        for names in columns
        if "transaction_id" in names and "created_at" in names
    ]
    assert "currency" not in txn_columns


def test_unused_cleaning_steps_are_pruned_from_plan(spark, awkward_dir):
    plan = get_physical_plan(
        discover_all_queries()["kpi_npl_ratio"](spark, awkward_dir)
    )
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_cleaned_mart_is_not_deduplicated_again(awkward_mart):
    cleaned_mart = Mart.of({TRANSACTIONS: awkward_mart.transactions}, Stage.CLEANED)
    assert "Exchange" not in get_physical_plan(
        cleaned_mart.deduplicated().cleaned().transactions
    )


def test_partial_window_group_limit_precedes_each_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        discover_all_queries()["customer_recent_transactions"](spark, awkward_dir)
    )
    nodes = [
        line
        for line in plan.splitlines()
        if "WindowGroupLimit" in line or "Exchange" in line
    ]
    shuffle_inputs = [
        child for parent, child in zip(nodes, nodes[1:]) if "Exchange" in parent
    ]
    assert [node.endswith("Partial") for node in shuffle_inputs] == [True, True]


def test_large_top_n_on_hot_key_uses_salting(spark):
    facts_df = spark.range(50_000).withColumn("owner", F.floor(F.col("id") / 49_999))
    top_df = top_per_key(facts_df, ["owner"], [F.desc("id")], 1_500, "place")
    assert get_physical_plan(top_df).count("Exchange hashpartitioning") == 2
    assert sorted(row.id for row in top_df.collect()) == list(range(48_499, 50_000))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_on_deduplicated_table_uses_skew_join(spark, configure, how):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_100)
    facts_df = spark.range(60_000, numPartitions=8).select(
        "id", skewed_key.alias("owner")
    )
    raw_df = spark.range(2_000).select(
        (F.col("id") % 1_000).alias("owner"), F.col("id")
    )
    owners_df = first_loads(
        raw_df.toDF("owner", "created_at").withColumn("name", F.lit("")), "owner"
    )

    joined_df = lookup(facts_df, owners_df, "owner", how=how)
    assert sorted(joined_df.collect()) == sorted(
        facts_df.join(owners_df, "owner", how).collect()
    )
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("over_limit", [0, 1])
def test_prefilter_broadcasts_keys_or_falls_back_to_bloom_filter(
    awkward_mart, configure, over_limit
):
    configure(NO_BROADCAST)
    transactions_df = awkward_mart.deduplicated().transactions
    flags_df = awkward_mart.flags
    filtered_df = prefilter(
        transactions_df, flags_df, "transaction_id", flags_df.count() - over_limit
    )

    plan = get_physical_plan(filtered_df)
    assert plan.index("BroadcastHashJoin") > plan.index("Exchange hashpartitioning")
    assert ("bit_or" in plan) == over_limit
    assert_same_rows(
        filtered_df, transactions_df.join(flags_df, "transaction_id", "left_semi")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored_df = spark.range(1_000_000).select(F.col("id").cast("string"))
    filtered_df = prefilter(
        stored_df, stored_df.where(F.col("id") < 50_000), "id", max_keys=10
    )
    assert filtered_df.where(F.col("id") < 50_000).count() == 50_000
    assert filtered_df.count() < 52_000


def test_stored_ids_are_filtered_before_shuffle_even_for_large_batch(
    spark, awkward_dir, awkward_mart, configure, monkeypatch
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(transaction_merge, "prefilter", partial(prefilter, max_keys=1))
    validated_df = materialize(validate_lines(read_extract_lines(spark, awkward_dir)))
    stored_df = materialize(awkward_mart.transactions.select("transaction_id"))
    new_df = transaction_merge._new_transactions(validated_df, stored_df)
    assert has_broadcast_join_before_shuffle(
        new_df, "ReadSchema: struct<transaction_id:string>"
    )


def test_orphan_check_deduplicates_only_candidate_rows(awkward_mart, configure):
    configure(NO_BROADCAST)
    assert has_broadcast_join_before_shuffle(
        find_orphan_transactions(awkward_mart), "created_at"
    )


def test_date_filters_prune_month_partitions_of_cleaned_mart(
    spark, awkward_dir, output_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    queries = discover_all_queries()
    queries["mart_clean_run"](spark, awkward_dir, output_dir)

    def make_sliced_query(measure, **slicers):
        return partial(
            queries["measures_any_slice"], measures=[measure], slicers=slicers
        )

    cases = [
        (queries["kpi_digital_split_monthly"], "2025-03"),
        (make_sliced_query("total_txns", year_month="2026-03"), "2026-03"),
        (make_sliced_query("py_deposits", cal_year=2026), "2025-01"),
        (make_sliced_query("total_flags", transaction_quarter="2026Q1"), "2026-01"),
    ]
    for query, start_month in cases:
        pruned_df = query(spark, output_dir)
        assert re.search(
            rf"PartitionFilters: [^]]*txn_month#\d+ >= {start_month}",
            get_physical_plan(pruned_df),
        )
        assert_same_rows(pruned_df, query(spark, awkward_dir))


@pytest.mark.parametrize(
    ("page", "twice"),
    [
        # Transactions are scanned once for all deposits and once for the dates of flagged rows.
        (pages.executive, {TRANSACTIONS.name: 2}),
        (partial(pages.risk, as_of=defaults.AS_OF), {}),
        (pages.branch_operations, {}),
        (pages.customer_insights, {}),
    ],
)
def test_sliced_dashboard_tiles_share_table_scans(awkward_mart, configure, page, twice):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    slicers = {"customer_region": "South", "transaction_date": Between("2025-01-01")}
    scans = re.findall(
        r"/(\w+)\.parquet].*ReadSchema: (.*)",
        get_physical_plan(page(awkward_mart, slicers)),
    )
    flagged_ids_scan = (FLAGS.name, "struct<transaction_id:string>")
    counts = Counter(scan[0] for scan in scans if scan != flagged_ids_scan)
    assert (
        len(counts) > 1 and {table: n for table, n in counts.items() if n > 1} == twice
    )


def test_category_lookup_broadcasts_only_within_row_limit(awkward_mart, configure):
    configure(NO_BROADCAST)
    loans_df = awkward_mart.loans
    counts_df = loans_df.groupBy("loan_type").count()
    broadcast_df = lookup_category(
        loans_df, counts_df, "loan_type", max_rows=counts_df.count()
    )
    shuffled_df = lookup_category(
        loans_df, counts_df, "loan_type", max_rows=counts_df.count() - 1
    )

    assert "hashpartitioning" not in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


@pytest.mark.parametrize(("column", "sorts"), [("amount", False), ("channel", True)])
def test_projection_before_deduplication_preserves_results(awkward_mart, column, sorts):
    mart = awkward_mart.corrected()
    is_pending = F.col("status") == "Pending"
    selected_df = mart.select(TRANSACTIONS, "transaction_id", column, where=is_pending)
    assert ("Sort" in get_physical_plan(selected_df)) == sorts
    assert_same_rows(
        selected_df,
        mart.transactions.where(is_pending).select("transaction_id", column),
    )


def test_paired_weighting_avoids_join_fanout(spark):
    def replicate_row(table, row):
        ids = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        return rows.make_dataframe(spark, table, [row]).withColumn(table.key, ids)

    tables = {
        CUSTOMERS: rows.make_dataframe(spark, CUSTOMERS, [rows.customer()]),
        LOANS: replicate_row(LOANS, rows.loan(outstanding_balance=7)),
        CARDS: replicate_row(CARDS, rows.card()),
    }
    summary = segment_summary(Mart.of(tables), Weighting.PAIRED).first()
    assert (summary.total_loan_exposure, summary.avg_loan_balance) == (7 * 10**10, 7)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_branch_quartiles",
        "income_histogram",
        "calendar_daily_deposits",
        "clean_loans",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, configure, name):
    expected = [
        row.asDict()
        for row in discover_all_queries()[name](spark, awkward_dir).collect()
    ]
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    assert_same_rows(discover_all_queries()[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "again", [[], ["1", "2", "2", None, *["3"] * 250], [*map(str, range(300))]]
)
def test_deduplication_keeps_first_loads_when_shuffling_only_duplicates(
    spark, small_tasks, again
):
    originals = [
        (key, None if key == "1" else 1, "first")
        for key in [None, *map(str, range(300))]
    ]
    reloads = [(key, 2, "reload") for key in again]
    raw_df = spark.createDataFrame(
        reloads + originals, "id string, created_at int, version string"
    )
    deduplicated_df = all_first_loads(raw_df, "id")
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(originals)


def test_large_month_from_one_split_is_spread_across_partitions(
    spark, small_tasks, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    transactions = [rows.transaction(f"T{i}") for i in range(2_000)]
    raw_df = rows.make_dataframe(spark, TRANSACTIONS, transactions).coalesce(1)
    cleaned_df = (
        Mart.of({TRANSACTIONS: raw_df}, Stage.DEDUPLICATED).cleaned().transactions
    )
    by_partition = repartition_by_month_and_customer(cleaned_df, raw_df).groupBy(
        MONTH_COLUMN, F.spark_partition_id()
    )
    sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(sizes) == 2_000 and max(sizes) < 1_000


def test_highly_compressible_months_are_spread_across_partitions(spark, small_tasks):
    day = F.when(
        F.col("id") > 9, F.make_date(F.lit(2025), F.col("id") % 12 + 1, F.lit(1))
    )
    raw_df = spark.range(2_000).select("id", F.col("id") % 7, day)
    raw_df = raw_df.toDF("transaction_id", "customer_id", "transaction_date")
    cleaned_df = raw_df.withColumn(
        MONTH_COLUMN, F.date_format("transaction_date", "yyyy-MM")
    )
    repartitioned_df = repartition_by_month_and_customer(cleaned_df, raw_df)
    sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) <= repeats.ROWS_PER_TASK
    assert_same_rows(repartitioned_df, cleaned_df)


def test_scorecard_repartitions_large_table_before_counting_per_customer(
    spark, small_tasks
):
    def build_scorecard(customer_ids):
        transactions = [
            rows.transaction(f"T{i}", customer_id=x) for i, x in enumerate(customer_ids)
        ]
        tables = {
            TRANSACTIONS: transactions,
            CUSTOMERS: [
                rows.customer(x) for x in [None, *(f"C{i}" for i in range(250))]
            ],
            LOANS: [rows.loan()],
            CARDS: [rows.card()],
        }
        dataframes = {
            table: materialize(rows.make_dataframe(spark, table, x))
            for table, x in tables.items()
        }
        mart = Mart.of(dataframes, Stage.CLEANED)
        return build_quality_scorecard(mart, mart).where(
            F.col("table_name") == TRANSACTIONS.name
        )

    def collect_totals(scorecard_df):
        counts = {row.metric: row.row_count for row in scorecard_df.collect()}
        return counts["total_rows"], counts["orphan_customer"]

    customer_ids = [None, *(f"C{i}" for i in range(300))]
    unskewed_df = build_scorecard(customer_ids)
    shuffles = re.findall(
        r"hashpartitioning\(customer_id#\d+, \d+\), (\w+)",
        get_physical_plan(unskewed_df),
    )
    assert set(shuffles) == {"REPARTITION_BY_NUM"}
    assert collect_totals(unskewed_df) == (301, 51)
    assert collect_totals(
        build_scorecard(customer_ids + ["C0", "C299", None] * 300)
    ) == (1_201, 651)


def test_state_heatmap_joins_only_flagged_transactions_of_cleaned_mart(awkward_mart):
    cleaned_mart = awkward_mart.cleaned()
    tables = (CUSTOMERS, LOANS, TRANSACTIONS, FLAGS)
    materialized = {table: materialize(cleaned_mart[table]) for table in tables}
    heatmap_df = state_heatmap(Mart.of(materialized, Stage.CLEANED), Weighting.PAIRED)
    assert "LeftSemi" in get_physical_plan(
        heatmap_df
    ) and "LeftAnti" in get_physical_plan(heatmap_df)
    assert_same_rows(heatmap_df, state_heatmap(awkward_mart, Weighting.PAIRED))
