"""Tests that the CLI exposes every named query and its parameters."""

from datetime import date

import pytest

from tellermart.catalog import discover_all_queries
from tellermart.cli import main
from tellermart.measures.model import Between
from tellermart.measures.queries import measures_any_slice
from tellermart.reports.queries import report_fraud_summary
from tellermart.sources.csv import read_csv
from tests.support.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_is_listed_and_has_help(capsys):
    main(["list"])
    assert set(discover_all_queries()) <= set(capsys.readouterr().out.split())
    for name in discover_all_queries():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])


def test_options_are_parsed_into_typed_parameters(spark, awkward_dir, output_dir):
    options = [
        "--start",
        "2026-01-01",
        "--detection-method",
        "ML Model",
        "--save-csv",
        output_dir,
    ]
    main(["report_fraud_summary", awkward_dir, *options])
    expected_df = report_fraud_summary(
        spark, awkward_dir, start=date(2026, 1, 1), detection_method="ML Model"
    )
    assert_same_rows(read_csv(spark, output_dir, expected_df.schema), expected_df)


def test_slicers_accept_lists_and_ranges(spark, awkward_dir, output_dir):
    options = "--measures total_txns --by channel".split()
    options += ["--slicers", "risk_tier=3,4", "calendar_date=2026-01-01.."]
    main(["measures_any_slice", awkward_dir, *options, "--save-parquet", output_dir])
    slicers = {"risk_tier": [3, 4], "calendar_date": Between(date(2026, 1, 1))}
    expected_df = measures_any_slice(
        spark, awkward_dir, ["total_txns"], ["channel"], slicers
    )
    assert not expected_df.isEmpty()
    assert_same_rows(spark.read.parquet(output_dir), expected_df)


def test_show_lists_job_output_and_sorts_rows(awkward_dir, output_dir, capsys):
    main(["clean_credit_cards", awkward_dir, "--output-dir", output_dir, "--show", "0"])
    main(["show", output_dir])
    assert f"{output_dir}/credit_cards/_parts/version=1-" in capsys.readouterr().out
    main(
        [
            "show",
            output_dir,
            "credit_cards",
            "--order-by",
            "card_id:desc",
            "--show",
            "1",
        ]
    )
    assert "|K99 " in capsys.readouterr().out


def test_sql_command_queries_cleaned_tables(spark, awkward_dir, output_dir):
    statement = (
        "SELECT count(*) - count(DISTINCT loan_id), min(outstanding_balance) FROM loans"
    )
    main(["sql", awkward_dir, statement, "--save-parquet", output_dir])
    assert spark.read.parquet(output_dir).collect() == [(0, 0)]
