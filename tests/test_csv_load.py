"""Tests that CSV extract loads are lossless and atomic."""

from datetime import datetime

import pytest

from tellermart import Mart
from tellermart.plans.csv_load import (
    compute_control_totals,
    export_extracts,
    load_extracts,
    read_extract,
)
from tellermart.plans.queries import mart_csv_load
from tellermart.sources.csv import LineFormat, read_csv, write_csv
from tellermart.sources.schemas import BRANCHES, CARDS, MART_TABLES, PERFORMANCE
from tests.support.comparison import assert_same_rows, values
from tests.support.rows import card, make_dataframe

# Synthetic extract lines; some tests deliberately corrupt them.
BRANCH_HEADER = ",".join(BRANCHES.columns)
BRANCH_LINE = "B1,Main,Testville,TX,South,In-Store,4,2010,10.50,1,2026-01-01 04:00:00"


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\0",
        "NULL",
        "é😀",
        "\ufeff",
    ]
    texts = [None, *{a + b + c for a in tokens for b in tokens for c in tokens}]
    original_df = spark.createDataFrame(
        [(text, text) for text in texts], "a string, b string"
    )
    write_csv(original_df, str(tmp_path / "texts"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "texts"), original_df.schema), original_df
    )


def test_control_totals_cover_nulls_string_lengths_and_amounts(spark):
    cards = [
        card("K1"),
        card("K1", card_type="é😀", utilization_rate=None, current_balance=-1),
    ]
    assert compute_control_totals(
        make_dataframe(spark, CARDS, cards), CARDS
    ).first() == (2, 1, 1, 19 + 13, 499)


def test_loading_exported_mart_is_lossless_and_idempotent(
    spark, awkward_mart, tmp_path, output_dir
):
    export_extracts(awkward_mart, str(tmp_path))
    first_load_totals = mart_csv_load(spark, str(tmp_path), output_dir)
    assert_same_rows(mart_csv_load(spark, str(tmp_path), output_dir), first_load_totals)

    loaded_mart = Mart.open(spark, output_dir)
    row_counts = values(first_load_totals, "table_name", "row_count")
    for table in MART_TABLES:
        assert loaded_mart[table].dtypes == awkward_mart[table].dtypes
        assert_same_rows(loaded_mart[table], awkward_mart[table])
        assert row_counts[table.name] == awkward_mart[table].count()


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("branch_name,city", "city,branch_name"),
        (",open_year", ""),
        ("2010", "soon"),
        ("10.50", "ten"),
        ("10.50", "10.505"),
        ("10.50", '"1,0.50"'),
        ("2026-01-01 04", "2026-02-30 04"),
        ("Testville", ""),
        ("Testville,", ""),
        ("Testville", "Test,ville"),
        ("Testville", '"Test"ville"'),
    ],
)
def test_rejects_malformed_extract(spark, tmp_path, old, new):
    path = tmp_path / "branches.csv"
    path.write_text(f"{BRANCH_HEADER}\n{BRANCH_LINE}\n")
    assert read_extract(spark, str(path), BRANCHES).first().open_year == 2010

    path.write_text(path.read_text().replace(old, new))
    with pytest.raises(Exception, match="FAILED_READ_FILE|USER_RAISED_EXCEPTION"):
        read_extract(spark, str(path), BRANCHES).collect()


def test_load_commits_no_tables_if_any_extract_is_invalid(
    awkward_mart, tmp_path, store
):
    export_extracts(awkward_mart, str(tmp_path))
    (tmp_path / "branches.csv" / "late.csv").write_text(
        f"{BRANCH_HEADER}\n{BRANCH_LINE[2:]}\n"
    )
    with pytest.raises(Exception, match="branches.branch_id is required"):
        load_extracts(store, str(tmp_path))
    assert not store.tables


def test_adds_audit_columns_and_defaults_to_source_extract(spark, tmp_path):
    path = tmp_path / "branches.csv"
    loaded_at = datetime(2026, 4, 1, 5)
    header = BRANCH_HEADER.removesuffix(",created_at")
    path.write_bytes(
        f"{header}\r\nB1,Main,Testville,TX,South,In-Store,4,2010,10.5,\r\n".encode()
    )
    branch = read_extract(
        spark, str(path), BRANCHES, loaded_at, LineFormat("\r\n")
    ).first()
    assert (branch.is_active, branch.created_at) == (1, loaded_at)


def test_deduplicating_source_extract_keeps_first_row_per_id(spark, tmp_path):
    header = ",".join(list(CARDS.columns)[:-1])
    for file_name, reward_points in {"a.csv": [7, 3, 9], "b.csv": [1] * 50}.items():
        lines = [
            f"K1,C1,Standard,10,5,0.5,2025-01-01,Current,{n},1,0" for n in reward_points
        ]
        (tmp_path / file_name).write_text("\n".join([header, *lines]))
    cards = read_extract(spark, str(tmp_path), CARDS, datetime(2026, 4, 1))
    [card] = Mart.of({CARDS: cards}).deduplicated().cards.collect()
    assert (cards.count(), card.reward_points, card.created_at) == (
        53,
        7,
        datetime(2026, 4, 1),
    )


def test_generates_surrogate_keys_for_branch_performance_without_ids(spark, tmp_path):
    path = tmp_path / "figures.csv"
    lines = [f"B1,2026-0{month},9,10,0.9,,,5,3,,,,TX,South" for month in (3, 1, 2)]
    path.write_text("\n".join([",".join(list(PERFORMANCE.columns)[1:]), *lines]))
    performance = read_extract(spark, str(path), PERFORMANCE, datetime(2026, 4, 1))
    assert values(performance, "perf_id", "report_month") == {
        1: "2026-01",
        2: "2026-02",
        3: "2026-03",
    }


def test_accepts_integers_in_decimal_notation(spark, tmp_path):
    path = tmp_path / "branches.csv"
    path.write_text(f"{BRANCH_HEADER}\n{BRANCH_LINE.replace('2010', '2010.0')}\n")
    assert read_extract(spark, str(path), BRANCHES).first().open_year == 2010


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    path = tmp_path / "branches.csv"
    path.write_text("\n".join([BRANCH_HEADER, *[BRANCH_LINE] * 100]))
    branches = read_extract(
        spark, str(path), BRANCHES, lines=LineFormat(break_in_fields=False)
    )
    assert branches.rdd.getNumPartitions() > 5
    assert_same_rows(branches, read_extract(spark, str(path), BRANCHES))


def test_export_limits_records_per_file_for_parallel_reads(spark, tmp_path):
    original_df = spark.range(200_001, numPartitions=1).selectExpr(
        "id", "'a\\nb' AS text"
    )
    write_csv(original_df, str(tmp_path / "large"))
    files = [str(path) for path in (tmp_path / "large").glob("*.csv")]
    row_counts = [
        read_csv(spark, path, original_df.schema).toArrow().num_rows for path in files
    ]
    assert sorted(row_counts) == [1, 100_000, 100_000]


def test_large_table_distinct_id_count_excludes_duplicates_and_nulls(
    spark, small_tasks
):
    cards = [
        card(key) for key in [*map(str, range(300)), *["7"] * 250, "8", None, None]
    ]
    assert compute_control_totals(make_dataframe(spark, CARDS, cards), CARDS).first()[
        :2
    ] == (553, 300)
