"""Tests for the corpus queries on the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tellermart.llm import queries, statements
from tellermart.llm.__main__ import main
from tellermart.llm.tables import read_corpus_table
from tests.llm import test_near_dedup
from tests.llm.support import collect_by_id
from tests.support.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup_digests, statements.LINE_DEDUP_DIGESTS),
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP),
        (queries.quality_verdicts, statements.QUALITY_VERDICTS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, sample_dir), expected)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = queries.suffix_tree_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = queries.language_predictions(spark, sample_dir).where("held_out")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    assert (
        held_out_df.join(documents_df, "doc_id").agg(F.avg(is_correct)).first()[0]
        > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    documents = (
        read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    expected = test_near_dedup.expected([row.text for row in documents], 85)
    assert collect_by_id(queries.near_duplicate_groups(spark, sample_dir)) == expected


def test_packing_achieves_high_sequence_utilization(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    n_tokens, n_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert 0.995 < n_tokens / (2048 * n_sequences) <= 1


def test_cli_writes_conversations_in_turn_order_with_quotes_stripped(
    spark, sample_dir, output_dir
):
    main(["threaded_conversations", sample_dir, output_dir])
    output_df = spark.read.parquet(output_dir).select("conv_id", F.inline("messages"))
    messages_df = read_corpus_table(spark, sample_dir, "conversations")
    assert_same_rows(output_df.select(*messages_df.columns), messages_df)
    assert output_df.where(F.col("position") != F.col("turn")).isEmpty()
