"""Queries that run each corpus operator with standard settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellermart.llm.decontamination import find_contamination
from tellermart.llm.language_id import fit_language_model, predict_languages
from tellermart.llm.line_dedup import dedup_lines
from tellermart.llm.near_dedup import SimilaritySettings, group_near_duplicates
from tellermart.llm.packing import pack_documents
from tellermart.llm.quality_rules import BASE_POLICY, apply_policy, append_to_ledger
from tellermart.llm.quotations import build_conversations, link_quotations
from tellermart.llm.suffix_tree import fit_suffix_tree, score_texts
from tellermart.llm.tables import in_fold, read_corpus_table
from tellermart.llm.toxicity import fit_toxicity_model, score_toxicity
from tellermart.llm.warc import get_page_records, read_chunks, write_archives
from tellermart.sources.store import open_output_store

TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_PERCENT = 85


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability with a suffix tree trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    tree = fit_suffix_tree(documents.where(~held_out))
    return score_texts(documents, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = predict_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained on 2/3 of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = in_fold(1, 3)
    return score_toxicity(
        documents, fit_toxicity_model(documents, labels.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a digest of the remaining text."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_archives(pages, open_output_store(spark, output_dir))
    return get_page_records(read_chunks(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, SimilaritySettings(percent=NEAR_DUPLICATE_PERCENT)
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations in reply order with quotes removed, as both messages and chat text."""
    return build_conversations(
        link_quotations(read_corpus_table(spark, data_dir, "conversations"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all documents to the quality ledger and evaluate the base and latest policies."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return apply_policy(
        append_to_ledger(documents, open_output_store(spark, output_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
