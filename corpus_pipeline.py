"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the full output of the previous stage, and the data directory.
All stages except packing preserve their input columns, including any extra ones. Duplicate rows are
treated identically until the third stage deduplicates them. Rows with a null ID are never treated
as near-duplicates but are otherwise processed normally. Empty input produces empty output.

    spark-submit --py-files tellermart.zip corpus_pipeline.py <data folder> <output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellermart import build_session
from tellermart.llm.decontamination import find_contamination
from tellermart.llm.line_dedup import dedup_lines
from tellermart.llm.near_dedup import deduplicate_documents
from tellermart.llm.packing import pack_documents
from tellermart.llm.quality_rules import apply_policy, evaluate_rules
from tellermart.llm.tables import read_corpus_table
from tellermart.sources.store import open_output_store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, including those with null or empty text."""
    rule_results = evaluate_rules(docs, F.struct("*").alias("document"))
    return apply_policy(rule_results).where("kept").select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last of those documents.

    No documents are dropped. ``n_chars`` is recomputed, and null text becomes an empty string.
    """
    text_length = F.length("kept_text").cast("long")
    overrides = {"text": F.col("kept_text"), "n_chars": text_length}
    columns = [
        overrides.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    ]
    return dedup_lines(docs).select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are not clustered."""
    return deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    scored_docs = find_contamination(docs, benchmark, F.struct("*").alias("document"))
    return scored_docs.where(~F.col("contaminated")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing after each stage.

    Each stage's output is written to a table in ``output_dir`` and read back. An interrupted run
    resumes after the last completed stage. ``output_dir`` defaults to a scratch directory.
    """
    store = open_output_store(spark, output_dir)
    if store.marks.get("input", sf_dir) != sf_dir:
        raise ValueError(f"{store.location} holds a run on {store.marks['input']}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.tables:
            with store.commit(input=sf_dir) as commit:
                commit.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
