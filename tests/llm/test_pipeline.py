"""End-to-end tests for the five pipeline stages on a small corpus with one case per stage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellermart import TableStore
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support.failures import stop_at_commit

QUESTION = generate_text("question", 20)
FOOTER = generate_text("footer", 60)
TEXTS = {
    1: generate_text(1, 80),
    2: None,
    3: generate_text(3, 40).upper(),
    4: f"{generate_text(4, 12)}\n{FOOTER}",
    5: f"{generate_text(5, 12)}\n{FOOTER}",
    6: f"{generate_text(6, 12)}\n{FOOTER}",
    7: replace_words(generate_text(1, 80), 40),
    8: f"{generate_text(8, 100)} {QUESTION}",
    9: f"{generate_text(9, 30_000)} {QUESTION}",
    None: generate_text("no id", 20),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    documents_df = documents(spark, [*TEXTS.items(), (1, TEXTS[1])]).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    with_conflicting_columns(documents_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = documents(spark, [QUESTION]).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, data_dir, output_dir
):
    with stop_at_commit(output_dir, 2):
        corpus_pipeline.run(spark, data_dir, output_dir)
    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    store = TableStore(spark, output_dir)
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    dropped_ids = [
        TEXTS.keys() - {row.doc_id for row in df.collect()}
        for df in [*stage_dfs, packed_df]
    ]
    assert dropped_ids == [{2, 3}, {2, 3}, {2, 3, 7}, {2, 3, 7, 8}, {2, 3, 7, 8}]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)

    retained = collect_by_id(stage_dfs[-1])
    assert [retained[doc_id].text for doc_id in (4, 6, 9)] == [
        generate_text(4, 12),
        TEXTS[6],
        TEXTS[9],
    ]
    assert all(
        row.n_chars == len(row.text) and row.kept_text == "extra"
        for row in retained.values()
    )
    assert len(list(Path(output_dir, "quality_rules").rglob("_SUCCESS"))) == 1
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(spark, f"{data_dir}/elsewhere", output_dir)


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = documents(spark, [])
    assert [
        stage(spark, empty_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
