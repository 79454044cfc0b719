"""Test line deduplication against a brute-force reference, and compaction of its sorted runs."""

import random
from collections import Counter, defaultdict

import pytest

from tellermart import TableStore
from tellermart.llm.line_dedup import dedup_lines, drop_lines, hash_lines
from tellermart.llm.line_index import LineIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support.failures import stop_at_commit
from tests.support.plans import get_physical_plan

FOOTER = "All rights reserved by nobody"


def expected(texts):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in lines_by_doc.items():
        for line in doc_lines:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    kept_lines = {
        doc_id: [line for line in doc_lines if should_keep(line, doc_id)]
        for doc_id, doc_lines in lines_by_doc.items()
    }
    return {
        doc_id: (
            len(lines_by_doc[doc_id]),
            len(lines_by_doc[doc_id]) - len(kept_lines[doc_id]),
            "\n".join(kept_lines[doc_id]),
        )
        for doc_id in lines_by_doc
    }


def collect_results(df):
    return {
        doc_id: (row.n_lines, row.n_dropped, row.kept_text)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    lines = [generate_text(seed, 6) for seed in range(60)]
    lines += [FOOTER, f"\t{FOOTER.upper()} \r", f"\xa0{FOOTER}", "", "x" * 19, "y" * 20]
    lines += ["é" * 19, "É" * 20 + "A", "É" * 20 + "a", "é" * 20 + "a", "😀" * 19]
    mixed_texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(60)
    ]
    long_text = "\n".join(f"{FOOTER}\nthis is line number {i}" for i in range(20_000))
    return dict(
        enumerate([long_text, *EDGE_CASE_TEXTS, *mixed_texts, *lines[60:], *lines[60:]])
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_keeps_common_lines_only_in_document_with_max_id(spark, texts, batches):
    deduped_df = dedup_lines(
        with_conflicting_columns(documents(spark, texts)), batches=batches
    )
    assert collect_results(deduped_df) == expected(texts)
    assert deduped_df.first().others.kept_text == "extra"
    assert "Python" not in get_physical_plan(deduped_df)


def test_index_updates_incrementally_across_restarts_and_compactions(
    spark, texts, output_dir
):
    def add_batch(batch_number):
        batch = {
            doc_id: text for doc_id, text in texts.items() if doc_id % 5 == batch_number
        }
        index = LineIndex(TableStore(spark, output_dir), fan_in=2)
        index.add(f"crawl-{batch_number}", hash_lines(documents(spark, batch)))
        return index

    assert [run.level for run in add_batch(0).runs] == [0]
    with stop_at_commit(output_dir, 2):
        add_batch(1)
    levels = [
        [run.level for run in add_batch(batch_number).runs]
        for batch_number in (1, 1, 2, 3)
    ]
    assert levels == [[1], [1], [1, 0], [2]]

    index = add_batch(4)
    index.close()
    assert not any(spark.catalog.tableExists(run.name) for run in index.runs)
    docs_df = documents(spark, texts)
    lines_df = hash_lines(docs_df)
    assert collect_results(
        drop_lines(docs_df, lines_df, index.common_lines(3))
    ) == expected(texts)
    stored_count = sum(index.read_run(run).count() for run in index.runs)
    assert stored_count == lines_df.select("line_hash").distinct().count()

    older_run_df, newer_run_df = map(index.read_run, index.runs)
    plan = get_physical_plan(
        newer_run_df.join(older_run_df.hint("merge"), "line_hash", "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_duplicate_ids_and_null_ids_each_count_as_one_document(spark):
    rare_line = generate_text(1, 9)
    rows = [
        (1, rare_line),
        (1, rare_line),
        (2, rare_line),
        (None, FOOTER),
        (None, f"x\n{FOOTER}"),
    ]
    rows += [(3, FOOTER), (4, FOOTER)]
    actual = (
        dedup_lines(documents(spark, rows), batches=2)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [*rows[:3], (None, ""), (None, "x"), (3, ""), (4, FOOTER)]
    )


def test_empty_input_and_empty_index_return_no_rows(spark, store):
    assert dedup_lines(documents(spark, [])).count() == 0
    assert LineIndex(store).common_lines(3).count() == 0
