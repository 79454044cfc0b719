"""TableStore commits are atomic, and scratch data is written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tellermart import Mart, TableStore
from tellermart.sources.scratch import materialize, create_scratch_folder
from tests.support.failures import stop_at_commit


def ids(df):
    return sorted(row.id for row in df.collect())


def test_writes_are_visible_only_after_commit(spark, store):
    with store.commit(batch=1) as commit:
        commit.replace("a", spark.range(2))
        commit.append("b", spark.range(3))
        assert not TableStore(spark, store.location).tables

    reopened = TableStore(spark, store.location)
    assert (ids(reopened.read("a")), ids(reopened.read("b"))) == ([0, 1], [0, 1, 2])
    assert reopened.marks == {"batch": 1}


def test_interrupted_commit_preserves_state_and_can_be_retried(spark, store):
    def append_batch(target_store):
        with target_store.commit(batch=2) as commit:
            commit.append("a", spark.range(5, 6))

    store.replace("a", spark.range(2))
    with stop_at_commit(store.location, 2):
        append_batch(store)
    reopened = TableStore(spark, store.location)
    assert (ids(reopened.read("a")), reopened.marks) == ([0, 1], {})

    append_batch(reopened)
    assert ids(reopened.read("a")) == [0, 1, 5]


def test_replace_preserves_snapshot_for_existing_readers(spark, store):
    snapshot = store.replace("a", spark.range(2))
    store.replace("a", snapshot.select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot), ids(store.read("a"))) == ([0, 1], [10, 11])
    assert ids(spark.read.parquet(*store.paths("a"))) == [10, 11]


def test_direct_read_cannot_mix_versions_and_views_use_current_version(spark, store):
    store.replace("stored_ids", spark.range(2))
    store.replace("stored_ids", spark.range(3))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{store.location}/stored_ids")
    store.create_views()
    assert ids(spark.table("stored_ids")) == [0, 1, 2]


def test_overwrites_only_listed_partitions_including_those_without_new_rows(
    spark, store
):
    with store.commit() as commit:
        commit.replace_partitions(
            "a", spark.range(3).withColumn("day", F.col("id")), "day", []
        )
        commit.replace_partitions(
            "a", spark.range(7, 8).withColumn("day", F.lit(1)), "day", [1, 2]
        )
    assert sorted(store.read("a").collect()) == [(0, 0), (7, 1)]


def test_partitioned_append_preserves_column_order_and_types(spark, store):
    for batch_df in (spark.range(2), spark.range(0), spark.range(2, 4)):
        with store.commit() as commit:
            commit.append(
                "a", batch_df.select(F.lit("007").alias("part"), "id"), "part"
            )
    assert store.read("a").orderBy("id").collect() == [("007", i) for i in range(4)]
    first_part, _, last_part = store.tables["a"].parts
    assert ids(store.read("a", after_part=first_part)) == [2, 3]
    assert ids(store.read("a", after_part=last_part)) == []


def test_expire_drops_only_oldest_parts_without_needed_rows(spark, store):
    with store.commit() as commit:
        for start in (0, 10, 2):
            commit.append("a", spark.range(start, start + 2))
        commit.expire("a", needed=F.col("id") > 10)
    assert ids(store.read("a")) == [2, 3, 10, 11]


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="other columns"), store.commit() as commit:
        commit.append("a", spark.range(1).toDF("other"))


def test_stale_writer_fails_with_commit_conflict(spark, store):
    stale_store = TableStore(spark, store.location)
    store.record(owner="first")
    with pytest.raises(FileExistsError):
        stale_store.record(owner="second")


def test_reopened_store_loads_latest_commit(spark, store):
    for number in range(1, 10):
        store.record(number=number)
        assert TableStore(spark, store.location).marks == {"number": number}


def test_mart_open_fails_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Mart.open(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_directory_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
