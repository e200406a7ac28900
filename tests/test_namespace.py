from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfload import Namespace
from shelfload.operators.rows import latest_rows
from shelfload.sources import buckets, change_log
from shelfload.sources.buckets import AffectedBuckets
from shelfload.sources.namespace import LayoutError, TableVersion
from shelfload.sources.scratch import materialize, release, new_scratch_path
from tests.support import assert_rows_equal, fail_on_read, texts


def test_replace_overwrites_data_and_schema_without_affecting_existing_readers(
    spark, namespace
):
    before_df = namespace.replace("t", texts(spark, "a", ("old",)))
    after_df = namespace.replace("t", texts(spark, "b c", ("new", None)))
    assert after_df.columns == ["b", "c"]
    assert_rows_equal(before_df, ("old",))
    assert_rows_equal(Namespace(spark, namespace.path).read("t"), ("new", None))


def test_failed_write_leaves_all_tables_unchanged(spark, namespace):
    old_df = texts(spark, "a", ("old",))
    new_df = texts(spark, "a", ("new",))
    namespace.replace_all({"first": old_df, "second": old_df})
    with pytest.raises(PySparkException, match="lost input"):
        namespace.replace_all({"first": new_df, "second": fail_on_read(new_df)})
    assert_rows_equal(
        namespace.read("first").union(namespace.read("second")), ("old",), ("old",)
    )


def test_unpublished_draft_is_not_readable_and_is_listed_as_unused(spark, namespace):
    df = texts(spark, "a", ("1",))
    namespace.replace("kept", df)
    draft = namespace.draft("t", df)
    with pytest.raises(LookupError, match="no table t"):
        namespace.read("t")
    assert namespace.unused_folders() == namespace.paths(draft)


def test_new_reader_sees_latest_published_version(spark, namespace):
    for run_no in range(20):
        namespace.publish(TableVersion("t", spark.range(0).schema, run_no=run_no))
        assert Namespace(spark, namespace.path).versions()["t"].run_no == run_no


@pytest.mark.parametrize("name", ["../a [b]*: 100%", "図書館" * 14])
def test_table_name_cannot_escape_namespace_directory(spark, namespace, tmp_path, name):
    assert_rows_equal(namespace.replace(name, texts(spark, "a", ("1",))), ("1",))
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


def test_catalog_views_reflect_latest_published_version(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path), catalog_schema="shelves")
    namespace.replace("t", texts(spark, "a b", ("1", "x")))
    namespace.replace(
        "t", texts(spark, "a b", ("2", "it's 50%"), ("3", "y")), partition_by="b"
    )
    assert_rows_equal(spark.table("shelves.t"), ("2", "it's 50%"), ("3", "y"))


def test_compaction_preserves_rows_partitions_and_batch_id(spark, namespace):
    for batch_id in range(3):
        draft = namespace.draft(
            "t", texts(spark, "part a", ("007", str(batch_id))), partition_by="part"
        )
        namespace.publish(replace(namespace.appended(draft), batch_id=batch_id))
    namespace.compact("t")
    version = namespace.versions()["t"]
    assert (len(version.folders), version.batch_id) == (1, 2)
    assert_rows_equal(namespace.read("t"), ("007", "0"), ("007", "1"), ("007", "2"))


def test_upsert_rewrites_only_affected_buckets(spark, namespace, monkeypatch):
    def upsert(ids: list[int], version_no: int, table_bytes: int) -> set[str]:
        monkeypatch.setattr(buckets, "estimated_bytes", lambda df: table_bytes)
        updates_df = (
            spark.range(200)
            .where(F.col("id").isin(ids))
            .withColumn("version_no", F.lit(version_no))
        )
        affected = AffectedBuckets(namespace, "t", updates_df, ["id"])
        namespace.publish(
            affected.draft(
                latest_rows(affected.rows.union(updates_df), ["id"], ["version_no"])
            )
        )
        return set(namespace.versions()["t"].folders)

    assert len(upsert(list(range(100)), 1, table_bytes=0)) == 1
    rebucketed_folders = upsert([1], 2, table_bytes=7 * buckets.BUCKET_BYTES)
    updated_folders = upsert([2], 3, table_bytes=7 * buckets.BUCKET_BYTES)
    assert (
        len(rebucketed_folders),
        len(updated_folders),
        len(rebucketed_folders & updated_folders),
    ) == (8, 8, 7)
    assert upsert([], 4, table_bytes=7 * buckets.BUCKET_BYTES) == updated_folders
    assert upsert([], 4, table_bytes=buckets.BUCKET_BYTES) == updated_folders
    assert len(upsert([100], 5, table_bytes=8 * buckets.BUCKET_BYTES)) == 16
    assert_rows_equal(
        namespace.read("t"),
        *(dict.fromkeys(range(100), 1) | {1: 2, 2: 3, 100: 5}).items(),
    )


def test_rejects_folders_with_incompatible_schema_or_partitioning(spark, namespace):
    df = texts(spark, "a b", ("1", "x"))
    unpartitioned = namespace.draft("t", df)
    partitioned = namespace.draft("t", df, partition_by="b")
    retyped = namespace.draft("t", df.withColumn("a", F.lit(1)))
    for draft in (partitioned, retyped):
        with pytest.raises(LayoutError):
            draft.added_to(unpartitioned)
    for version in (unpartitioned, partitioned):
        with pytest.raises(LayoutError):
            namespace.publish(
                replace(version, folders=unpartitioned.folders + partitioned.folders)
            )
    assert namespace.versions() == {}


def test_change_log_merges_on_read_and_compacts_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_FOLDERS", 3)
    namespace = Namespace(spark, str(tmp_path), "logs")
    query = change_log.latest_per_key(["id", "no"], ["id"], ["no"])

    def append(n_rows: int, version_no: int) -> tuple[str, ...]:
        changes_df = spark.range(n_rows, numPartitions=1).withColumn(
            "no", F.lit(version_no)
        )
        namespace.publish(change_log.draft_changes(namespace, "t", changes_df, query))
        return namespace.versions()["t"].folders

    [base_folder] = append(20_000, 0)
    assert all(
        base_folder in (folders := append(10 - i, i)) and len(folders) <= 3
        for i in range(1, 6)
    )
    assert_rows_equal(
        spark.table("logs.t").groupBy("no").count(),
        (0, 19_991),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 5),
    )
    append(20_000, 6)
    assert base_folder not in append(20_000, 7)
    assert_rows_equal(namespace.read("t").groupBy("no").count(), (7, 20_000))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [path, *_] = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_release_deletes_only_scratch_tables(spark, namespace):
    materialized_df = materialize(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    assert folder.exists()
    release(materialized_df)
    assert not folder.exists()
    with pytest.raises(KeyError):
        release(namespace.replace("t", spark.range(3)))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
