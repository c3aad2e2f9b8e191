"""Tests for versioned tables and scratch storage in the cluster's shared checkpoint directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from bankmart import workspace
from bankmart.session import run_in_parallel, session_settings
from bankmart.sources.versioned import VersionedTables
from tests.comparison import assert_rows, get_input_files, get_plan


def ids(df):
    return sorted(row.id for row in df.collect())


def with_day_column(df):
    return df.withColumn("day", expr("date_add(DATE '2024-01-01', int(id div 10))"))


def test_interrupted_change_leaves_all_tables_unchanged(spark, store):
    with store.change("first") as change:
        change.replace("a", spark.range(2))
        change.replace("b", spark.range(2))

    with pytest.raises(InterruptedError), store.change("second") as change:
        change.replace("a", spark.range(5))
        change.append("b", spark.range(5))
        raise InterruptedError

    for reader in (store, VersionedTables(spark, store.folder)):
        assert ids(reader.read("a")) == ids(reader.read("b")) == [0, 1]
        assert (reader.progress("first"), reader.progress("second")) == (1, 0)


def test_existing_read_keeps_its_version_and_new_read_sees_latest(spark, store):
    other_reader = VersionedTables(spark, store.folder)
    with store.change("work") as change:
        change.replace("a", spark.range(2))
    before_df = store.read("a")
    with store.change("work", step=2) as change:
        change.replace("a", before_df.withColumn("id", col("id") + 10))
    assert (ids(before_df), ids(other_reader.read("a"))) == ([0, 1], [10, 11])


def test_snapshot_is_consistent_across_tables(spark, store):
    def write_both(size):
        with store.change("work") as change:
            change.replace("a", spark.range(size))
            change.replace("b", spark.range(size))

    write_both(1)
    snapshot = store.snapshot()
    first_df = snapshot.read("a")
    write_both(2)
    assert ids(first_df) == ids(snapshot.read("b")) == [0]


def test_new_reader_finds_latest_commit(spark, store):
    for step in range(1, 20):
        with store.change("work", step):
            assert VersionedTables(spark, store.folder).progress("work") == step - 1


def test_compaction_merges_appended_files_and_preserves_partitions(spark, store):
    with store.change("work") as change:
        for start in range(3):
            change.append("appended", spark.range(start, start + 2))
        change.replace("partitioned", with_day_column(spark.range(30)), "day")
        change.append("partitioned", with_day_column(spark.range(30)))
    store.compact("appended")
    assert ids(store.read("appended")) == [0, 1, 1, 2, 2, 3]
    assert len(store.read("appended").inputFiles()) == 1
    store.compact("partitioned")
    assert ids(store.read("partitioned")) == sorted([*range(30)] * 2)
    assert len(store.read("partitioned").inputFiles()) == 3


def test_small_appends_are_compacted_without_rewriting_large_files(spark, store):
    store.open_table("a", spark.range(-200_000, 0))
    initial_files = get_input_files(store.read("a"))
    for i in range(40):
        with store.change("work") as change:
            change.append("a", spark.range(i, i + 1, 1, 1))
        assert store.snapshot().pieces("a") <= 9
    assert ids(store.read("a").filter("id >= -1")) == list(range(-1, 40))
    assert initial_files < get_input_files(store.read("a"))
    assert (
        max(file.stat().st_size for file in Path(store.folder).glob("commits/*.json"))
        < 2000
    )


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change("slow") as slow_change:
        slow_change.replace("a", spark.range(1))
        with VersionedTables(spark, store.folder).change("quick") as quick_change:
            quick_change.replace("a", spark.range(2))
    assert ids(store.read("a")) == [0, 1]


def test_replace_days_preserves_files_in_other_partitions(spark, store):
    store.open_table("a", with_day_column(spark.range(0, 30, 5)), "day")
    unaffected_files = get_input_files(store.read("a").filter("id < 10"))
    with store.change("work") as change:
        days = {date(2024, 1, 2), date(2024, 1, 3)}
        change.replace_days("a", with_day_column(spark.range(11, 12)), days)
    assert ids(store.read("a")) == [0, 5, 11]
    assert unaffected_files < get_input_files(store.read("a"))


def test_partitioned_table_has_one_file_per_day_and_supports_pruning(spark, store):
    store.open_table("a", with_day_column(spark.range(30)).repartition(16), "day")
    assert len(store.read("a").inputFiles()) == 3
    filtered_df = store.read("a").filter("day = DATE '2024-01-02'")
    assert re.search(
        "PartitionFilters: .*2024-01-02", get_plan(filtered_df, "formatted")
    )


def test_empty_table_preserves_schema(spark, store):
    with store.change("work") as change:
        change.replace("a", with_day_column(spark.range(0)), "day")
    assert store.read("a").dtypes == [("id", "bigint"), ("day", "date")]
    assert_rows(store.read("a"), [])


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="columns"), store.change("work") as change:
        change.append("a", spark.range(1))
        change.append("a", spark.range(1).toDF("other"))


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (workspace.new_scratch_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job_") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session(master, {}))


def test_settings_are_restored_after_a_failure(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile")
    before = [spark.conf.get(key, None) for key in keys]
    with pytest.raises(InterruptedError), session_settings(
        spark, dict.fromkeys(keys, "3")
    ):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in keys] == before


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(1).count, lambda: 1 / 0])
