"""Tests that publishing is atomic and that cleanup deletes only files the library wrote."""

from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import functions as F

from forumlake.session import run_concurrently
from forumlake.sources.scratch import (
    get_checkpoint_dir,
    short_lived_scratch,
    stage,
    compute_and_stage,
)
from forumlake.sources.store import Store
from tests.support import simulate_new_run, collect_sorted_ids, settings


def make_range_df(spark, *range_args):
    return spark.range(*range_args).withColumn(
        "parity", (F.col("id") % 2).cast("string")
    )


def reopen_store(store):
    return Store(store.spark, store.files.root)


def test_writes_are_not_visible_until_published(spark, store):
    store.save("t", make_range_df(spark, 3))
    pending_table = store.write("t", make_range_df(spark, 5))
    assert collect_sorted_ids(reopen_store(store).read("t")) == [0, 1, 2]

    store.publish({"t": pending_table}, {"note": "second"})
    assert collect_sorted_ids(reopen_store(store).read("t")) == [0, 1, 2, 3, 4]
    assert reopen_store(store).properties == {"note": "second"}


def test_partitions_can_be_appended_and_dropped(spark, store):
    for bounds in ((0, 4), (4, 6)):
        pending_table = store.write("t", make_range_df(spark, *bounds), ["parity"])
        store.publish({"t": store.appended("t", pending_table)})
    table = reopen_store(store).tables["t"]

    assert table.values("parity") == ["0", "1"]
    assert collect_sorted_ids(store.read(table.without("parity", "0"))) == [1, 3, 5]
    assert store.read(table).dtypes == [("id", "bigint"), ("parity", "string")]


def test_empty_table_preserves_schema(spark, store):
    store.publish({"t": store.write("t", make_range_df(spark, 0), ["parity"])})
    empty_df = reopen_store(store).read("t")
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("id", "bigint"), ("parity", "string")],
    )


def test_append_rejects_schema_mismatch(spark, store):
    store.save("t", make_range_df(spark, 1))
    with pytest.raises(ValueError, match="cannot append"):
        store.appended("t", store.write("t", spark.range(1)))


def test_stale_writer_is_rejected(spark, store):
    stale_store = reopen_store(store)
    store.save("t", make_range_df(spark, 1))
    with pytest.raises(FileExistsError):
        stale_store.save("t", make_range_df(spark, 2))
    assert collect_sorted_ids(reopen_store(store).read("t")) == [0]


def test_purge_deletes_current_run_dirs_and_only_reports_others(spark, store):
    store.save("t", make_range_df(spark, 1))
    previous_run_dir = store.files.url(store.tables["t"].folders[0])

    with simulate_new_run():
        reopen_store(store).save("t", make_range_df(spark, 2))
        current_store = reopen_store(store)
        current_run_dir = current_store.files.url(current_store.tables["t"].folders[0])
        current_store.save("t", make_range_df(spark, 3))
        current_store.purge()

    assert Path(previous_run_dir).exists() and not Path(current_run_dir).exists()
    assert current_store.unused_folders() == [previous_run_dir]
    assert collect_sorted_ids(current_store.read("t")) == [0, 1, 2]


def test_purge_skips_dirs_copied_from_another_store(spark, store, tmp_path):
    store.save("t", make_range_df(spark, 1))
    copied_store = Store(spark, copytree(store.files.root, f"{tmp_path}/copy"))
    copied_store.save("t", make_range_df(spark, 2))
    copied_store.purge()
    assert len(copied_store.unused_folders()) == 1


def test_store_opens_latest_version(store):
    for version in range(1, 11):
        store.publish({}, {"version": version})
        assert (
            reopen_store(store).version
            == reopen_store(store).properties["version"]
            == version
        )


def test_purge_keeps_republished_dir(spark, store):
    original_table = store.write("t", make_range_df(spark, 2))
    store.publish({"t": original_table})
    store.save("t", make_range_df(spark, 1))
    store.publish({"t": original_table})
    store.purge()
    assert collect_sorted_ids(store.read("t")) == [0, 1]


def test_staging_uses_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert collect_sorted_ids(staged_df) == [0, 1, 2]
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in staged_df.inputFiles())


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    outer_df = stage(spark.range(3))
    with short_lived_scratch():
        scoped_df = run_concurrently(spark, lambda: stage(outer_df))[0]
        files = [Path(path.removeprefix("file://")) for path in scoped_df.inputFiles()]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert collect_sorted_ids(outer_df) == [0, 1, 2]


def test_compute_and_stage_deletes_intermediates_and_keeps_result(spark):
    intermediates = []
    result_df = compute_and_stage(
        lambda: intermediates.append(stage(spark.range(3))) or intermediates[0]
    )
    assert not any(
        Path(path.removeprefix("file://")).exists()
        for path in intermediates[0].inputFiles()
    )
    assert collect_sorted_ids(result_df) == [0, 1, 2]


def test_configured_checkpoint_dir_is_used(spark, tmp_path):
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    with settings(spark, {reject_core_confs_key: False}), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert get_checkpoint_dir(spark) == str(tmp_path)
