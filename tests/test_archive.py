"""Archive operations rewrite only the affected era partitions and are safe to interrupt and rerun."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from forumlake import cli
from forumlake.functions.eras import Eras
from forumlake.operators.archive import Archive, require_children_colocated
from forumlake.operators.archive_updates import append_unique, erase_from_archive
from forumlake.operators.frames import union_with_label
from forumlake.operators.integrity import IntegrityError
from forumlake.operators.retention import drop_era
from forumlake.plans import archive as jobs
from forumlake.sources.forum import CORE_TABLES, FOREIGN_KEYS, VOTES
from forumlake.sources.store import DeletionPending, Store
from forumlake.sources.tables import read_table, read_tables
from tests.support import (
    simulate_new_run,
    collect_multiset,
    day,
    make_df,
    collect_sorted_ids,
    read_ids_on_disk,
    stop_before_publishing,
    write_forum,
)


def post(post_id, year, **columns):
    last_activity = year and day(0, year)
    timestamps = {"creationdate": day(0), "lastactivitydate": last_activity}
    return {"id": post_id, "posttypeid": 1, **timestamps, **columns}


def make_feed_record(feed_id, load_day, post_id, year):
    load_date = date(2022, 6, load_day)
    return {
        "feedid": feed_id,
        "loaddate": load_date,
        "id": post_id,
        "lastactivitydate": day(0, year),
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_forum(
        tmp_path_factory.mktemp("eras"),
        users=[{"id": 1}, {"id": 2}],
        posts=[
            post(1, 2008, owneruserid=1),
            post(2, 2012, owneruserid=2),
            post(3, 2020, owneruserid=404),
            post(4, 2025, owneruserid=1),
            post(5, None),
        ],
        votes=[{"id": n, "postid": n, "creationdate": day(0)} for n in range(1, 7)],
        postlinks=[{"id": 1, "postid": 2, "relatedpostid": 1}],
        post_feed=[
            make_feed_record(1, 1, 10, 2021),
            make_feed_record(2, 1, 11, 2009),
            make_feed_record(3, 2, 1, 2016),
            make_feed_record(4, 2, 12, 2021),
            make_feed_record(5, 3, 12, 2021),
        ],
    )


@pytest.fixture
def archive(spark, store, data_dir):
    archive = Archive(store)
    archive.load(read_tables(spark, data_dir, CORE_TABLES))
    return archive


def get_data_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.files.root).rglob("*.parquet")
    }


def assert_counts_match_stored_rows(spark, root):
    store = Store(spark, root)
    stored_ids = defaultdict(list)
    table_names = (
        table
        for table in store.tables
        if table.removesuffix("_set_aside") in CORE_TABLES
    )
    df = union_with_label({table: store.read(table) for table in table_names})
    for row in df.select("table_name", "era", "id").collect():
        stored_ids[row.table_name.removesuffix("_set_aside"), row.era or "all"].append(
            row.id
        )
    summary = {
        row[:2]: row[2:4] for row in store.read("summary").collect() if row.row_count
    }
    assert summary == {
        partition: (len(ids), max(ids)) for partition, ids in stored_ids.items()
    }
    for name, next_id in store.read("next_ids").collect():
        assert next_id == 1 + max(
            (max(v) for k, v in stored_ids.items() if k[0] == name), default=0
        )


def test_rebuild_replaces_archive_and_writes_reports(spark, archive, data_dir):
    jobs.archive_build(spark, data_dir, archive.store.files.root)
    store = Store(spark, archive.store.files.root)

    assert store.read("votes").columns == [
        *VOTES.names,
        "posts_lastactivitydate",
        "era",
    ]
    assert sorted(collect_multiset(store.read("votes"), "id", "era").elements()) == [
        (1, "2005to2010"),
        (2, "2010to2015"),
        (3, "2020to2025"),
    ]
    assert collect_sorted_ids(store.read("votes_set_aside")) == [4, 5, 6]
    assert list(collect_multiset(store.read("missing_users"))) == [
        ("posts", 3, "owneruserid", "users", 404)
    ]
    next_ids = dict(store.read("next_ids").collect())
    assert (next_ids["posts"], next_ids["votes"], next_ids["tags"]) == (6, 7, 1)


def test_rebuild_rejects_duplicate_id_across_eras(spark, archive, data_dir, tmp_path):
    duplicates_dir = write_forum(
        tmp_path / "twice", posts=[post(1, 2008), post(1, 2020)]
    )
    with pytest.raises(IntegrityError, match="repeated keys"):
        archive.rebuild(read_tables(spark, duplicates_dir, CORE_TABLES))
    assert collect_sorted_ids(archive.store.read("posts")) == [1, 2, 3]


def test_colocation_check_rejects_child_outside_parent_era(spark):
    tables = {
        "posts": make_df(spark, "id int, era string", [(1, "2005to2010")]),
        "votes": make_df(
            spark, "id int, postid int, era string", [(7, 1, "2010to2015")]
        ),
    }
    with pytest.raises(IntegrityError, match="outside their post's era"):
        require_children_colocated(tables)


def test_drop_era_runs_no_spark_job_and_leaves_other_files_unchanged(spark, archive):
    mtimes_before = get_data_file_mtimes(archive.store)
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())

    for _ in range(2):
        drop_era(archive, "2005to2010")

    assert max(tracker.getJobIdsForGroup()) == last_job_id
    expected_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if "2005to2010" not in str(path)
    }
    assert get_data_file_mtimes(archive.store) == expected_mtimes
    assert collect_sorted_ids(archive.store.read("posts")) == [2, 3]
    assert collect_sorted_ids(archive.store.read("postlinks")) == [1]


def test_drop_era_from_earlier_run_reports_pending_deletion(spark, archive):
    reopened = Archive(Store(spark, archive.store.files.root))
    with simulate_new_run(), pytest.warns(DeletionPending):
        drop_era(reopened, "2005to2010")

    assert collect_sorted_ids(reopened.store.read("votes")) == [2, 3]
    unused = [Path(folder) for folder in reopened.store.unused_folders()]
    assert sum(folder.name == "era=2005to2010" for folder in unused) == 2
    assert all(folder.exists() for folder in unused)
    assert collect_sorted_ids(
        reopened.store.read("pending_deletion"), "folder"
    ) == list(map(str, unused))


def test_cli_reports_incomplete_drop(spark, archive):
    argv = ["retention_drop_era", "unused", "--out-dir", archive.store.files.root]
    with simulate_new_run():
        assert (
            cli.run(spark, cli.build_parser().parse_args(argv)) == cli.EXIT_INCOMPLETE
        )
    assert cli.run(spark, cli.build_parser().parse_args(argv)) == 0
    assert Store(spark, archive.store.files.root).read("pending_deletion").isEmpty()


def test_separate_calls_in_one_run_purge_deleted_rows_from_disk(
    spark, archive, data_dir
):
    root = archive.store.files.root
    user_ids = make_df(spark, "id bigint", [(1,)])
    jobs.retention_drop_era(spark, data_dir, root, era="2010to2015")
    assert read_ids_on_disk(root, "posts") == [1, 3, 4, 5]
    assert_counts_match_stored_rows(spark, root)

    with stop_before_publishing():
        jobs.archive_build(spark, data_dir, root)
    jobs.archive_erase_users(spark, data_dir, root, user_ids=user_ids)
    ids_on_disk = [
        read_ids_on_disk(root, table) for table in ("users", "posts", "votes")
    ]
    assert ids_on_disk == [[2], [3, 5], [3, 5, 6]]
    assert_counts_match_stored_rows(spark, root)


def test_drop_era_completes_partial_drop(archive):
    archive.publish(
        {"votes": archive.store.tables["votes"].without("era", "2005to2010")}
    )
    drop_era(archive, "2005to2010")
    assert set(collect_sorted_ids(archive.contents(), "era")) == {
        "2010to2015",
        "2020to2025",
    }


def test_drop_era_rejects_unknown_era(store):
    with pytest.raises(ValueError, match="unknown era"):
        drop_era(Archive(store), "../users")


def test_archive_persists_era_boundaries(spark, store, data_dir):
    Archive(store, Eras((2000, 2020, 2040))).load(
        read_tables(spark, data_dir, ["posts"])
    )
    reopened = Archive(Store(spark, store.files.root))
    assert reopened.eras.names == reopened.store.tables["posts"].values("era")


def test_erasure_does_not_rewrite_unaffected_eras(spark, archive):
    mtimes_before = get_data_file_mtimes(archive.store)
    user_ids = make_df(spark, "id bigint", [(1,)])
    erase_from_archive(archive, FOREIGN_KEYS, "users", user_ids)

    mtimes_after = get_data_file_mtimes(archive.store)
    assert all(
        mtimes_after.get(p) == t
        for p, t in mtimes_before.items()
        if "2020to2025" in str(p)
    )
    assert not any("2005to2010" in str(path) for path in mtimes_after)
    assert collect_sorted_ids(archive.store.read("postlinks")) == []
    assert collect_sorted_ids(archive.store.read("posts_set_aside")) == [5]

    rerun_report = erase_from_archive(archive, FOREIGN_KEYS, "users", user_ids)
    assert set(collect_sorted_ids(rerun_report, "removed")) == {0}
    assert get_data_file_mtimes(archive.store) == mtimes_after


def test_merge_moves_reactivated_post_and_children_exactly_once(
    spark, archive, data_dir
):
    root = archive.store.files.root
    ids_before = collect_multiset(archive.contents(), "table_name", "id")
    with stop_before_publishing():
        jobs.archive_merge_feed(spark, data_dir, root)
    assert jobs.archive_merge_feed(spark, data_dir, root).count() == 2
    assert jobs.archive_merge_feed(spark, data_dir, root).count() == 0

    merged_df = Archive(Store(spark, root)).contents()
    assert collect_multiset(merged_df, "table_name", "id") == ids_before
    assert_counts_match_stored_rows(spark, root)
    assert set(
        collect_multiset(
            merged_df.where("era = '2015to2020'"), "table_name", "id", "activity_time"
        )
    ) == {
        ("posts", 1, day(0, 2016)),
        ("votes", 1, day(0, 2016)),
    }


def test_rejected_load_appends_nothing_and_reports_conflicting_ids(
    spark, data_dir, tmp_path
):
    report = jobs.archive_append_unique(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))

    assert [row.accepted for row in report.orderBy("loaddate").collect()] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_ids(store.read("posts")) == [1, 2, 3, 10, 11, 12]
    assert collect_sorted_ids(store.read("posts").where("era = '2005to2010'")) == [
        1,
        11,
    ]
    assert collect_sorted_ids(store.read("refused_ids")) == [1]
    assert_counts_match_stored_rows(spark, str(tmp_path))


def test_interrupted_append_is_atomic_per_load(spark, archive, data_dir):
    root = archive.store.files.root
    with stop_before_publishing(after=1):
        jobs.archive_append_unique(spark, data_dir, root)
    assert collect_sorted_ids(Store(spark, root).read("posts")) == [1, 2, 3, 10, 11]

    jobs.archive_append_unique(spark, data_dir, root)
    assert collect_sorted_ids(Store(spark, root).read("posts")) == [1, 2, 3, 10, 11, 12]


def test_append_unique_raises_on_existing_id(spark, archive, tmp_path):
    load_dir = write_forum(tmp_path / "load", posts=[post(20, 2021), post(1, 2021)])
    with pytest.raises(IntegrityError, match="stored twice"):
        append_unique(archive, "posts", read_table(spark, load_dir, "posts"))
    assert collect_sorted_ids(archive.store.read("posts")) == [1, 2, 3]


def test_offload_writes_archive_first_and_can_be_retried(spark, data_dir, tmp_path):
    root = f"{tmp_path}/archive"
    live_dir = f"{tmp_path}/live"
    with stop_before_publishing(after=1):
        jobs.archive_offload_era(spark, data_dir, root, live_dir=live_dir)
    assert collect_sorted_ids(Store(spark, root).read("posts")) == [1]
    assert not Store(spark, live_dir).tables

    report = jobs.archive_offload_era(spark, data_dir, root, live_dir=live_dir)
    assert collect_sorted_ids(Store(spark, root).read("votes")) == [1]
    assert collect_sorted_ids(Store(spark, live_dir).read("posts")) == [2, 3, 4, 5]
    assert {("posts", 5, 1, 1, 0, 4), ("postlinks", 1, 0, 1, 1, 0)} < set(
        collect_multiset(report)
    )

    jobs.retention_delete_era(
        spark, data_dir, live_dir, start=day(0, 2010), end=day(0, 2015)
    )
    assert read_ids_on_disk(live_dir, "posts") == [3, 4, 5]


def test_offload_stores_report_as_parquet(spark, data_dir, tmp_path):
    report = jobs.archive_offload_era(spark, data_dir, str(tmp_path))
    live_store = Store(spark, f"{tmp_path}/live")
    (folder,) = live_store.tables["offload_report"].folders
    assert collect_multiset(
        spark.read.parquet(live_store.files.url(folder))
    ) == collect_multiset(report)


def test_retention_dry_run_writes_nothing(spark, data_dir, tmp_path):
    report = jobs.retention_delete_era(spark, data_dir, str(tmp_path), dry_run=True)
    assert sum(collect_sorted_ids(report, "removed")) == 3
    assert not list(tmp_path.iterdir())


def test_append_load_checks_uniqueness_per_table_across_all_eras(
    spark, archive, tmp_path
):
    root = archive.store.files.root
    load_dir = write_forum(
        tmp_path / "load",
        posts=[post(6, 2021), post(4, 2026)],
        votes=[{"id": 6, "postid": 6}, {"id": 7, "postid": 1}],
        postlinks=[{"id": 1, "postid": 3}, {"id": 2, "postid": 3}],
        postcomments=[{"id": 1, "postid": 1}, {"id": 1, "postid": 2}],
    )
    report = {
        row[0]: row[1:]
        for row in jobs.archive_append_load(spark, load_dir, root).collect()
    }
    assert report == {
        "posts": (2, 1, 0, True, 4, 7),
        "votes": (2, 0, 0, True, 5, 8),
        "postlinks": (2, 0, 1, False, 1, 2),
        "postcomments": (2, 0, 0, False, 0, 1),
        "tags": (0, 0, 0, True, 0, 1),
    }
    store = Store(spark, root)
    assert [
        collect_sorted_ids(store.read(f"{name}_set_aside"))
        for name in ("posts", "votes")
    ] == [[4, 5]] * 2
    assert store.read("postlinks_refused_ids").collect() == [(1, False, True)]
    assert store.read("postcomments_refused_ids").collect() == [(1, True, False)]
    assert store.unused_folders() == []
    assert_counts_match_stored_rows(spark, root)


def test_roll_forward_needs_no_source_data_and_is_idempotent(spark, archive):
    root = archive.store.files.root
    mtimes_before = get_data_file_mtimes(archive.store)
    with stop_before_publishing():
        jobs.archive_roll_forward(spark, "unused", root)
    jobs.archive_roll_forward(spark, "unused", root)

    reopened = Archive(Store(spark, root))
    mtimes_after = get_data_file_mtimes(archive.store)
    assert reopened.eras.years == (2010, 2015, 2020, 2025, 2030)
    assert all(
        mtimes_after.get(path) == mtime
        for path, mtime in mtimes_before.items()
        if "2010to" in str(path)
    )
    assert read_ids_on_disk(root, "votes") == [2, 3, 4, 5, 6]
    new_era_rows = collect_multiset(
        reopened.contents().where("era = '2025to2030'").drop("era")
    )
    assert set(new_era_rows) == {("posts", 4, day(0, 2025)), ("votes", 4, day(0, 2025))}
    assert_counts_match_stored_rows(spark, root)

    rerun_report = jobs.archive_roll_forward(spark, "unused", root).collect()
    drop_era(Archive(Store(spark, root)), "2005to2010")
    assert len(rerun_report) == 30 and all(
        row.rows_before == row.rows_after for row in rerun_report
    )
    assert get_data_file_mtimes(archive.store) == mtimes_after


def test_changing_era_boundaries_requires_rebuild(spark, archive, data_dir):
    root = archive.store.files.root
    with pytest.raises(ValueError, match="rebuild"):
        jobs.archive_roll_forward(spark, data_dir, root, new_era_years=(2010, 2030))
    summary = jobs.archive_build(spark, data_dir, root, era_years=(2010, 2030))
    post_counts = collect_multiset(
        summary.where("table_name = 'posts'"), "era", "row_count"
    )
    assert set(post_counts) == {("2010to2030", 3), ("none", 2)}
