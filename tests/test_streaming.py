"""Tests that streams converge to the batch result regardless of arrival order or restarts."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from forumlake.operators.score_store import ScoreStore
from forumlake.plans import (
    archive,
    layouts,
    layouts_sql,
    plan_logs_sql,
    scoring,
    scoring_sql,
    streams,
)
from forumlake.plans import streams_sql as sql
from forumlake.plans.defaults import SCORING_MIDDLE
from forumlake.sources import tables as table_sources
from forumlake.sources.forum import ACTIVITY_TABLES, TABLE_SPECS
from forumlake.sources.store import Merge, Store
from forumlake.sources.tables import stream_table
from forumlake.streaming import job
from forumlake.streaming.rollups import Rollup
from forumlake.streaming.scores import RecomputingScoreStream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    day,
    append_table_file,
    stop_before_publishing,
    write_forum,
)

REACTION_TABLES = ["postcomments", "votes"]
STREAM_CASES = {
    streams.stream_daily_activity: (REACTION_TABLES, sql.DAILY_ACTIVITY),
    streams.stream_answer_engagement: (REACTION_TABLES, sql.ANSWER_ENGAGEMENT),
    streams.stream_archive_children: (REACTION_TABLES, sql.CHILD_STATUSES),
    streams.stream_latest_versions: (["post_feed"], sql.CURRENT_VERSIONS),
    streams.stream_reopened_families: (["posthistory"], sql.REOPENED_FAMILIES),
    streams.stream_history_layout: (["posthistory"], layouts_sql.PARTITIONED_HISTORY),
    streams.stream_spill_monitor: (["exec_plans"], plan_logs_sql.DAILY_SPILL_COUNTS),
}


@pytest.fixture(autouse=True)
def fold_often(monkeypatch):
    """Compact every second micro-batch so that short tests also exercise compaction."""
    monkeypatch.setattr(job, "FOLD_FAN_IN", 2)


def copy_in_batches(source_dir, target_dir, streamed_tables, num_batches):
    """Copy a dataset, writing the streamed tables in batches and yielding after each one.

    Rows are batched by event time, except that about a third go to a random batch.
    """
    rng = Random(11)
    tables = {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")) for name in TABLE_SPECS
    }
    batch_assignments = {}
    for name, table in tables.items():
        if name in streamed_tables:
            tables[name] = table.sort_by("creationdate")
            ordered_batches = (
                row_index * num_batches // len(table) for row_index in range(len(table))
            )
            batch_assignments[name] = [
                rng.choice([batch, batch, rng.randrange(num_batches)])
                for batch in ordered_batches
            ]
        else:
            append_table_file(target_dir, name, table)
    for batch_index in range(num_batches):
        for name in streamed_tables:
            append_table_file(
                target_dir,
                name,
                tables[name].filter(
                    [batch == batch_index for batch in batch_assignments[name]]
                ),
            )
        yield batch_index


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
def test_stream_matches_sql_after_each_batch_and_restart(
    spark, awkward_dir, tmp_path, stream
):
    streamed_tables, expected_sql = STREAM_CASES[stream]
    data_dir = f"{tmp_path}/in"
    out_dir = f"{tmp_path}/out"
    for batch_index in copy_in_batches(awkward_dir, Path(data_dir), streamed_tables, 3):
        if batch_index == 1:
            with stop_before_publishing():
                stream(spark, data_dir, out_dir)
        assert_matches_sql(stream(spark, data_dir, out_dir), expected_sql, data_dir)


def test_late_events_and_accepted_answers_revise_scores(spark, awkward_dir, tmp_path):
    data_dir = f"{tmp_path}/in"
    out_dir = f"{tmp_path}/out"
    for batch_index in copy_in_batches(awkward_dir, Path(data_dir), ACTIVITY_TABLES, 3):
        if batch_index == 1:
            with stop_before_publishing():
                streams.stream_scores(spark, data_dir, out_dir)
        scores_df = streams.stream_scores(spark, data_dir, out_dir)
        assert_matches_sql(scores_df, scoring_sql.YEAR_SCORE_ROWS, data_dir)

    latest_scores_sql = f"""SELECT user_id, tot, tot_idle_score, rwn FROM ({scoring_sql.YEAR_SCORE_ROWS})
        QUALIFY rwn = max(rwn) OVER (PARTITION BY user_id)"""
    assert_matches_sql(
        RecomputingScoreStream(Store(spark, out_dir)).standings(),
        latest_scores_sql,
        data_dir,
    )


def make_comment(comment_id, user_id, day_offset):
    return {
        "id": comment_id,
        "postid": 1,
        "userid": user_id,
        "creationdate": day(day_offset),
    }


def test_inactive_users_accrue_idle_days_and_accepted_answer_points(spark, tmp_path):
    answer = {
        "id": 2,
        "posttypeid": 2,
        "parentid": 1,
        "owneruserid": 1,
        "creationdate": day(0),
    }
    question = {
        "id": 1,
        "posttypeid": 1,
        "acceptedanswerid": 2,
        "creationdate": day(300),
    }
    data_dir = write_forum(tmp_path / "in", posts=[answer])

    def run_and_get_latest_score():
        scores_df = streams.stream_scores(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(scores_df, scoring_sql.YEAR_SCORE_ROWS, data_dir)
        return max(collect_multiset(scores_df.where("user_id = 1"), "rwn", "tot"))

    assert run_and_get_latest_score() == (1, 5)
    append_table_file(
        Path(data_dir),
        "postcomments",
        make_arrow_table("postcomments", [make_comment(1, 2, 35)]),
    )
    assert run_and_get_latest_score() == (36, 0)
    append_table_file(Path(data_dir), "posts", make_arrow_table("posts", [question]))
    assert run_and_get_latest_score() == (36, 5)


def test_events_for_finalized_days_are_marked_late_and_not_scored(spark, tmp_path):
    data_dir = write_forum(tmp_path / "in")
    out_dir = f"{tmp_path}/out"

    def append_and_run(*comments):
        append_table_file(
            Path(data_dir), "postcomments", make_arrow_table("postcomments", comments)
        )
        scores_df = streams.stream_scores_late_cutoff(
            spark, data_dir, out_dir, lateness_hours=24
        )
        return sorted(
            (
                row.status,
                row.user_id,
                (row.creationdate - day(0)) / timedelta(1),
                row.tot,
            )
            for row in scores_df.collect()
        )

    assert append_and_run(make_comment(1, 1, 0.5), make_comment(2, 2, 2.5)) == [
        ("pending", 2, 2.5, None),
        ("scored", 1, 0.5, 2),
    ]
    assert append_and_run(make_comment(3, 1, 0.75), make_comment(4, 1, 1)) == [
        ("late", 1, 0.75, None),
        ("pending", 1, 1, None),
        ("pending", 2, 2.5, None),
        ("scored", 1, 0.5, 2),
    ]
    with stop_before_publishing():
        append_and_run(make_comment(5, 3, 5))
    assert append_and_run() == [
        ("late", 1, 0.75, None),
        ("pending", 3, 5, None),
        ("scored", 1, 0.5, 2),
        ("scored", 1, 1, 4),
        ("scored", 1, 2, 4),
        ("scored", 1, 3, 4),
        ("scored", 2, 2.5, 2),
        ("scored", 2, 3, 2),
    ]


def test_events_after_window_end_finalize_it_with_batch_scores(spark, awkward_dir):
    scores_df = streams.stream_scores_late_cutoff(
        spark, awkward_dir, end=SCORING_MIDDLE
    )
    expected_sql = f"""SELECT *, 'scored' AS status FROM ({scoring_sql.WHOLE_YEAR_SCORE_ROWS})
        WHERE creationdate < '{SCORING_MIDDLE}'"""
    assert_matches_sql(scores_df, expected_sql, awkward_dir)


def test_backlog_and_clock_skew_do_not_finalize_days_early(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sources, "MAX_BYTES_PER_BATCH", 1)
    data_dir = write_forum(
        tmp_path, votes=[make_comment(1, 2, 9), make_comment(2, 2, 1_200)]
    )
    for n in range(3):
        append_table_file(
            tmp_path,
            "postcomments",
            make_arrow_table("postcomments", [make_comment(n, 1, n)]),
        )
    scores_df = streams.stream_scores_late_cutoff(spark, data_dir)
    assert collect_multiset(scores_df, "status", "user_id") == {
        ("scored", 1): 7,
        ("pending", 2): 1,
    }


@pytest.mark.parametrize(
    "stream", [streams.stream_scores, streams.stream_scores_late_cutoff]
)
def test_batch_and_streaming_windows_share_one_store(spark, tmp_path, stream):
    user_days = [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 5),
        (3, 12),
        (2, 20),
        (3, 49),
        (4, 55),
        (2, 70),
    ]
    comments = [
        make_comment(comment_id, *event) for comment_id, event in enumerate(user_days)
    ]
    data_dir = write_forum(tmp_path / "in", postcomments=comments)
    out_dir = f"{tmp_path}/out"

    def run_batch_window(store_dir, start, end):
        bounds = {"start": day(start), "end": day(end)}
        return scoring.score_window(
            spark, data_dir, store_dir, **bounds, calendar="window"
        )

    run_batch_window(out_dir, 0, 10)
    with pytest.raises(ValueError, match="aren't scored yet"):
        stream(spark, data_dir, out_dir, start=day(9), end=day(50))
    stream(spark, data_dir, out_dir, start=day(10), end=day(50))
    run_batch_window(out_dir, 50, 80)
    stored_df = ScoreStore(Store(spark, out_dir)).rows()
    assert collect_multiset(stored_df.drop("rwn")) == collect_multiset(
        run_batch_window(None, 0, 80).drop("rwn")
    )


def test_read_joins_revisions_only_for_revised_months(spark, tmp_path):
    data_dir = write_forum(
        tmp_path / "in", postcomments=[make_comment(1, 1, 0), make_comment(2, 2, 40)]
    )
    streams.stream_scores(spark, data_dir, f"{tmp_path}/out")
    append_table_file(
        Path(data_dir),
        "postcomments",
        make_arrow_table("postcomments", [make_comment(3, 1, 35)]),
    )
    streams.stream_scores(spark, data_dir, f"{tmp_path}/out")

    score_store = ScoreStore(Store(spark, f"{tmp_path}/out"))
    assert not any(
        "revisions" in path for path in score_store.rows(day(0), day(30)).inputFiles()
    )
    latest_scores = collect_multiset(
        score_store.tail(day(41)), "user_id", "tot", "tot_idle_score"
    )
    assert set(latest_scores) == {(1, 2, -5), (2, 2, 0)}


def test_streaming_scores_resume_from_batch_scores(spark, tmp_path):
    comments = [
        *(make_comment(n, 1, 0) for n in range(4)),
        make_comment(4, 2, 9),
        make_comment(5, 2, 31),
    ]
    data_dir = write_forum(tmp_path / "in", postcomments=comments)
    scoring.score_window(spark, data_dir, f"{tmp_path}/batch", end=day(10))
    scores_df = streams.stream_scores_late_cutoff(
        spark,
        data_dir,
        start=day(10),
        lateness_hours=0,
        resume_from=f"{tmp_path}/batch",
    )
    assert set(
        collect_multiset(
            scores_df.where("rwn = 21"),
            "user_id",
            "creationdate",
            "tot",
            "tot_idle_score",
        )
    ) == {
        (1, day(30), 3, 0),
        (2, day(30), 2, -21),
    }


def test_replayed_batches_are_skipped_and_writes_are_compacted(spark, store):
    merge_spec = Merge([], {"id": "sum(id)"})
    for batch_id in [0, 0, *range(1, 7), 6]:
        rollup = Rollup(Store(spark, store.files.root), "total", merge_spec)
        rollup.publish_batch(spark.range(1, 2), batch_id)
        assert Store(spark, store.files.root).read("total").collect() == [
            (batch_id + 1,)
        ]
    assert len(rollup.store.tables["total"].writes) == 3


def test_running_query_ingests_new_files_and_purges_compacted_writes(
    spark, store, tmp_path
):
    data_dir = write_forum(tmp_path / "in")
    rollup = Rollup(store, "highest", Merge(["userid"], {"id": "max(id)"}))
    query = rollup.start(
        stream_table(spark, data_dir, "postcomments"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for comment_id in (1, 2):
            comments = make_arrow_table(
                "postcomments", [make_comment(comment_id, 1, 0)]
            )
            append_table_file(Path(data_dir), "postcomments", comments)
            # The first call may return based on a file listing taken just before the append.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.read("highest").collect() == [(1, comment_id)]
    finally:
        query.stop()
    assert store.unused_folders() == []


def test_streamed_layout_is_compatible_with_batch_reader(spark, awkward_dir, tmp_path):
    streams.stream_history_layout(spark, awkward_dir, str(tmp_path))
    history_df = layouts.history_layout_read(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(history_df, layouts_sql.HISTORY_OF_ONE_TYPE, awkward_dir)


def test_streamed_child_rows_are_merged_into_existing_archive(spark, tmp_path):
    posts = [
        {"id": 1, "posttypeid": 1, "creationdate": day(0), "lastactivitydate": day(0)}
    ]
    tables = {"posts": posts, "users": [{"id": 1}]}
    comments = [
        make_comment(1, 1, 0),
        {"id": 3, "postid": 404},
        make_comment(2, 1, 0),
        make_comment(2, 1, 0),
    ]
    batch_dir = write_forum(tmp_path / "built", postcomments=comments[:2], **tables)
    stream_dir = write_forum(tmp_path / "arriving", postcomments=comments, **tables)

    archive.archive_build(spark, batch_dir, f"{tmp_path}/out")
    result_df = streams.stream_archive_children(spark, stream_dir, f"{tmp_path}/out")
    statuses = sorted(collect_multiset(result_df, "id", "status").elements())
    assert statuses == [(1, "archived"), (2, "archived"), (3, "no_post")]
    store = Store(spark, f"{tmp_path}/out")
    assert ("postcomments", "2020to2025", 2, 2, day(0)) in collect_multiset(
        store.read("summary")
    )
    stored_df = store.read("postcomments")
    assert collect_multiset(stored_df, "id", "era") == {
        (1, "2020to2025"): 1,
        (2, "2020to2025"): 1,
    }
