"""Test milestones against a reference implementation, plus closed intervals, batches and recency."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest

from forumlake.operators import batches, recency
from forumlake.operators.cycles import compute_closed_intervals
from forumlake.operators.milestones import find_milestones
from forumlake.plans import recency as recency_jobs
from forumlake.plans import timelines
from tests.support import collect_multiset, day, make_df, collect_sorted_ids

EVENT_SCHEMA = (
    "parentid int, creationdate timestamp_ntz, posthistorytypeid int, posttypeid int"
)


def collect_milestones(spark, history, ties):
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(1, day(offset), type_id, 1) for offset, type_id in history],
    )
    rows = find_milestones(events_df, ties=ties).collect()
    return sorted(
        ((row.creationdate - day(0)).days, row.posthistorytypeid) for row in rows
    )


def reference_milestones(events, ties):
    """Yield the expected milestones for one thread, processing its events in timestamp order."""
    if not any(type_id in (1, 2, 3) for _, _, type_id, _ in events):
        return
    anchor_dates = None
    sorted_events = sorted(events, key=lambda event: event[1] or datetime.max)
    for timestamp, group in groupby(sorted_events, lambda event: event[1]):
        rows = list(group)
        rounded_date = timestamp and (timestamp + timedelta(hours=12)).date()
        resets = [row for row in rows if row[3] == 1 and row[2] in (1, 2, 3, 10, 11)]
        if anchor_dates is None:
            yield from ((*row, "start") for row in resets if row[2] <= 3)
            anchor_dates = {rounded_date}
            continue
        non_resets = [row for row in rows if row not in resets]
        expired = {
            anchor
            for anchor in anchor_dates
            if rounded_date and (rounded_date - anchor).days >= 90
        }
        yield from ((*row, "reset") for row in resets)
        yield from ((*row, "gap") for row in non_resets if expired)
        retained = (
            anchor_dates - expired
            if non_resets and (ties == "fork" or not resets)
            else set()
        )
        anchor_dates = retained | ({rounded_date} if resets or expired else set())


def test_tied_reset_and_non_reset_keep_earlier_anchor_only_in_fork_mode(spark):
    history = [(0, 1), (0, 2), (50, 11), (50, 5), (100, 5), (145, 5)]
    assert collect_milestones(spark, history, "fork") == [
        (0, 1),
        (0, 2),
        (50, 11),
        (100, 5),
        (145, 5),
    ]
    assert collect_milestones(spark, history, "latest") == [
        (0, 1),
        (0, 2),
        (50, 11),
        (145, 5),
    ]


def test_days_are_rounded_to_the_nearest_midnight(spark):
    assert collect_milestones(
        spark, [(0, 1), (89.499, 4), (89.5, 5), (89.6, 6)], "fork"
    ) == [(0, 1), (89, 5)]


@pytest.mark.parametrize("ties", ["fork", "latest"])
def test_milestones_match_reference_implementation(spark, ties):
    rng = Random(3)
    threads = []
    for parent_id in range(600):
        timestamps = [
            day(rng.randrange(30) * 15 + rng.choice([0, 0.4, 0.5])) for _ in range(12)
        ]
        timestamps = rng.sample([None, *timestamps], rng.randint(1, 13))
        type_ids = [1, 2, 4, 5, 5, 5, 10, 11, None]
        threads.append(
            [
                (
                    parent_id,
                    rng.choice(timestamps),
                    rng.choice(type_ids),
                    rng.choice([1, 1, 2]),
                )
                for _ in range(rng.randint(1, 25))
            ]
        )
    events_df = make_df(
        spark, EVENT_SCHEMA, [event for thread in threads for event in thread]
    )
    expected = Counter(
        row for thread in threads for row in reference_milestones(thread, ties)
    )
    assert collect_multiset(find_milestones(events_df, ties=ties)) == expected


def test_timeline_is_written_in_sorted_order(spark, awkward_dir):
    files = sorted(timelines.reopened_timeline(spark, awkward_dir).inputFiles())
    sort_keys = [
        (
            r["parentid"],
            r["creationdate"] or datetime.max,
            r["posttypeid"],
            r["posthistorytypeid"],
        )
        for path in files
        for r in pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_closed_intervals_ignore_redundant_closes_and_reopens(spark):
    type_ids = [11, 5, 10, 4, 10, 6, 11, 11, 5, 10, 5]
    history_df = make_df(
        spark,
        "id int, postid int, creationdate timestamp_ntz, posthistorytypeid int",
        [(i, 1, day(i // 2), type_id) for i, type_id in enumerate(type_ids)] * 2,
    )
    intervals_df = compute_closed_intervals(
        history_df, make_df(spark, "id int, posttypeid int", [(1, 1)])
    )
    assert set(collect_multiset(intervals_df)) == {
        (1, 1, day(1), day(3), 2, 2),
        (1, 2, day(4), None, None, 1),
    }


def test_threads_are_assigned_to_batches_round_robin(spark):
    batched_df = batches.assign_thread_batches(
        spark.range(7, 0, -1).toDF("parentid"), {"three": 3}
    )
    parents_by_batch = {
        row.batch_no: row.parents for row in batches.list_batches(batched_df).collect()
    }
    assert parents_by_batch == {1: [1, 4, 7], 2: [2, 5], 3: [3, 6]}
    assert collect_sorted_ids(batches.get_largest_batches(batched_df), "parentid") == [
        1,
        4,
        7,
    ]


def test_approximate_max_lookups_can_miss_activity_on_old_posts(spark):
    latest_created = day(0, 2021)
    rows = [
        (day(0, 2010), day(0, 2022)),
        (day(0, 2020), day(9, 2021)),
        (latest_created, latest_created),
    ]
    posts_df = make_df(spark, "created timestamp_ntz, active timestamp_ntz", rows)

    assert recency.get_exact_max(posts_df, "active").first().active == day(0, 2022)
    assert (
        recency.get_latest_by_proxy(posts_df, "active", "created").first().active
        == latest_created
    )
    assert recency.get_bounded_max(posts_df, "active", "created", 1).first() == (
        day(0, 2020),
        1,
        latest_created,
    )


def test_latest_version_per_post_filters_by_ids(spark, awkward_dir):
    ids_df = make_df(spark, "id bigint", [(21,), (21,), (1001,), (None,), (-404,)])
    all_df = recency_jobs.latest_version_per_post(spark, awkward_dir)
    subset_df = recency_jobs.latest_version_per_post(spark, awkward_dir, ids=ids_df)
    assert subset_df.count() == 2 and collect_multiset(subset_df) == collect_multiset(
        all_df.where("id IN (21, 1001)")
    )
