"""Tests for running scores and their incremental updates in the score store."""

from datetime import date, datetime
from random import Random

import pytest

from forumlake.operators.activity import ACTION_POINTS, ScoringRules
from forumlake.operators.score_store import ScoreStore
from forumlake.operators.scoring import Ledger, OpeningBalances
from forumlake.plans.scoring import scores_all_time
from forumlake.sources.forum import ACTIVITY_TABLES
from forumlake.sources.scratch import stage_with_ids
from forumlake.sources.store import Store
from forumlake.sources.tables import read_tables
from tests.support import (
    collect_multiset,
    day,
    make_df,
    stop_before_publishing,
    write_forum,
)

EVENT_SCHEMA = "user_id bigint, creationdate timestamp_ntz, postid bigint, action string, score int"
SEED_SCHEMA = "user_id bigint, tot bigint, tot_idle_score int, rwn bigint"


def score(spark, events, last_day, seeds=(), rules=None):
    events_df = stage_with_ids(make_df(spark, EVENT_SCHEMA, events))
    opening_balances = OpeningBalances(
        make_df(spark, SEED_SCHEMA, seeds), day(-1).date()
    )
    return Ledger.of(
        events_df, last_day, opening_balances, rules or ScoringRules()
    ).score_rows(events_df)


def make_tables_with_comments(spark, data_dir, *comments):
    """Build activity tables with one comment for each (user ID, day offset) pair."""
    records = [
        {"id": n, "postid": 1, "userid": user_id, "creationdate": day(day_offset)}
        for n, (user_id, day_offset) in enumerate(comments)
    ]
    return read_tables(
        spark, write_forum(data_dir, postcomments=records), ACTIVITY_TABLES
    )


def reopen_score_store(store):
    return ScoreStore(Store(store.spark, store.files.root))


def test_seeded_user_scores_match_expected_trace(spark):
    # (month, day) -> (points per event, end-of-day row number, end-of-day total)
    trace = {
        (1, 1): ([], 1, 740),
        (1, 25): ([3] + [2] * 9, 34, 761),
        (2, 7): ([2], 47, 763),
        (2, 9): ([1], 49, 764),
        (2, 17): ([2, 2], 58, 768),
        (2, 23): ([5], 64, 773),
        (2, 28): ([1], 69, 774),
        (3, 30): ([], 99, 769),
        (4, 29): ([], 129, 764),
        (5, 4): ([3], 134, 767),
        (5, 17): ([3, 5], 148, 775),
        (5, 18): ([1, 5, 2, 2], 152, 785),
        (6, 5): ([], 170, 785),
    }
    events = [
        (1, datetime(2022, *month_day, 12), post_id, "event", points)
        for month_day, (event_points, _, _) in trace.items()
        for post_id, points in enumerate(event_points)
    ]
    rows = (
        score(spark, events, date(2022, 6, 5), [(1, 745, -29, 0)])
        .orderBy("rwn")
        .collect()
    )

    end_of_day = {
        (row.creationdate.month, row.creationdate.day): (row.rwn, row.tot)
        for row in rows
    }
    assert {month_day: end_of_day[month_day] for month_day in trace} == {
        month_day: t[1:] for month_day, t in trace.items()
    }
    assert (len(rows), rows[-1].tot_idle_score) == (170, -18)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rules",
    [ScoringRules(), ScoringRules(idle_days=3, penalty=4), ScoringRules(idle_days=1)],
)
def test_closed_form_matches_daily_reference_loop(spark, rules):
    rng, num_days = Random(7), 130
    seeds = [
        (u, rng.randrange(12), -rng.randrange(rules.idle_days), u) for u in range(20)
    ]
    events = [
        (
            user_id,
            day(rng.randrange(num_days) + rng.choice([0, 0.5])),
            rng.randrange(2),
            *action,
        )
        for user_id in range(10, 50)
        for action in rng.choices(list(ACTION_POINTS.items()), k=rng.randint(1, 12))
    ] + [(10, day(5), 1, "voted", 1)] * 400

    expected = []
    for user_id in range(50):
        _, total, idle_counter, row_number = (
            seeds[user_id] if user_id < len(seeds) else (user_id, 0, 0, 0)
        )
        has_history = user_id < len(seeds)
        for day_offset in range(num_days):
            day_events = sorted(
                e
                for e in events
                if e[0] == user_id and day(day_offset) <= e[1] < day(day_offset + 1)
            )
            for event in day_events:
                total = total + event[4]
                idle_counter = 0
                row_number = row_number + 1
                has_history = True
                expected.append((*event, total, 0, 0, row_number))
            if has_history and not day_events:
                idle_counter = idle_counter - 1
                row_number = row_number + 1
                if idle_counter == -rules.idle_days:
                    total = max(total - rules.penalty, 0)
                    idle_counter = 0
                expected.append(
                    (
                        user_id,
                        day(day_offset),
                        None,
                        "idle",
                        0,
                        total,
                        -1,
                        idle_counter,
                        row_number,
                    )
                )

    scored_df = score(spark, events, day(num_days - 1).date(), seeds, rules)
    assert collect_multiset(scored_df) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize(
    "faulty", [{"penalty": -1}, {"idle_days": 0}, {"points": {"asked": 1}}]
)
def test_rejects_rules_unsupported_by_closed_form(faulty):
    with pytest.raises(ValueError):
        ScoringRules(**faulty)


def test_incremental_windows_match_single_window(spark, store, tmp_path):
    tables = make_tables_with_comments(
        spark, tmp_path / "in", (1, 0), (1, 0), (1, 1), (1, 2), (2, 45), (1, 95)
    )
    for start, end in ((0, 40), (40, 50), (50, 100)):
        reopen_score_store(store).update(
            tables, day(start), day(end), calendar="window"
        )
    reference_store = ScoreStore(Store(spark, f"{tmp_path}/whole"))
    reference_store.update(tables, day(0), day(100), calendar="window")

    assert reference_store.rows().count() == 101 + 55
    assert collect_multiset(
        reopen_score_store(store).rows().drop("rwn")
    ) == collect_multiset(reference_store.rows().drop("rwn"))
    assert all(
        "month=2022-04" in path
        for path in reopen_score_store(store).tail(day(100)).inputFiles()
    )


def test_window_resumes_from_all_time_scores(spark, store, tmp_path):
    tables = make_tables_with_comments(
        spark, tmp_path / "in", *[(1, 0)] * 4, (2, 19), (3, 25)
    )
    scores_all_time(spark, f"{tmp_path}/in", store.files.root, end=day(20))
    reopen_score_store(store).update(tables, day(20), day(60), calendar="window")
    reference_store = ScoreStore(Store(spark, f"{tmp_path}/whole"))
    reference_store.update(tables, day(0), day(60), calendar="window")

    assert collect_multiset(
        reopen_score_store(store).rows().drop("rwn")
    ) == collect_multiset(reference_store.rows(day(20)).drop("rwn"))


def test_backfilled_window_seeds_later_windows(spark, store, tmp_path):
    tables = make_tables_with_comments(spark, tmp_path / "in", (1, 3), (2, 70))
    for start, end in ((60, 90), (0, 30)):
        reopen_score_store(store).update(tables, day(start), day(end))
    assert set(
        collect_multiset(reopen_score_store(store).tail(day(90)), "user_id", "tot")
    ) == {(1, 2), (2, 2)}


def test_rerun_inserts_only_missing_days(spark, store, tmp_path):
    on_time_comments = [(1, 2), (1, 4)]
    late_comments = [(1, 0), (1, 3), (1, 4), (2, 5)]
    reopen_score_store(store).update(
        make_tables_with_comments(spark, tmp_path / "a", *on_time_comments),
        day(0),
        day(9),
    )
    initial_rows = collect_multiset(reopen_score_store(store).rows())

    tables = make_tables_with_comments(
        spark, tmp_path / "b", *on_time_comments, *late_comments
    )
    with stop_before_publishing():
        reopen_score_store(store).update(tables, day(0), day(9))
    assert collect_multiset(reopen_score_store(store).rows()) == initial_rows
    for _ in range(2):
        reopen_score_store(store).update(tables, day(0), day(9))

    assert initial_rows < collect_multiset(reopen_score_store(store).rows())
    stored_days = sorted(reopen_score_store(store).stored_days().collect())
    assert [
        (row.user_id, row.activity_day.day - 1, *row[2:]) for row in stored_days
    ] == [
        (1, 0, 2, 1, False),
        (1, 1, 2, 1, True),
        (1, 2, 1, 1, False),
        (1, 3, 1, 1, True),
        (1, 4, 1, 1, False),
        (1, 5, 2, 1, True),
        (2, 5, 2, 1, False),
    ]


def test_empty_window_writes_no_data(spark, store, tmp_path):
    reopen_score_store(store).update(
        make_tables_with_comments(spark, tmp_path / "in", (1, 20)), day(0), day(9)
    )
    assert reopen_score_store(store).rows().count() == 0
    assert not store.files.matching("data/*")


@pytest.mark.parametrize(("start", "end"), [(0.5, 2), (0, 1.5), (2, 1)])
def test_rejects_non_midnight_or_reversed_window_bounds(store, start, end):
    with pytest.raises(ValueError):
        ScoreStore(store).update({}, day(start), day(end))
