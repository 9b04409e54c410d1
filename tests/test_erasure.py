"""Cascading deletes follow only declared foreign keys and publish consistent tables atomically."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from forumlake.operators.ancestry import find_descendants
from forumlake.operators.cascade import CascadeDelete
from forumlake.operators.integrity import IntegrityError, find_orphan_rows
from forumlake.operators.joins import hot_keys
from forumlake.operators.repair import flag_orphan_rows
from forumlake.plans import erasure, integrity
from forumlake.sources.forum import CORE_TABLES, FOREIGN_KEYS
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import Store
from forumlake.sources.tables import read_tables
from tests.support import (
    collect_multiset,
    day,
    make_df,
    collect_sorted_ids,
    read_ids_on_disk,
    settings,
    count_shuffles_with_column,
    stop_before_publishing,
    write_forum,
    written_plans,
)


@pytest.fixture(scope="module")
def two_users(tmp_path_factory):
    """Write a forum where user 1 owns question 10, and user 2 owns its answer 11 and question 12."""
    post_defaults = {"posttypeid": 1, "creationdate": day(0)}
    return write_forum(
        tmp_path_factory.mktemp("two-users"),
        users=[{"id": 1}, {"id": 2}],
        posts=[
            {**post_defaults, "id": 10, "owneruserid": 1},
            {
                **post_defaults,
                "id": 11,
                "owneruserid": 2,
                "parentid": 10,
                "body": "kept as it is",
            },
            {**post_defaults, "id": 12, "owneruserid": 2},
            {**post_defaults, "id": 13, "owneruserid": 3},
        ],
        postcomments=[
            {"id": 1, "postid": 10, "userid": 2},
            {"id": 2, "postid": 10, "userid": 1},
            {"id": 3, "postid": 12, "userid": 1},
        ],
        postlinks=[{"id": 1, "postid": 12, "relatedpostid": 10}],
        votes=[{"id": 1, "postid": 12}],
        posthistory=[
            *[{"id": 1, "postid": 10, "userid": 1}] * 2,
            {"id": 2, "postid": 10, "userid": 2},
            {"id": 3, "postid": 10},
            {"id": 4, "postid": 12, "userid": 1},
        ],
    )


def collect_removed_counts(report):
    return {(r.table_name, r.via): r.removed for r in report.collect() if r.removed}


def test_deleted_row_is_counted_in_first_matching_step(spark, two_users, tmp_path):
    report = erasure.erase_user(spark, two_users, str(tmp_path), user_id=1)
    assert collect_removed_counts(report) == {
        ("postcomments", "postid"): 2,
        ("postcomments", "userid"): 1,
        ("postlinks", "relatedpostid"): 1,
        ("posts", "owneruserid"): 1,
        ("users", "id"): 1,
    }
    posts = read_tables(spark, two_users, ["posts"])["posts"]
    assert collect_multiset(
        Store(spark, str(tmp_path)).read("posts")
    ) == collect_multiset(posts.where("id <> 10"))


def test_dry_run_writes_nothing(spark, two_users, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    report = erasure.erase_user(
        spark, two_users, str(tmp_path), user_id=1, dry_run=True
    )
    assert sum(collect_removed_counts(report).values()) == 6
    assert not list(Path(tmp_path).iterdir())


def test_erasing_unknown_user_keeps_referencing_rows(spark, two_users):
    assert not collect_removed_counts(
        erasure.erase_user(spark, two_users, user_id=3, dry_run=True)
    )


def test_interrupted_erasure_publishes_nothing_and_can_be_retried(
    spark, two_users, tmp_path
):
    user_ids = make_df(spark, "id bigint", [(2,), (2,), (None,), (3,)])
    with stop_before_publishing():
        erasure.erase_users_bulk(spark, two_users, str(tmp_path), user_ids=user_ids)
    assert not Store(spark, str(tmp_path)).tables

    remaining_df = erasure.erase_users_bulk(
        spark, two_users, str(tmp_path), user_ids=user_ids
    )
    assert set(collect_multiset(remaining_df)) == {
        ("postcomments", 2),
        ("posts", 10),
        ("posts", 13),
        ("users", 1),
    }
    store = Store(spark, str(tmp_path))
    remaining_counts = (
        store.read("removal_report").groupBy("table_name").min("remaining")
    )
    assert dict(remaining_counts.collect()) == {
        name: store.read(name).count() for name in CORE_TABLES
    }


def test_erasure_can_run_in_place(spark, two_users, tmp_path):
    erasure.erase_user(spark, two_users, str(tmp_path), user_id=1)
    erasure.erase_user(spark, str(tmp_path), str(tmp_path), user_id=2)
    assert collect_sorted_ids(Store(spark, str(tmp_path)).read("posts")) == [13]


def test_successive_erasures_accumulate_and_purge_rows_from_disk(
    spark, two_users, tmp_path
):
    for user_id in (1, 2):
        erasure.erase_user(spark, two_users, str(tmp_path), user_id=user_id)
    assert (
        collect_sorted_ids(Store(spark, str(tmp_path)).read("users"))
        == read_ids_on_disk(tmp_path, "users")
        == []
    )
    assert read_ids_on_disk(tmp_path, "posts") == [13]


def test_report_is_stored_as_parquet_and_stays_readable_after_overwrite(spark, store):
    users = {"users": make_df(spark, "id bigint", [(1,), (2,)])}
    votes = {
        "votes": make_df(spark, "id bigint, userid bigint", [(7, 1), (8, 1), (9, 2)])
    }
    foreign_keys = [ForeignKey("votes", ("userid",), "users", ("id",))]
    first_report, second_report = (
        CascadeDelete(
            users | votes, foreign_keys, "users", F.col("id") == user_id
        ).apply(store)
        for user_id in (1, 2)
    )
    (folder,) = store.tables["removal_report"].folders
    assert collect_multiset(
        spark.read.parquet(store.files.url(folder))
    ) == collect_multiset(second_report)
    assert collect_removed_counts(first_report) == {
        ("votes", "userid"): 2,
        ("users", "id"): 1,
    }


def test_large_erasure_joins_once_per_foreign_key_and_shuffles_text_once(
    spark, two_users, as_if_large
):
    hot_keys_patch = patch("forumlake.operators.cascade.hot_keys", wraps=hot_keys)
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcasts, hot_keys_patch as hot_keys_spy, written_plans() as plans:
        report = erasure.erase_user(spark, two_users, user_id=1)
    assert sum(collect_removed_counts(report).values()) == 6
    assert len(re.findall("Join (LeftOuter|Inner)", "".join(plans))) == len(
        FOREIGN_KEYS
    )
    assert (
        count_shuffles_with_column("text", plans)
        == count_shuffles_with_column("body", plans)
        == 1
    )
    assert hot_keys_spy.call_count == len(CORE_TABLES) - 1


def test_owner_filter_retains_other_users_history(
    spark, two_users, tmp_path, monkeypatch
):
    def erase(user_id, **options):
        user_ids = make_df(spark, "id bigint", [(user_id,)])
        return erasure.erasure_owner_filter(
            spark, two_users, str(tmp_path), user_ids=user_ids, **options
        )

    with monkeypatch.context() as read_only:
        read_only.delattr(DataFrameWriter, "parquet")
        retained_df = erase(1, exempt=(), dry_run=True).where("outcome = 'spared'")
        expected = {("posthistory", 2), ("posthistory", 3), ("postcomments", 1)}
        assert set(collect_multiset(retained_df, "table_name", "id")) == expected
    erase(1)
    assert [read_ids_on_disk(tmp_path, t) for t in ("posthistory", "postcomments")] == [
        [2, 3],
        [],
    ]
    erase(2)
    assert (
        read_ids_on_disk(tmp_path, "posthistory"),
        read_ids_on_disk(tmp_path, "users"),
    ) == ([3], [])


def test_composite_keys_match_on_all_columns_and_never_on_null(spark, store):
    tables = {
        "shops": make_df(
            spark, "land string, no int", [("a", 1), ("a", 2), ("b", 1), ("a", None)]
        ),
        "sales": make_df(
            spark,
            "id int, shop_land string, shop_no bigint",
            [(1, "a", 1), (1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "a", None)],
        ),
    }
    foreign_keys = [
        ForeignKey("sales", ("shop_land", "shop_no"), "shops", ("land", "no"))
    ]
    predicate = (F.col("land") == "a") & ~F.col("no").eqNullSafe(2)
    report = CascadeDelete(tables, foreign_keys, "shops", predicate, "land").apply(
        store
    )

    assert collect_removed_counts(report) == {
        ("sales", "shop_land,shop_no"): 2,
        ("shops", "land"): 2,
    }
    assert collect_sorted_ids(store.read("sales")) == [2, 3, 4]


@pytest.mark.parametrize("pairs", [["ab", "ba"], ["aa"], ["ba", "cb", "bc"]])
def test_rejects_cyclic_foreign_keys(pairs):
    foreign_keys = [ForeignKey(table, ("link",), parent) for table, parent in pairs]
    with pytest.raises(ValueError, match="cycle"):
        CascadeDelete({}, foreign_keys, "a", None, "id")


def test_erasure_fails_if_retained_rows_would_be_orphaned(spark, two_users, store):
    tables = read_tables(spark, two_users, CORE_TABLES)
    owned_only = {"postcomments": "userid"}
    cascade = CascadeDelete(
        tables, FOREIGN_KEYS, "users", F.col("id") == 1, "id", owned_only=owned_only
    )

    assert collect_sorted_ids(cascade.survivors("postcomments")) == [1]
    with pytest.raises(IntegrityError, match="point at removed rows"):
        cascade.apply(store)
    assert not store.tables


def test_finds_descendants_at_any_depth_and_skips_unseeded_cycles(spark):
    chain = [(n, n - 1, {0: "top", 700: "middle"}.get(n)) for n in range(1000)]
    cycles = [
        (2000, 2001, None),
        (2001, 2000, None),
        (2002, 2002, None),
        (2003, 2000, None),
    ]
    seeded_cycle = [(3000, 3001, "ring"), (3001, 3000, None)]
    nodes = make_df(
        spark, "id int, parent_id int, seed string", chain + cycles + seeded_cycle
    )

    assert sorted(collect_multiset(find_descendants(nodes)).elements()) == [
        *((n, n, "top") for n in range(700)),
        *((n, n - 700, "middle") for n in range(700, 1000)),
        (3000, 0, "ring"),
        (3001, 1, "ring"),
    ]


def test_repair_quarantines_all_orphans_without_losing_rows(
    spark, awkward_dir, tmp_path
):
    integrity.foreign_key_repair(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))

    repaired = {name: store.read(name) for name in CORE_TABLES}
    assert find_orphan_rows(repaired, FOREIGN_KEYS).count() == 0
    for name, source_df in read_tables(spark, awkward_dir, CORE_TABLES).items():
        quarantined = collect_multiset(
            store.read(f"{name}_quarantine"), *source_df.columns
        )
        assert collect_multiset(repaired[name]) + quarantined == collect_multiset(
            source_df
        )


def test_orphan_is_flagged_one_round_after_its_earliest_removed_parent(spark):
    tables = {
        "sites": make_df(spark, "id int", [(1,)]),
        "teams": make_df(spark, "id int, site int", [(1, 1), (2, 404)]),
        "staff": make_df(
            spark,
            "id int, team int, boss int",
            [(1, 1, None), (2, 2, 1), (3, 1, 2), (4, 404, 3), (5, 2, 4), (6, 1, 5)],
        ),
    }
    foreign_keys = [
        ForeignKey("teams", ("site",), "sites"),
        ForeignKey("staff", ("team",), "teams"),
        ForeignKey("staff", ("boss",), "staff"),
    ]
    assert set(
        collect_multiset(
            flag_orphan_rows(tables, foreign_keys)["staff"], "id", "round_no", "via"
        )
    ) == {
        (1, None, None),
        (2, 2, "team"),
        (3, 3, "boss"),
        (4, 1, "team"),
        (5, 2, "boss"),
        (6, 3, "boss"),
    }
