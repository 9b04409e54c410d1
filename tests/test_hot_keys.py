"""Operators spread a hot key holding half of all rows across tasks, without AQE or auto-broadcast."""

import pytest
from pyspark.sql import functions as F

from forumlake.operators import integrity, joins
from forumlake.operators.archive import assign_eras
from forumlake.operators.cascade import CascadeDelete
from forumlake.operators.families import (
    get_family_events,
    get_family_members,
    rank_family_events,
)
from forumlake.operators.joins import (
    counted_hot_keys,
    hot_keys,
    join_hot_keys,
    join_lookup,
    split_by_bloom,
)
from forumlake.operators.milestones import find_milestones
from forumlake.operators.repair import flag_orphan_rows
from forumlake.operators.score_store import ScoreStore
from forumlake.plans.timelines import reopened_timeline
from forumlake.sources.forum import FOREIGN_KEYS
from tests.support import (
    collect_multiset,
    day,
    make_df,
    collect_sorted_ids,
    settings,
    count_shuffles_with_column,
    written_plans,
)

TESTED_FOREIGN_KEYS = [key for key in FOREIGN_KEYS if key.table in ("posts", "votes")]


@pytest.fixture(autouse=True)
def without_broadcasts_or_adaptive_execution(spark, as_if_large):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.files.minPartitionNum": 16,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def tables(spark):
    row_id = F.col("id")
    skewed_key = F.when(row_id % 2 == 0, 1).otherwise(row_id)
    timestamp = F.expr("TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, id)")
    df = spark.range(1, 20_000, numPartitions=16).withColumns(
        {
            "creationdate": timestamp,
            "lastactivitydate": timestamp,
            "postid": skewed_key,
            "userid": skewed_key,
        }
    )
    return {
        "users": df,
        "posts": df.withColumns(
            {"owneruserid": skewed_key, "parentid": row_id, "posttypeid": F.lit(1)}
        ),
        "votes": df.drop("lastactivitydate"),
        "posthistory": df.withColumn("posthistorytypeid", row_id % 13),
    }


def events(tables):
    return get_family_events(tables["posthistory"], get_family_members(tables["posts"]))


OPERATORS = {
    "placing": lambda tables: assign_eras(tables)["votes"],
    "cascade": lambda tables: CascadeDelete(
        tables, TESTED_FOREIGN_KEYS, "users", F.col("id") > 9
    ).marked["votes"],
    "references": lambda tables: integrity.find_references_to(
        tables, TESTED_FOREIGN_KEYS[:1], tables
    ),
    "repair": lambda tables: flag_orphan_rows(tables, TESTED_FOREIGN_KEYS)["votes"],
    "events": events,
    "ranking": lambda tables: rank_family_events(events(tables)),
    "milestones": lambda tables: find_milestones(events(tables)),
}


def get_largest_task_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_tasks(tables, name):
    assert get_largest_task_fraction(OPERATORS[name](tables)) < 1 / 3


@pytest.mark.parametrize("name", ["events", "ranking"])
def test_duplicate_rows_are_spread_across_tasks(tables, name):
    history = tables["posthistory"]
    is_hot = F.col("postid") == 1
    duplicate_values = {
        "id": F.lit(1),
        "posthistorytypeid": F.lit(1),
        "creationdate": F.lit(None),
    }
    tables["posthistory"] = history.withColumns(
        {
            column: F.when(is_hot, value).otherwise(F.col(column))
            for column, value in duplicate_values.items()
        }
    )
    assert get_largest_task_fraction(OPERATORS[name](tables)) < 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_equal", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_equal):
    df = make_df(
        spark, "id int, key bigint", enumerate([1, 2, None] * 30 + list(range(20)))
    )
    lookup_df = make_df(
        spark, "key int, note string", [(1, "a"), (1, "b"), (None, "c"), (7, "d")]
    )
    salted_df = join_hot_keys(df, lookup_df, ["key"], how, nulls_equal=nulls_equal)
    assert collect_multiset(salted_df) == collect_multiset(
        join_lookup(df, lookup_df, ["key"], how, nulls_equal=nulls_equal)
    )


def test_rerun_spreads_new_score_rows_of_hot_user_across_files(tables, store):
    january_timestamp = F.expr(
        "TIMESTAMP_NTZ '2022-01-02' + make_dt_interval(0, 0, id)"
    )
    votes = (
        tables["votes"]
        .withColumn("creationdate", january_timestamp)
        .where("userid = 1")
    )
    posts = tables["posts"].limit(0).withColumn("acceptedanswerid", F.lit(0))
    scores = ScoreStore(store)
    scores.update({"posts": posts, "votes": votes}, day(0), day(2))
    scores.update({"posts": posts, "votes": votes}, day(0), day(30))

    rows_per_file = collect_multiset(
        scores.rows().select(F.input_file_name().alias("file"))
    )
    assert (
        rows_per_file.total() == votes.count()
        and max(rows_per_file.values()) < rows_per_file.total() / 3
    )


def test_salt_count_scales_with_hot_key_frequency(spark):
    key = F.when(F.col("id") < 3_000, F.col("id") % 150).otherwise(-1).alias("key")
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        keys_by_salt_count = hot_keys(spark.range(4_000).select(key), ["key"])
    assert {
        salt_count: len(keys) for salt_count, keys in keys_by_salt_count.items()
    } == {8: 150, 512: 1}


def test_hot_keys_from_precomputed_counts_match_full_sample(tables):
    counts = tables["votes"].groupBy("postid").count()
    assert counted_hot_keys(counts, ["postid"], "count") == hot_keys(
        tables["votes"], ["postid"]
    )
    assert counted_hot_keys(counts.limit(0), ["postid"], "count") == {}


@pytest.mark.parametrize(("most_words", "most_passing"), [(1 << 22, 700), (1, 5_001)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", most_words)
    df = make_df(spark, "id bigint", [(None,), *zip(range(5_000))])
    keys_df = make_df(spark, "key int", [(None,), *zip(range(0, 5_000, 10))])
    candidates_df, unmatched_df = split_by_bloom(df, "id", keys_df)
    assert (
        collect_multiset(candidates_df) + collect_multiset(unmatched_df)
        == collect_multiset(df)
        and candidates_df.count() <= most_passing
    )
    assert all(row_id % 10 for row_id in collect_sorted_ids(unmatched_df))


def test_timeline_does_not_shuffle_bodies_of_all_posts(spark, awkward_dir):
    with written_plans() as plans:
        reopened_timeline(spark, awkward_dir)
    assert count_shuffles_with_column("body", plans) > 0
    assert (
        count_shuffles_with_column(
            "body", [plan for plan in plans if "posts.parquet" in plan]
        )
        == 0
    )
