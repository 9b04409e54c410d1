"""Partition-pruned reads equal a plain filter and scan only the leaf partitions that can match."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forumlake.functions.eras import FIVE_YEAR_ERAS, Eras
from forumlake.functions.times import in_time_range
from forumlake.operators.integrity import IntegrityError
from forumlake.operators.layouts import (
    HISTORY_LAYOUT,
    POSTS_LAYOUT,
    read_layout,
    load_layout_definition,
    write_layout,
)
from forumlake.plans import layouts, layouts_sql
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    count_shuffles_with_column,
    write_forum,
    written_plans,
)

LAYOUTS = {"posts": POSTS_LAYOUT, "posthistory": HISTORY_LAYOUT}


@pytest.fixture(scope="module")
def laid_out(spark, awkward_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("layouts")))
    for name, layout in LAYOUTS.items():
        write_layout(store, name, read_table(spark, awkward_dir, name), layout)
    return Store(spark, store.files.root)


def count_scanned_partitions(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


@pytest.mark.parametrize("name", LAYOUTS)
@pytest.mark.parametrize(
    ("start", "end", "keys"),
    [
        (datetime(2010, 1, 1), datetime(2015, 1, 1), [2]),
        (datetime(2009, 5, 5), datetime(2021, 8, 1, 12), [1, 9, 11]),
        (datetime(2005, 1, 1), datetime(2025, 1, 1), []),
        (datetime(2030, 1, 1), datetime(2040, 1, 1), [2]),
    ],
)
def test_pruned_read_matches_plain_filter(
    spark, awkward_dir, laid_out, name, start, end, keys
):
    predicate = in_time_range("creationdate", start, end) & F.col(
        LAYOUTS[name].key_column
    ).isin(keys)
    expected = read_table(spark, awkward_dir, name).where(predicate)
    assert collect_multiset(
        read_layout(laid_out, name, start, end, keys)
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    ("name", "key"), [("posts", 9), ("posthistory", 2), ("posthistory", 11)]
)
def test_scans_one_partition_per_key_and_era(laid_out, name, key):
    for end, era_count in ((datetime(2015, 1, 1), 1), (datetime(2020, 1, 2), 3)):
        assert (
            count_scanned_partitions(
                read_layout(laid_out, name, datetime(2010, 1, 1), end, [key])
            )
            == era_count
        )


def test_readers_use_latest_written_layout(spark, awkward_dir, store):
    posts = read_table(spark, awkward_dir, "posts")
    new_layout = replace(
        POSTS_LAYOUT, eras=Eras((1990, 2021, 2050)), leaf_counts=(3, 7)
    )
    for layout in (POSTS_LAYOUT, new_layout):
        write_layout(store, "posts", posts, layout)

    reader = Store(spark, store.files.root)
    assert load_layout_definition(reader, "posts") == new_layout
    assert collect_multiset(
        read_layout(reader, "posts", None, None, [9])
    ) == collect_multiset(posts.where("owneruserid = 9"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_rows_without_era_go_to_set_aside_table(spark, awkward_dir, laid_out, name):
    df = read_table(spark, awkward_dir, name)
    expected = collect_multiset(
        df.where(FIVE_YEAR_ERAS.name_of("creationdate").isNull())
    )
    assert (
        expected
        and collect_multiset(laid_out.read(f"{name}_set_aside"), *df.columns)
        == expected
    )


def test_write_layout_rejects_duplicate_keys(spark, awkward_dir, store):
    history = read_table(spark, awkward_dir, "posthistory")
    with pytest.raises(IntegrityError, match="repeated keys"):
        write_layout(store, "posthistory", history, HISTORY_LAYOUT, unique=["id"])
    assert not store.tables


def test_every_post_with_era_is_assigned_leaf_partition(spark, any_data_dir):
    assignments_df = layouts.posts_layout_build(spark, any_data_dir)
    assignments_df = assignments_df.where("leaf >= 0 AND leaf < leaf_count")
    posts = read_table(spark, any_data_dir, "posts")
    expected_df = posts.withColumn(
        "era", FIVE_YEAR_ERAS.name_of("creationdate")
    ).dropna(subset="era")
    assert collect_multiset(
        assignments_df, "id", "owneruserid", "era"
    ) == collect_multiset(expected_df, "id", "owneruserid", "era")


def test_owners_hash_consistently_and_evenly_to_leaf_partitions(
    spark, large_sample_dir
):
    assignments_df = layouts.posts_layout_build(spark, large_sample_dir)
    leaf_by_owner = {}
    owner_counts = defaultdict(Counter)
    for owner, era, leaf_count, leaf in collect_multiset(
        assignments_df, "owneruserid", "era", "leaf_count", "leaf"
    ):
        assert leaf_by_owner.setdefault((owner, leaf_count), leaf) == leaf
        owner_counts[era, leaf_count][leaf] += 1
    assert [leaf_count for _, leaf_count in sorted(owner_counts)] == [2, 10, 10, 5]
    for (_, leaf_count), counts in owner_counts.items():
        assert all(
            0.5 < counts[n] * leaf_count / counts.total() < 1.5
            for n in range(leaf_count)
        )


def test_approx_heavy_keys_match_exact_counts(spark, any_data_dir):
    expected = set()
    with connect_duckdb(any_data_dir) as connection:
        for name in layouts.CANDIDATE_KEYS:
            table, column = name.split(".")
            expected.update(connection.sql(f"""
                    SELECT '{name}', {column}, sum(count(*)) OVER () AS n, count(*) FROM {table}
                    WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY count(*) * 100 >= n
                """).fetchall())
    assert (
        set(collect_multiset(layouts.approx_heavy_keys(spark, any_data_dir)))
        == expected
    )


def test_recommended_leaf_counts_scale_with_era_size_and_can_be_built(spark, tmp_path):
    years = [2006] * 3 + [2011] * 30 + [2016] * 31 + [2021] * 125
    posts = [
        {"id": n, "creationdate": datetime(year, 1, 1)} for n, year in enumerate(years)
    ]
    data_dir = write_forum(tmp_path, posts=posts)

    def get_leaf_counts(**limits):
        df = layouts.posts_leaf_advice(spark, data_dir, rows_per_leaf=10, **limits)
        return [row.leaf_count for row in sorted(df.collect())]

    assert (get_leaf_counts(), get_leaf_counts(fewest=1, most=10)) == (
        [2, 3, 4, 13],
        [1, 3, 4, 10],
    )
    layout_options = {"era_years": (2000, 2020, 2040), "leaf_counts": (4, 13)}
    assignments_df = layouts.posts_layout_build(spark, data_dir, **layout_options)
    assert collect_multiset(assignments_df, "era", "leaf_count") == {
        ("2000to2020", 4): 64,
        ("2020to2040", 13): 125,
    }


def test_history_text_is_shuffled_once_into_configured_partitions(spark, awkward_dir):
    with written_plans() as plans:
        partition_stats_df = layouts.history_layout_build(
            spark, awkward_dir, era_years=(1990, 2050), majors=[11]
        )
    assert count_shuffles_with_column("text", plans) == 1
    assert set(collect_multiset(partition_stats_df, "era", "leaf")) == {
        ("1990to2050", "11"),
        ("1990to2050", "def"),
    }


def test_profiled_layouts_match_reference_sql(spark, awkward_dir):
    assignments_df = layouts.layouts_from_profile(spark, awkward_dir)
    in_range_df = assignments_df.where(
        "owner_leaf BETWEEN 0 AND leaf_count - 1 OR type_leaf IS NOT NULL"
    )
    assert_matches_sql(
        in_range_df.drop("owner_leaf"),
        layouts_sql.PROFILED_PARTITION_ASSIGNMENTS,
        awkward_dir,
    )


def test_profiled_eras_cover_any_year_and_replace_previous_layout(
    spark, store, tmp_path
):
    post_defaults = {"posttypeid": 1, "owneruserid": 7}
    posts = [
        {**post_defaults, "id": year, "creationdate": datetime(year, 6, 1)}
        for year in (1, 2031, 9999)
    ]
    data_dir = write_forum(tmp_path / "in", posts=posts)
    layouts.layouts_from_profile(spark, data_dir, store.files.root, era_length=100)
    assignments_df = layouts.layouts_from_profile(spark, data_dir, store.files.root)
    expected = {("0to5", 9), ("2030to2035", 9), ("9995to10000", 9)}
    assert set(collect_multiset(assignments_df, "era", "leaf_count")) == expected
    owner_posts_df = read_layout(
        Store(spark, store.files.root), "posts", None, None, [7]
    )
    assert owner_posts_df.count() == 3
