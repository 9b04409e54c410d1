"""Tests for lossless dump loading and for separating invalid rows from valid ones."""

from datetime import datetime
from itertools import product

import pytest

from forumlake.operators.integrity import IntegrityError, assign_ids
from forumlake.operators.loading import conform_table, load_dump
from forumlake.operators.profiles import profile_columns
from forumlake.plans import loading
from forumlake.sources.dump import write_dump
from forumlake.sources.forum import BADGES, COMMENTS, CORE_SPECS, POSTS, TAGS
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    collect_multiset,
    make_df,
    collect_sorted_ids,
)


def write_raw_dump(dump_dir, spec, lines, header=None):
    (dump_dir / spec.name).mkdir(parents=True)
    (dump_dir / spec.name / "rows.csv").write_text(
        ",".join(header or spec.names) + "\n" + lines
    )
    return str(dump_dir)


def test_dump_round_trip_preserves_special_characters(spark, store, tmp_path):
    # Synthetic, deliberately malformed text.
    tokens = [
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        ",",
        "\t",
        "\x00",
        "#",
        "\ufeff",
        "N",
        "🙂",
        "",
    ]
    texts = [None, "null", *map("".join, product(tokens, repeat=3))]
    timestamps = [
        None,
        datetime(2022, 3, 13, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ]
    records = [
        {
            "id": n,
            "text": text,
            "contentlicense": texts[-n],
            "creationdate": timestamps[n % 4],
        }
        for n, text in enumerate(texts)
    ]
    comments_df = spark.createDataFrame(
        make_arrow_table("postcomments", records), COMMENTS.schema
    )
    write_dump(comments_df, f"{tmp_path}/dump/postcomments")

    for _ in range(2):
        load_dump(store, f"{tmp_path}/dump", [COMMENTS])
        assert collect_multiset(store.read("postcomments")) == collect_multiset(
            comments_df
        )


def test_all_core_tables_load_from_dump(spark, awkward_dir, tmp_path):
    for spec in CORE_SPECS:
        write_dump(
            read_table(spark, awkward_dir, spec.name), f"{tmp_path}/dump/{spec.name}"
        )
    loading.load_csv_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/out")

    store = Store(spark, f"{tmp_path}/out")
    for spec in CORE_SPECS:
        quarantined = collect_multiset(
            store.read(f"{spec.name}_quarantine"), *spec.names
        )
        stored = collect_multiset(store.read(spec.name)) + quarantined
        assert stored == collect_multiset(read_table(spark, awkward_dir, spec.name))


def test_overlong_and_malformed_rows_are_quarantined(store, tmp_path):
    lines = f"1,1,{'🙂' * 50},,1\n2,1,{'x' * 51},,1\n3,one,a,,1\n4,1\n"
    load_dump(store, write_raw_dump(tmp_path / "dump", BADGES, lines), [BADGES])

    assert collect_sorted_ids(store.read("badges")) == [1]
    assert set(collect_multiset(store.read("badges_quarantine"), "id", "faults")) == {
        (2, "length:name"),
        (3, "unreadable"),
        (4, "unreadable"),
    }


@pytest.mark.parametrize(
    "lines", ["1,a,1,,,,\n1,b,1,,,,\n", "1,,1,,,,\n", ",a,1,,,,\n"]
)
def test_load_fails_on_duplicate_id_or_missing_required_value(store, tmp_path, lines):
    with pytest.raises(IntegrityError):
        load_dump(store, write_raw_dump(tmp_path / "dump", TAGS, lines), [TAGS])
    assert not store.tables


def test_load_fails_on_header_mismatch(store, tmp_path):
    dump_dir = write_raw_dump(
        tmp_path / "dump", BADGES, "1,,a,1,1\n", header=BADGES.names[::-1]
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_dump(store, dump_dir, [BADGES])


def test_missing_columns_get_default_values(spark):
    df = make_df(spark, "id int, posttypeid int, score string", [(1, 70_000, " +12 ")])
    post = conform_table(df, POSTS).first()
    assert (post.id, post.score, post.owneruserid, post.title) == (1, 12, 0, None)
    assert (post.faults, post.raw_posttypeid) == (
        "null:creationdate,type:posttypeid",
        70_000,
    )


def test_feed_is_split_into_posts_and_quarantine(spark, awkward_dir, tmp_path):
    validated_df = loading.post_feed_load(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))

    assert store.read("posts").schema == POSTS.schema
    assert store.read("posts").count() == validated_df.where("is_valid").count() > 0
    raw_values = set(
        collect_multiset(
            store.read("posts_quarantine"), "feedid", "raw_score", "raw_closeddate"
        )
    )
    feed_df = read_table(spark, awkward_dir, "post_feed")
    assert raw_values and raw_values < set(
        collect_multiset(feed_df, "feedid", "score", "closeddate")
    )


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    loading.posts_merge_feed(spark, awkward_dir, str(tmp_path))
    merged_rows = collect_multiset(Store(spark, str(tmp_path)).read("posts"))

    rerun_df = loading.posts_merge_feed(spark, awkward_dir, str(tmp_path))
    assert set(collect_multiset(rerun_df, "outcome")) == {("kept",)}
    assert collect_multiset(Store(spark, str(tmp_path)).read("posts")) == merged_rows


def test_assigned_ids_start_at_one_without_existing_ids(spark):
    new_df = make_df(spark, "name string", [("b",), (None,), ("a",)])
    result_df = assign_ids(new_df, make_df(spark, "id bigint", [(None,)]), ["name"])
    assert set(collect_multiset(result_df)) == {("a", 1), ("b", 2), (None, 3)}


def test_column_profiles_are_exact(spark):
    df = make_df(
        spark,
        "n int, s string",
        [(1, "a"), (1, "A"), (None, "🙂 "), (2, None), (2, "")],
    )
    assert set(collect_multiset(profile_columns({"t": df, "none": df.limit(0)}))) == {
        ("t", "n", 5, 1, 2, None),
        ("t", "s", 5, 1, 4, 4),
        ("none", "n", 0, 0, 0, None),
        ("none", "s", 0, 0, 0, 0),
    }
