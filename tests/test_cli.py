"""The CLI exposes each job as a subcommand and its parameters as options."""

from datetime import datetime

import pytest

from forumlake import cli
from forumlake.sources.specs import ForeignKey
from tests.support import collect_sorted_ids


def parse(*argv):
    return cli.build_parser().parse_args(map(str, argv))


@pytest.mark.parametrize(
    "name", ["erase_user", "scores_incremental", "segment_matrices"]
)
def test_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parse(name, "--help")
    assert exc_info.value.code == 0 and "--out-dir" in capsys.readouterr().out


def test_options_are_typed():
    assert parse("erase_user", "in", "--user-id", 7, "--dry-run").user_id == 7
    args = parse("scores_incremental", "in", "--bounds", "2020-01-01", "2020-02-01")
    assert args.bounds == [datetime(2020, 1, 1), datetime(2020, 2, 1)]
    with pytest.raises(SystemExit):
        parse("score_window", "in", "--calendar", "lunar")


def test_parses_foreign_keys_from_strings():
    options = ["--subjects", "closing", "--keys", "sales.land,shop=shops.land,no"]
    args = parse("erasure_declared_graph", "in", *options)
    assert args.keys == [ForeignKey("sales", ("land", "shop"), "shops", ("land", "no"))]


def test_erase_user_requires_user_id():
    with pytest.raises(SystemExit):
        parse("erase_user", "in")


def test_dataframe_option_is_read_from_path(spark, awkward_dir, tmp_path):
    spark.range(21, 22).write.parquet(f"{tmp_path}/ids")
    options = ["--ids", tmp_path / "ids", "--result", tmp_path / "result"]
    cli.run(spark, parse("latest_version_per_post", awkward_dir, *options))
    assert collect_sorted_ids(spark.read.parquet(f"{tmp_path}/result")) == [21]


def test_stored_table_command_prints_table(spark, awkward_dir, tmp_path, capsys):
    cli.run(spark, parse("post_feed_load", awkward_dir, "--out-dir", tmp_path))
    cli.run(spark, parse("stored_table", tmp_path, "posts_quarantine"))
    assert "raw_closeddate" in capsys.readouterr().out
