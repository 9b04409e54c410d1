"""Tests that models beat a constant baseline on held-out rows, without target leakage."""

import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.functions.times import in_time_range
from forumlake.operators import models
from forumlake.operators.activity import extract_user_actions
from forumlake.plans import plan_logs, scoring
from forumlake.plans.defaults import MODEL_SPLIT_TIME
from forumlake.plans.plan_logs_sql import MEASURED_SORTS
from forumlake.plans.scoring_sql import ALL_EVENTS, build_idle_candidates_sql
from forumlake.sources.forum import ACTIVITY_TABLES
from forumlake.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, connect_duckdb, make_df, write_forum

LABELED_SORTS_SQL = (
    f"SELECT *, sort_space_type = 'Disk' AS spilled FROM ({MEASURED_SORTS})"
)


def filter_valid_probabilities(predictions):
    return predictions.where(F.col("probability").between(0, 1)).drop("probability")


def compute_model_and_baseline_mse(predictions, label_col, base_rate):
    """Return the mean squared errors of the model and of always predicting ``base_rate``."""
    label = F.col(label_col).cast("double")
    mse_exprs = (
        F.avg((pred - label) ** 2) for pred in (F.col("probability"), F.lit(base_rate))
    )
    return predictions.agg(*mse_exprs).first()


def fetch_sql_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_spill_classifier_scores_every_holdout_sort(spark, any_data_dir):
    predictions = plan_logs.spill_classifier(spark, any_data_dir)
    holdout_sql = f"SELECT plan_id, node_path, spilled FROM ({LABELED_SORTS_SQL}) WHERE creationdate >= '2022-05-01'"
    assert_matches_sql(
        filter_valid_probabilities(predictions), holdout_sql, any_data_dir
    )


def test_spill_classifier_beats_base_rate(spark, large_sample_dir):
    predictions = plan_logs.spill_classifier(spark, large_sample_dir)
    base_rate_sql = f"SELECT avg(spilled::INT) FROM ({LABELED_SORTS_SQL}) WHERE creationdate < '2022-05-01'"
    model_mse, baseline_mse = compute_model_and_baseline_mse(
        predictions, "spilled", fetch_sql_rows(large_sample_dir, base_rate_sql)[0][0]
    )
    assert model_mse <= baseline_mse / 2


def test_holdout_labels_do_not_leak_into_spill_model(spark, sample_dir):
    plans_df = read_table(spark, sample_dir, "exec_plans")
    plan_without_spills = F.replace("plan", F.lit('"Disk"'), F.lit('"Memory"'))
    is_holdout = in_time_range("creationdate", MODEL_SPLIT_TIME, None)
    masked_df = plans_df.withColumn(
        "plan", F.when(is_holdout, plan_without_spills).otherwise(F.col("plan"))
    )

    original_probs, masked_probs = (
        {
            row[:2]: row.probability
            for row in models.predict_spills(df, MODEL_SPLIT_TIME).collect()
        }
        for df in (plans_df, masked_df)
    )
    assert original_probs == pytest.approx(masked_probs)


def test_sort_space_regression_matches_least_squares(spark, any_data_dir):
    samples = fetch_sql_rows(
        any_data_dir,
        f"""SELECT sort_space_type, 1, ln(plan_rows), ln(plan_width), ln(sort_space_used)
        FROM ({MEASURED_SORTS}) WHERE sort_space_used > 0""",
    )
    fits = plan_logs.sort_space_regression(spark, any_data_dir).collect()
    assert {fit.sort_space_type for fit in fits} == {row[0] for row in samples}
    for space_type, count, *estimates in fits:
        matrix = np.array([row[1:] for row in samples if row[0] == space_type])
        coefficients, residual, *_ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
        assert count == len(matrix)
        assert estimates == pytest.approx([*coefficients, np.sqrt(residual[0] / count)])


@pytest.mark.parametrize(
    "sizes",
    [
        [(10, 7)],
        [(10, 7), (1000, 9)] * 5,
        [(n, 7) for n in range(1, 50)],
        [(n * n, 3 * n) for n in range(1, 50)],
    ],
    ids=["one point", "two points", "constant width", "collinear"],
)
def test_rank_deficient_regression_returns_nulls(spark, tmp_path: Path, sizes):
    sort_node = {"Node Type": "Sort", "Sort Space Type": "Disk"}
    plan = [
        {
            "Plan": {
                **sort_node,
                "Plan Rows": rows,
                "Plan Width": width,
                "Sort Space Used": space_used,
            }
        }
        for space_used, (rows, width) in enumerate(sizes, 1)
    ]
    record = {"id": 1, "plan_type": "actual", "plan": json.dumps(plan)}
    data_dir = write_forum(tmp_path, exec_plans=[record])
    fit = plan_logs.sort_space_regression(spark, data_dir).first()
    assert fit == ("Disk", len(sizes), None, None, None, None)


def test_inactivity_model_scores_every_recently_active_user(spark, any_data_dir):
    predictions = filter_valid_probabilities(
        scoring.idle_penalty_risk(spark, any_data_dir)
    )
    assert_matches_sql(
        predictions, build_idle_candidates_sql("2022-05-01"), any_data_dir
    )


def test_inactivity_model_beats_base_rate(spark, large_sample_dir):
    predictions = scoring.idle_penalty_risk(spark, large_sample_dir)
    base_rate_sql = (
        f"SELECT avg(went_idle::INT) FROM ({build_idle_candidates_sql('2022-04-01')})"
    )
    base_rate = fetch_sql_rows(large_sample_dir, base_rate_sql)[0][0]
    model_mse, baseline_mse = compute_model_and_baseline_mse(
        predictions, "went_idle", base_rate
    )
    assert model_mse <= 0.95 * baseline_mse


def test_future_events_do_not_leak_into_inactivity_model(spark, sample_dir):
    tables = read_tables(spark, sample_dir, ACTIVITY_TABLES)
    cutoff = MODEL_SPLIT_TIME.date()
    original_probs, truncated_probs = (
        {
            row.user_id: row.probability
            for row in models.predict_inactivity(actions_df, cutoff).collect()
        }
        for actions_df in (
            extract_user_actions(tables),
            extract_user_actions(tables, end=MODEL_SPLIT_TIME),
        )
    )
    assert original_probs == pytest.approx(truncated_probs)


def test_probability_defaults_to_half_without_training_data(spark):
    event = (1, datetime(2022, 4, 30))
    actions_df = make_df(spark, "user_id bigint, creationdate timestamp_ntz", [event])
    assert models.predict_inactivity(actions_df, date(2022, 5, 1)).collect() == [
        (1, 1, True, 0.5)
    ]


def test_active_users_are_estimated_within_five_percent(spark, any_data_dir):
    periods_sql = (
        "unnest([strftime(creationdate, '%Y-%m'), strftime(creationdate, '%Y'), 'all'])"
    )
    exact_counts = fetch_sql_rows(
        any_data_dir,
        f"""SELECT period, count(*), count(DISTINCT user_id)
        FROM (SELECT user_id, {periods_sql} AS period FROM ({ALL_EVENTS})) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(scoring.approx_active_users(spark, any_data_dir).collect())
    for (period, event_count, user_count), estimate in zip(
        exact_counts, estimates, strict=True
    ):
        assert estimate == (
            period,
            event_count,
            pytest.approx(user_count, abs=0.05 * user_count + 2),
        )
