"""Every job expressible in SQL returns the same columns, types and rows as its reference query."""

import pytest

from forumlake.plans import (
    archive,
    archive_sql,
    erasure,
    erasure_sql,
    integrity,
    integrity_sql,
    layouts,
    layouts_sql,
    loading,
    loading_sql,
    plan_logs,
    plan_logs_sql,
    recency,
    recency_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    timelines,
    timelines_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    loading.post_feed_load: loading_sql.VALIDATED_DELIVERIES,
    loading.assign_post_ids: loading_sql.NEW_POST_IDS,
    loading.posts_merge_feed: loading_sql.MERGED_POSTS,
    integrity.key_violations: integrity_sql.KEY_VIOLATIONS,
    integrity.foreign_key_orphans: integrity_sql.ORPHANS,
    integrity.delete_blockers: integrity_sql.DELETE_BLOCKERS,
    integrity.foreign_key_repair: integrity_sql.ROWS_REMOVED_BY_REPAIR,
    erasure.erase_user: erasure_sql.USER_ERASURE_STEPS,
    erasure.erase_users_bulk: erasure_sql.SURVIVING_ROWS,
    erasure.erasure_manifest: erasure_sql.CASCADE_ROWS,
    erasure.erasure_dry_run_per_user: erasure_sql.REMOVALS_PER_USER,
    erasure.erasure_leftover_references: erasure_sql.DANGLING_REFERENCES,
    erasure.erasure_thread_closure: erasure_sql.ERASED_THREADS,
    erasure.erasure_declared_graph: erasure_sql.REGION_ERASURE_STEPS,
    erasure.erasure_owner_filter: erasure_sql.OWNER_FILTER_OUTCOMES,
    archive.era_counts: archive_sql.ERA_COUNTS,
    archive.archive_build: archive_sql.ARCHIVE_SUMMARY,
    archive.archive_append_unique: archive_sql.APPENDED_LOADS,
    archive.archive_roll_forward: archive_sql.ROLLED_ARCHIVE,
    archive.archive_merge_feed: archive_sql.MOVED_ROWS,
    archive.archive_erase_users: archive_sql.ARCHIVE_ERASURE_COUNTS,
    archive.archive_offload_era: archive_sql.OFFLOAD_COUNTS,
    archive.archive_cross_era_references: archive_sql.CROSS_ERA_REFERENCES,
    archive.retention_delete_era: archive_sql.RETENTION_STEPS,
    archive.retention_drop_era: archive_sql.ROWS_AFTER_DROP,
    archive.retention_drop_vs_delete: archive_sql.RETENTION_DISAGREEMENTS,
    layouts.history_type_distribution: layouts_sql.TYPE_DISTRIBUTION,
    layouts.history_major_minor_counts: layouts_sql.MAJOR_MINOR_COUNTS,
    layouts.posts_range_counts: layouts_sql.RANGE_COUNTS,
    layouts.posts_leaf_advice: layouts_sql.RECOMMENDED_LEAF_COUNTS,
    layouts.history_layout_build: layouts_sql.HISTORY_PARTITION_STATS,
    layouts.history_layout_read: layouts_sql.HISTORY_OF_ONE_TYPE,
    layouts.posts_layout_read: layouts_sql.POSTS_OF_TOP_OWNER,
    recency.latest_activity_exact: recency_sql.LATEST_ACTIVITY,
    recency.latest_activity_by_newest_post: recency_sql.ACTIVITY_OF_NEWEST_POST,
    recency.latest_activity_bounded: recency_sql.BOUNDED_LATEST_ACTIVITY,
    recency.latest_version_per_post: recency_sql.LATEST_VERSIONS,
    recency.backfill_bound_audit: recency_sql.LOOKBACK_AUDIT,
    segments.engagement_tiers: segments_sql.ENGAGEMENT_TIERS,
    segments.engagement_tiers_by_year: segments_sql.YEARLY_TIER_TOTALS,
    segments.percentile_cuts: segments_sql.PERCENTILE_CUTS,
    segments.segment_sizes: segments_sql.SEGMENT_SIZES,
    segments.segment_matrices: segments_sql.SEGMENT_MATRICES,
    segments.segment_relations: segments_sql.SEGMENT_RELATIONS,
    segments.segment_pairs_three_valued: segments_sql.OWNER_SEGMENT_PAIRS,
    segments.badge_segment_matrix: segments_sql.BADGE_MATRIX,
    segments.tag_segment_overlaps: segments_sql.TAG_OVERLAPS,
    timelines.reopened_family_history: timelines_sql.REOPENED_HISTORY,
    timelines.reopened_family_events: timelines_sql.RANKED_REOPENED_EVENTS,
    timelines.reopened_timeline: timelines_sql.REOPENED_TIMELINE,
    timelines.family_milestones_latest: timelines_sql.LATEST_MILESTONES,
    timelines.family_milestones_forked: timelines_sql.FORKED_MILESTONES,
    timelines.close_reopen_cycles: timelines_sql.CLOSED_INTERVALS,
    timelines.family_batch_members: timelines_sql.BATCH_MEMBERS,
    timelines.family_batches: timelines_sql.FAMILY_BATCHES,
    timelines.largest_family_batches: timelines_sql.LARGEST_BATCHES,
    timelines.largest_family_batch_members: timelines_sql.LARGEST_BATCH_MEMBERS,
    timelines.batch_ranked_history: timelines_sql.RANKED_BATCH_HISTORY,
    plan_logs.plan_nodes: plan_logs_sql.PLAN_NODES,
    plan_logs.sort_size_report: plan_logs_sql.SORT_SIZES,
    plan_logs.sort_outcome_report: plan_logs_sql.SORT_OUTCOMES,
    plan_logs.spill_boundary_per_run: plan_logs_sql.SPILL_BOUNDARIES,
    plan_logs.plan_shape_changes: plan_logs_sql.SHAPE_CHANGES,
    scoring.activity_events: scoring_sql.WEIGHTED_EVENTS,
    scoring.score_window: scoring_sql.YEAR_SCORE_ROWS,
    scoring.scores_incremental: scoring_sql.INCREMENTAL_SCORE_ROWS,
    scoring.scores_window_calendar: scoring_sql.HALF_YEAR_SCORE_ROWS,
    scoring.score_tail: scoring_sql.LAST_STORED_ROWS,
    scoring.scores_daily_snapshot: scoring_sql.DAILY_SCORES,
    scoring.scores_all_time: scoring_sql.ALL_TIME_STANDINGS,
    scoring.idle_streaks: scoring_sql.IDLE_STREAKS,
    scoring.score_monthly_leaders: scoring_sql.MONTHLY_LEADERBOARD,
    scoring.score_tier_transitions: scoring_sql.TIER_TRANSITIONS,
    scoring.scores_after_erasure: scoring_sql.TOTALS_CHANGED_BY_ERASURE,
    streams.stream_scores: scoring_sql.YEAR_SCORE_ROWS,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_answer_engagement: streams_sql.ANSWER_ENGAGEMENT,
    streams.stream_latest_versions: streams_sql.CURRENT_VERSIONS,
    streams.stream_reopened_families: streams_sql.REOPENED_FAMILIES,
    streams.stream_spill_monitor: plan_logs_sql.DAILY_SPILL_COUNTS,
    streams.stream_history_layout: layouts_sql.PARTITIONED_HISTORY,
    streams.stream_archive_children: streams_sql.CHILD_STATUSES,
}

# The main job of each area, which is also tested on realistic sample data.
MAIN_JOBS = [
    loading.post_feed_load,
    integrity.foreign_key_orphans,
    erasure.erase_user,
    archive.archive_build,
    layouts.history_layout_read,
    recency.latest_activity_bounded,
    segments.segment_matrices,
    timelines.reopened_timeline,
    timelines.batch_ranked_history,
    plan_logs.sort_outcome_report,
    scoring.scores_incremental,
    streams.stream_reopened_families,
]

# Jobs that emit a fixed set of report rows or have a separate code path for empty input.
EMPTY_INPUT_JOBS = [
    archive.archive_build,
    archive.archive_append_unique,
    archive.archive_roll_forward,
    erasure.erase_user,
    layouts.history_layout_build,
    layouts.history_major_minor_counts,
    layouts.posts_layout_read,
    recency.latest_activity_bounded,
    recency.latest_activity_by_newest_post,
    scoring.score_tier_transitions,
    segments.percentile_cuts,
    segments.segment_relations,
    streams.stream_scores,
    timelines.largest_family_batches,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(REFERENCE_SQL)
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_data(spark, job, awkward_dir):
    assert_matches_sql(job(spark, awkward_dir), REFERENCE_SQL[job], awkward_dir)


@parametrize_jobs(MAIN_JOBS)
def test_matches_sql_on_sample_data(spark, job, sample_dir):
    assert_matches_sql(job(spark, sample_dir), REFERENCE_SQL[job], sample_dir)


@parametrize_jobs(EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_SQL[job], empty_dir)
