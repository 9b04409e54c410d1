"""DuckDB reference queries for the tiering and segment jobs."""

from forumlake.plans.shared_sql import union

_FROM_ACCEPTED_QUESTIONS = "FROM posts WHERE posttypeid = 1 AND acceptedanswerid > 0"

COHORT = f"""
    SELECT DISTINCT 0 AS cohort_year, acceptedanswerid AS answerid {_FROM_ACCEPTED_QUESTIONS}
    AND creationdate BETWEEN '2021-06-05 06:39:59.28' AND '2022-06-05 06:39:59.28'
"""


def build_tier_expr(
    metric: str, partition_by: str, middle_pct: int, high_pct: int
) -> str:
    """Build a CASE expression that assigns a percentile tier within each partition.

    A value is at or above the p-th percentile if and only if at least p% of the values in its
    partition are less than or equal to it.
    """
    scaled_cume_count = (
        f"count(*) OVER (PARTITION BY {partition_by} ORDER BY {metric}) * 100"
    )
    total_count = f"count(*) OVER (PARTITION BY {partition_by})"
    return f"""CASE WHEN {scaled_cume_count} >= {high_pct} * {total_count} THEN 'high'
        WHEN {scaled_cume_count} >= {middle_pct} * {total_count} THEN 'middle' ELSE 'low' END"""


def _build_tiered_answers_sql(answers_sql: str) -> str:
    return f"""
    SELECT *, {build_tier_expr("votes_cnt", "cohort_year", 60, 90)} AS vote_tier,
        {build_tier_expr("comments_cnt", "cohort_year", 80, 93)} AS comment_tier
    FROM (
        SELECT *, (SELECT count(*) FROM votes WHERE postid = answerid) AS votes_cnt,
            (SELECT count(*) FROM postcomments WHERE postid = answerid) AS comments_cnt
        FROM ({answers_sql})
    )"""


ENGAGEMENT_TIERS = f"""
SELECT answerid, votes_cnt, comments_cnt, vote_tier || '_vote_tier' AS votes_sub_seg,
    replace(comment_tier, 'middle', 'moderate') || '_engagement' AS comments_sub_seg
FROM ({_build_tiered_answers_sql(COHORT)})
"""

_YEARLY_ANSWERS = f"""
    SELECT DISTINCT year(creationdate)::INTEGER AS cohort_year, acceptedanswerid AS answerid
    {_FROM_ACCEPTED_QUESTIONS}
"""

YEARLY_TIER_TOTALS = f"""
SELECT cohort_year, vote_tier, comment_tier, count(*) AS answers,
    sum(votes_cnt)::BIGINT AS votes_sum, sum(comments_cnt)::BIGINT AS comments_sum
FROM ({_build_tiered_answers_sql(_YEARLY_ANSWERS)}) GROUP BY ALL
"""

_SORTED_METRICS = union(
    f"SELECT '{name}' AS metric, count({expr}) AS n, list_sort(list({expr})) AS sorted FROM posts"
    for name, expr in (
        ("score", "score::BIGINT"),
        ("viewcount", "viewcount::BIGINT"),
        ("lifetime_us", "epoch_us(lastactivitydate) - epoch_us(creationdate)"),
    )
)

PERCENTILE_CUTS = f"""
SELECT metric, pct, n, sorted[greatest((pct * n + 99) // 100, 1)] AS cut
FROM (SELECT *, unnest([0, 60, 80, 90, 93, 100]) AS pct FROM ({_SORTED_METRICS}))
"""

_ENGAGEMENT_SETS = f"""
    SELECT segment, coalesce(list(answerid) FILTER (answerid IS NOT NULL), []) AS members
    FROM (VALUES
        ('seg1', 'high/%'), ('seg2', 'low/%'), ('seg3', 'middle/%'),
        ('seg4', '%/high'), ('seg5', '%/low'), ('seg6', '%/middle'),
        ('seg7', 'high/high'), ('seg8', 'low/high'), ('seg9', 'middle/middle'),
        ('seg10', 'low/middle'), ('seg11', 'low/low'), ('seg12', 'high/low')
    ) s(segment, tiers)
    LEFT JOIN ({_build_tiered_answers_sql(COHORT)}) ON comment_tier || '/' || vote_tier LIKE tiers GROUP BY segment
"""


def _build_set_counts_sql(sets_sql: str) -> str:
    """Build a brute-force query for pairwise intersection, union and difference counts."""
    return f"""
    WITH sets AS ({sets_sql})
    SELECT a.segment AS segment_a, b.segment AS segment_b,
        len(list_intersect(a.members, b.members)) AS intersect_cnt,
        len(list_distinct(a.members || b.members)) AS union_cnt,
        union_cnt - len(b.members) AS minus_cnt
    FROM sets a, sets b"""


def _pivot_segment_columns(value_expr: str, pivot_column: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER ({pivot_column} = 'seg{n}') AS seg{n}"
        for n in range(1, 13)
    )


SEGMENT_SIZES = f"SELECT {_pivot_segment_columns('len(members)', 'segment')} FROM ({_ENGAGEMENT_SETS})"

SEGMENT_MATRICES = union(
    f"""SELECT '{operation}' AS operation, segment_a AS segment,
        {_pivot_segment_columns(operation + "_cnt", "segment_b")}
    FROM ({_build_set_counts_sql(_ENGAGEMENT_SETS)}) GROUP BY segment_a"""
    for operation in ("intersect", "union", "minus")
)

SEGMENT_RELATIONS = f"""
SELECT segment_a, segment_b, intersect_cnt + minus_cnt AS size_a, union_cnt - minus_cnt AS size_b,
    intersect_cnt,
    CASE WHEN size_a * size_b = 0 THEN 'empty'
        WHEN intersect_cnt = union_cnt THEN 'equal'
        WHEN size_b = union_cnt THEN 'contained'
        WHEN size_a = union_cnt THEN 'contains'
        WHEN intersect_cnt = 0 THEN 'disjoint'
        ELSE 'overlapping' END AS relation
FROM ({_build_set_counts_sql(_ENGAGEMENT_SETS)})
"""

_OWNER_CONDITIONS = {
    "question": "posttypeid = 1",
    "liked": "score > 0",
    "viewed": "viewcount >= 1000",
    "solved": "acceptedanswerid > 0",
    "discussed": "commentcount > 0",
    "revisited": "lastactivitydate > creationdate",
}

OWNER_SEGMENT_PAIRS = union(
    f"""SELECT '{name_a}' AS segment_a, '{name_b}' AS segment_b,
        count(DISTINCT owneruserid) FILTER ({condition_a} AND {condition_b}) AS intersect_cnt,
        count(DISTINCT owneruserid) FILTER ({condition_a} OR {condition_b}) AS union_cnt,
        count(DISTINCT owneruserid) FILTER ({condition_a} AND NOT {condition_b}) AS minus_cnt FROM posts"""
    for name_a, condition_a in _OWNER_CONDITIONS.items()
    for name_b, condition_b in _OWNER_CONDITIONS.items()
)

BADGE_MATRIX = _build_set_counts_sql("""
    SELECT name AS segment, list(DISTINCT userid) AS members FROM badges
    WHERE name IS NOT NULL AND userid IS NOT NULL GROUP BY name
""")

TAG_OVERLAPS = """
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM (
        SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag
        FROM posts WHERE posttypeid = 1
    )
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS intersect_cnt,
    a.size + b.size - count(*) AS union_cnt, a.size - count(*) AS minus_cnt
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag <> b.tag GROUP BY a.tag, b.tag, a.size, b.size
"""
