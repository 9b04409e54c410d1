"""DuckDB reference queries for the expected output of the archive and retention jobs."""

from forumlake.plans.shared_sql import (
    ALL_ROWS,
    DORMANT_USERS,
    ERA_NAMES,
    EXPIRED_POSTS,
    build_null_safe_in,
    build_era_expr,
    build_step_report_sql,
)

_PARTITIONED_TABLES = (
    "unnest(['posts', 'postcomments', 'votes', 'postlinks', 'tags']) t(table_name)"
)

_ROWS_WITH_ERA = f"""
    SELECT r.*, p.lastactivitydate AS activity_time,
        CASE WHEN table_name IN ('users', 'badges') THEN 'all'
            ELSE {build_era_expr("p.lastactivitydate")} END AS era
    FROM ({ALL_ROWS}) r LEFT JOIN posts p ON r.post = p.id
"""

_IS_DELETED = f"({build_null_safe_in('post', EXPIRED_POSTS)} OR {build_null_safe_in('other_post', EXPIRED_POSTS)})"


def _report_lines(era_names: str) -> str:
    return f"""
        SELECT table_name, unnest([{era_names}]) AS era FROM {_PARTITIONED_TABLES}
        UNION ALL VALUES ('users', 'all'), ('badges', 'all')"""


ERA_COUNTS = f"""
SELECT coalesce(replace({build_era_expr("lastactivitydate")}, 'to', '–'), 'Other') AS era, count(*) AS cnt
FROM posts WHERE lastactivitydate IS NOT NULL GROUP BY ALL
"""

ARCHIVE_SUMMARY = f"""
SELECT l.table_name, l.era, count(id) AS row_count, max(id) AS max_id,
    max(activity_time) FILTER (p.era IS NOT NULL) AS last_activity
FROM ({_report_lines(ERA_NAMES + ", 'none'")}) l
LEFT JOIN ({_ROWS_WITH_ERA}) p ON p.table_name = l.table_name AND coalesce(p.era, 'none') = l.era
GROUP BY ALL
"""

APPENDED_LOADS = f"""
WITH RECURSIVE loads AS (
    SELECT loaddate, row_number() OVER (ORDER BY loaddate) AS load_no, count(*) AS offered,
        coalesce(list(id) FILTER (id IS NOT NULL AND {build_era_expr("lastactivitydate")} IS NOT NULL), [])
            AS ids
    FROM post_feed GROUP BY loaddate
), archives AS (
    SELECT 0::BIGINT AS load_no, coalesce(list(id), []) AS stored FROM posts
    WHERE {build_era_expr("lastactivitydate")} IS NOT NULL
    UNION ALL
    SELECT l.load_no,
        CASE WHEN list_unique(stored || ids) = len(stored || ids) THEN stored || ids ELSE stored END
    FROM archives a JOIN loads l ON l.load_no = a.load_no + 1
)
SELECT loaddate, offered, offered - len(ids) AS set_aside,
    (SELECT count(*) FROM (SELECT id FROM unnest(ids) u(id) GROUP BY id HAVING count(*) > 1))
        AS ids_repeated,
    len(list_intersect(ids, earlier.stored)) AS ids_present,
    len(later.stored) = len(earlier.stored) + len(ids) AS accepted,
    len(later.stored) AS archive_rows
FROM loads l
JOIN archives earlier ON earlier.load_no = l.load_no - 1
JOIN archives later ON later.load_no = l.load_no
"""

MOVED_ROWS = f"""
SELECT table_name, r.id, era AS old_era, {build_era_expr("f.latest")} AS new_era, f.latest AS activity_time
FROM ({_ROWS_WITH_ERA}) r JOIN (
    SELECT id, max(lastactivitydate) AS latest FROM post_feed
    WHERE {build_era_expr("lastactivitydate")} IS NOT NULL GROUP BY id
) f ON f.id = r.post
WHERE era IS NOT NULL AND f.latest > r.activity_time
"""

ARCHIVE_ERASURE_COUNTS = f"""
WITH archived AS (SELECT * FROM ({_ROWS_WITH_ERA}) WHERE era IS NOT NULL),
erased_posts AS (
    SELECT id FROM archived WHERE table_name = 'posts' AND user_id IN ({DORMANT_USERS})
), marked AS (
    SELECT *, {build_null_safe_in("user_id", DORMANT_USERS)} OR {build_null_safe_in("post", "FROM erased_posts")}
        OR {build_null_safe_in("other_post", "FROM erased_posts")} AS goes
    FROM archived
)
SELECT table_name, era, count(id) AS rows_before, count(id) FILTER (goes) AS removed,
    count(id) FILTER (NOT goes) AS rows_after
FROM ({_report_lines(ERA_NAMES)}) LEFT JOIN marked USING (table_name, era) GROUP BY ALL
"""

OFFLOAD_COUNTS = f"""
SELECT table_name, count(id) AS live_before, count(id) FILTER (is_archived) AS archived,
    count(id) FILTER (is_deleted) AS deleted,
    count(id) FILTER (is_deleted AND NOT is_archived) AS deleted_unarchived,
    count(id) FILTER (NOT is_deleted) AS live_after
FROM {_PARTITIONED_TABLES} LEFT JOIN (
    SELECT *, {build_null_safe_in("post", EXPIRED_POSTS)} AS is_archived, {_IS_DELETED} AS is_deleted
    FROM ({ALL_ROWS})
) USING (table_name) GROUP BY ALL
"""

CROSS_ERA_REFERENCES = f"""
WITH placed AS ({_ROWS_WITH_ERA}), links AS (
    SELECT 'postlinks' AS table_name, id, 'relatedpostid' AS via, relatedpostid AS target_id
    FROM postlinks
    UNION ALL SELECT 'tags', id, 'excerptpostid', excerptpostid FROM tags
    UNION ALL SELECT 'posts', id, 'parentid', parentid FROM posts
    UNION ALL SELECT 'posts', id, 'acceptedanswerid', acceptedanswerid FROM posts
)
SELECT l.table_name, l.id, via, own.era, target_id, target.era AS target_era
FROM links l JOIN placed own USING (table_name, id)
LEFT JOIN placed target ON target.table_name = 'posts' AND target.id = target_id
WHERE target_id > 0 AND own.era IS NOT NULL AND own.era IS DISTINCT FROM target.era
"""

RETENTION_STEPS = "SELECT * EXCLUDE (level) FROM ({})".format(
    build_step_report_sql(
        [
            *(
                (1, table, column, build_null_safe_in(column, EXPIRED_POSTS))
                for table, column in (
                    ("postcomments", "postid"),
                    ("votes", "postid"),
                    ("postlinks", "postid"),
                    ("postlinks", "relatedpostid"),
                    ("tags", "wikipostid"),
                    ("tags", "excerptpostid"),
                )
            ),
            (0, "posts", "lastactivitydate", build_null_safe_in("id", EXPIRED_POSTS)),
        ],
        "level",
    )
)

ROWS_AFTER_DROP = f"""
SELECT table_name, id, era, activity_time FROM ({_ROWS_WITH_ERA}) WHERE era NOT IN ('all', '2005to2010')
"""

RETENTION_DISAGREEMENTS = f"""
SELECT table_name, id, CASE WHEN {_IS_DELETED} THEN 'drop' ELSE 'delete' END AS kept_by, era
FROM ({_ROWS_WITH_ERA})
WHERE era IS DISTINCT FROM 'all' AND {_IS_DELETED} = coalesce(era <> '2005to2010', false)
"""

ROLLED_ARCHIVE = f"""
WITH moves AS (
    SELECT table_name, id, coalesce(era, 'none') AS old_era,
        CASE WHEN year(activity_time) BETWEEN 2025 AND 2029 THEN '2025to2030'
            ELSE nullif(old_era, '2005to2010') END AS new_era
    FROM ({_ROWS_WITH_ERA})
)
SELECT table_name, era, count(id) FILTER (old_era = era) AS rows_before,
    count(id) FILTER (new_era = era) AS rows_after, max(id) FILTER (new_era = era) AS max_id
FROM (SELECT table_name, unnest([{ERA_NAMES}, '2025to2030', 'none']) AS era FROM {_PARTITIONED_TABLES})
LEFT JOIN moves USING (table_name)
GROUP BY ALL
"""
