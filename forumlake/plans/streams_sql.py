"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from forumlake.plans.segments_sql import COHORT
from forumlake.plans.shared_sql import FAMILY_ID_EXPR, build_era_expr

_REACTIONS = """
    SELECT userid, postid, creationdate, true AS is_comment FROM postcomments
    UNION ALL SELECT userid, postid, creationdate, false FROM votes
"""

DAILY_ACTIVITY = f"""
SELECT userid AS user_id, creationdate::DATE AS activity_day,
    count(*) FILTER (is_comment) AS comments_cnt, count(*) FILTER (NOT is_comment) AS votes_cnt,
    2 * comments_cnt + votes_cnt AS points, min(creationdate) AS first_time
FROM ({_REACTIONS}) WHERE userid > 0 AND postid > 0 AND creationdate IS NOT NULL
GROUP BY user_id, activity_day
"""

ANSWER_ENGAGEMENT = f"""
SELECT answerid, count(*) FILTER (NOT is_comment) AS votes_cnt,
    count(*) FILTER (is_comment) AS comments_cnt, max(creationdate) AS last_time
FROM ({COHORT}) LEFT JOIN ({_REACTIONS}) ON postid = answerid GROUP BY answerid
"""

CURRENT_VERSIONS = """
SELECT id, feedid, lastactivitydate, owneruserid, title,
    count(DISTINCT feedid) OVER (PARTITION BY id) AS versions
FROM post_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastactivitydate DESC NULLS LAST, feedid DESC
) = 1
"""

REOPENED_FAMILIES = f"""
SELECT {FAMILY_ID_EXPR} AS parentid,
    min(h.creationdate) FILTER (posthistorytypeid IN (1, 2, 3)) AS started_at,
    count(DISTINCT h.id) FILTER (posthistorytypeid = 10) AS closes,
    count(DISTINCT h.id) FILTER (posthistorytypeid = 11) AS reopens,
    max(h.creationdate) FILTER (posthistorytypeid = 11) AS last_reopened_at,
    last(posthistorytypeid = 10 ORDER BY h.creationdate, h.id)
        FILTER (posthistorytypeid IN (10, 11)) AS is_closed
FROM posthistory h JOIN posts p ON p.id = h.postid WHERE h.creationdate IS NOT NULL
GROUP BY ALL HAVING reopens > 0
"""

CHILD_STATUSES = f"""
SELECT table_name, c.id,
    CASE WHEN p.id IS NULL THEN 'no_post'
        WHEN {build_era_expr("lastactivitydate")} IS NULL THEN 'no_era'
        WHEN userid IS NOT NULL AND u.id IS NULL THEN 'no_user'
        ELSE 'archived' END AS status,
    CASE WHEN status = 'archived' THEN {build_era_expr("lastactivitydate")} END AS era,
    CASE WHEN status = 'archived' THEN lastactivitydate END AS posts_lastactivitydate
FROM (
    SELECT 'postcomments' AS table_name, id, postid, userid FROM postcomments
    UNION ALL SELECT 'votes', id, postid, userid FROM votes
) c LEFT JOIN posts p ON p.id = c.postid LEFT JOIN users u ON u.id = c.userid
"""
