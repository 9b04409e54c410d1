"""DuckDB reference queries for the latest-value lookup jobs."""

LATEST_ACTIVITY = "SELECT max(lastactivitydate) AS lastactivitydate FROM posts"

ACTIVITY_OF_NEWEST_POST = """
SELECT creationdate, lastactivitydate FROM posts
ORDER BY creationdate DESC, lastactivitydate DESC NULLS FIRST LIMIT 1
"""

BOUNDED_LATEST_ACTIVITY = """
WITH bound AS (SELECT max(creationdate) - INTERVAL 1 YEAR FROM posts)
SELECT (FROM bound) AS lower_bound, count(*) AS candidate_count,
    max(lastactivitydate) AS lastactivitydate
FROM posts WHERE creationdate > (FROM bound)
"""

LATEST_VERSIONS = """
SELECT id, feedid, creationdate, lastactivitydate, title FROM post_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY creationdate DESC NULLS FIRST, lastactivitydate DESC NULLS FIRST, feedid DESC
) = 1
"""

LOOKBACK_AUDIT = """
WITH owned AS (
    SELECT *, max(creationdate) OVER (PARTITION BY owneruserid) AS newest
    FROM posts WHERE owneruserid > 0
)
SELECT owneruserid, max(lastactivitydate) AS exact_max,
    first(lastactivitydate ORDER BY creationdate DESC, lastactivitydate DESC NULLS FIRST)
        AS by_newest,
    max(lastactivitydate) FILTER (creationdate > newest - INTERVAL 1 YEAR) AS bounded_max,
    first(newest::DATE - creationdate::DATE ORDER BY lastactivitydate DESC, creationdate DESC)
        FILTER (lastactivitydate IS NOT NULL)::INTEGER AS lookback_days
FROM owned GROUP BY owneruserid
"""
