"""DuckDB reference queries for the expected output of the partition layout jobs."""

from forumlake.plans.shared_sql import ERA_NAMES, build_era_expr

_LEAF_EXPR = "CASE WHEN posthistorytypeid IN (1, 2, 3, 5) THEN posthistorytypeid::VARCHAR ELSE 'def' END"

TYPE_DISTRIBUTION = """
SELECT posthistorytypeid, count(*) AS cnt, count(*) / (SELECT count(*) FROM posthistory) AS share
FROM posthistory GROUP BY posthistorytypeid
"""

MAJOR_MINOR_COUNTS = """
SELECT posthistorytypeid::VARCHAR AS type_label, count(*) AS cnt
FROM posthistory WHERE posthistorytypeid IN (1, 2, 3, 5) GROUP BY ALL
UNION ALL SELECT 'def', count(*) FROM posthistory WHERE posthistorytypeid NOT IN (1, 2, 3, 5)
"""

RANGE_COUNTS = """
SELECT make_timestamp(first_year, 1, 1, 0, 0, 0) AS strt_rng, count(id) AS cnt
FROM range(2005, 2025, 5) r(first_year)
LEFT JOIN posts ON year(creationdate) // 5 * 5 = first_year GROUP BY ALL
"""

RECOMMENDED_LEAF_COUNTS = f"""
SELECT *, greatest((cnt + 1999999) // 2000000, 2)::INTEGER AS leaf_count
FROM ({RANGE_COUNTS})
"""

PARTITIONED_HISTORY = f"""
SELECT DISTINCT id, postid, creationdate, {build_era_expr("creationdate")} AS era, {_LEAF_EXPR} AS leaf
FROM posthistory WHERE era IS NOT NULL
"""

HISTORY_PARTITION_STATS = f"""
SELECT era, leaf, count(id) AS row_count,
    min(creationdate) AS first_time, max(creationdate) AS last_time
FROM (SELECT era, unnest(['1', '2', '3', '5', 'def']) AS leaf FROM unnest([{ERA_NAMES}]) e(era))
LEFT JOIN ({PARTITIONED_HISTORY}) USING (era, leaf) GROUP BY ALL
"""

HISTORY_OF_ONE_TYPE = """
SELECT DISTINCT * FROM posthistory
WHERE year(creationdate) BETWEEN 2010 AND 2014 AND posthistorytypeid = 2
"""

POSTS_OF_TOP_OWNER = """
SELECT * FROM posts WHERE year(creationdate) BETWEEN 2010 AND 2014 AND owneruserid = (
    SELECT owneruserid FROM posts WHERE owneruserid > 0
    GROUP BY owneruserid ORDER BY count(*) DESC, owneruserid LIMIT 1
)
"""

_DERIVED_ERA_EXPR = (
    "(year(creationdate) // 5 * 5) || 'to' || (year(creationdate) // 5 * 5 + 5) AS era"
)

# Covers every column except owner_leaf, which is derived from a hash.
PROFILED_PARTITION_ASSIGNMENTS = f"""
WITH history AS (
    SELECT id, {_DERIVED_ERA_EXPR},
        if(10 * count(*) OVER (PARTITION BY posthistorytypeid) >= count(*) OVER (),
            posthistorytypeid, NULL) AS major
    FROM (SELECT DISTINCT * FROM posthistory WHERE creationdate IS NOT NULL)
)
SELECT 'posthistory' AS table_name, id, era,
    (SELECT count(DISTINCT major) + 1 FROM history)::INTEGER AS leaf_count,
    coalesce(major::VARCHAR, 'def') AS type_leaf
FROM history
UNION ALL
SELECT 'posts', id, era,
    greatest(ceil(27 * count(*) OVER (PARTITION BY era) / count(*) OVER ()), 2)::INTEGER, NULL
FROM (SELECT id, {_DERIVED_ERA_EXPR} FROM posts WHERE creationdate IS NOT NULL)
"""
