"""DuckDB reference queries for the expected output of the key audit and repair jobs."""

from forumlake.plans.shared_sql import (
    ALL_ROWS,
    DORMANT_USERS,
    EXPIRED_POSTS,
    POST_FK_COLUMNS,
    USER_FK_COLUMNS,
    build_era_expr,
    union,
)

_REFERENCES = union(
    f"""SELECT '{table}' AS table_name, id, '{column}' AS via, '{parent}' AS parent_table,
        {column} AS parent_id FROM {table} WHERE {column} IS NOT NULL"""
    for parent, fk_columns in (("users", USER_FK_COLUMNS), ("posts", POST_FK_COLUMNS))
    for table, column in fk_columns
)

KEY_VIOLATIONS = f"""
SELECT 'feed_id' AS check_name, id, NULL AS era, NULL AS creationdate,
    NULL AS posthistorytypeid, count(*) AS cnt
FROM post_feed GROUP BY id HAVING cnt > 1 OR id IS NULL
UNION ALL
SELECT 'feed_id_per_era', id, {build_era_expr("lastactivitydate")} AS era, NULL, NULL, count(*) AS cnt
FROM post_feed WHERE era IS NOT NULL GROUP BY id, era HAVING cnt > 1 OR id IS NULL
UNION ALL
SELECT 'history_key', id, NULL, creationdate, posthistorytypeid, count(*) AS cnt
FROM posthistory GROUP BY id, creationdate, posthistorytypeid
HAVING cnt > 1 OR creationdate IS NULL OR posthistorytypeid IS NULL
"""

ORPHANS = f"""
SELECT table_name, id, via, parent_table, parent_id AS missing_id
FROM ({_REFERENCES}) l ANTI JOIN ({ALL_ROWS}) r ON r.table_name = parent_table AND r.id = parent_id
"""

DELETE_BLOCKERS = f"""
SELECT parent_table, parent_id, table_name, via, count(*) AS blocking_rows, min(id) AS first_id
FROM ({_REFERENCES})
WHERE parent_table = 'users' AND parent_id IN ({DORMANT_USERS})
    OR parent_table = 'posts' AND parent_id IN ({EXPIRED_POSTS})
GROUP BY ALL
"""

ROWS_REMOVED_BY_REPAIR = f"""
WITH RECURSIVE links AS (
    SELECT * FROM (
        {_REFERENCES}
        UNION ALL SELECT 'posts', id, 'parentid', 'posts', parentid FROM posts WHERE parentid > 0
    )
), broken AS (
    SELECT table_name, id, 1 AS round_no, via, []::BIGINT[] AS above
    FROM links ANTI JOIN ({ALL_ROWS}) r ON r.table_name = parent_table AND r.id = parent_id
    UNION ALL
    SELECT l.table_name, l.id, b.round_no + 1, l.via, list_append(b.above, b.id)
    FROM broken b JOIN links l ON l.parent_table = b.table_name AND l.parent_id = b.id
    WHERE NOT list_contains(b.above, b.id)
)
SELECT table_name, id, round_no, via FROM broken
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY round_no, via) = 1
"""
