"""DuckDB reference queries for the timeline and batch jobs. Milestones use recursive CTEs."""

from forumlake.plans.shared_sql import FAMILY_ID_EXPR


def _build_family_events_sql(history_table: str) -> str:
    return f"""
    SELECT {FAMILY_ID_EXPR} AS parentid, h.id AS history_id, h.creationdate, postid, posthistorytypeid,
        posttypeid, owneruserid
    FROM {history_table} h JOIN posts p ON p.id = h.postid"""


def _build_ranked_events_sql(events_sql: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (PARTITION BY parentid ORDER BY creationdate NULLS LAST) AS grp
    FROM ({events_sql}) QUALIFY bool_or(posthistorytypeid IN (1, 2, 3)) OVER (PARTITION BY parentid)"""


_DATED_HISTORY = "(SELECT DISTINCT * FROM posthistory WHERE creationdate IS NOT NULL)"

_EVENT_FLAG_COLUMNS = """
    (creationdate + INTERVAL 12 HOUR)::DATE AS day,
    coalesce(posttypeid = 1 AND posthistorytypeid IN (1, 2, 3), false) AS starts,
    coalesce(posttypeid = 1 AND posthistorytypeid IN (1, 2, 3, 10, 11), false) AS resets
"""

REOPENED_HISTORY = f"""
SELECT * FROM ({_build_family_events_sql("posthistory")})
QUALIFY bool_or(posthistorytypeid = 11) OVER (PARTITION BY parentid)
"""

RANKED_REOPENED_EVENTS = _build_ranked_events_sql(REOPENED_HISTORY)

REOPENED_TIMELINE = f"""
WITH RECURSIVE events AS MATERIALIZED (SELECT *, {_EVENT_FLAG_COLUMNS} FROM ({RANKED_REOPENED_EVENTS})),
passed_on AS (
    SELECT DISTINCT parentid, grp + 1 AS grp, day AS since FROM events WHERE grp = 1
    UNION
    SELECT parentid, grp + 1, CASE WHEN resets OR day - since >= 90 THEN day ELSE since END
    FROM passed_on JOIN events USING (parentid, grp)
), shown AS (
    SELECT parentid, creationdate, postid, posthistorytypeid FROM events WHERE grp = 1 AND starts
    UNION ALL
    SELECT DISTINCT parentid, creationdate, postid, posthistorytypeid
    FROM events JOIN passed_on USING (parentid, grp) WHERE resets OR day - since >= 90
)
SELECT s.parentid, s.creationdate, postid, title, owneruserid, body, tags, posthistorytypeid,
    posttypeid, h.type AS posthistorytype, t.type AS posttype
FROM shown s JOIN posts p ON p.id = postid
JOIN posthistorytypes h ON h.id = posthistorytypeid JOIN posttypes t ON t.id = posttypeid
"""

LATEST_MILESTONES = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, {_EVENT_FLAG_COLUMNS} FROM ({_build_ranked_events_sql(_build_family_events_sql(_DATED_HISTORY))})
), instants AS MATERIALIZED (
    SELECT parentid, grp, day, bool_or(resets) AS resets FROM events GROUP BY ALL
), passed_on AS (
    SELECT parentid, grp + 1 AS grp, day AS since FROM instants WHERE grp = 1
    UNION ALL
    SELECT parentid, grp + 1, CASE WHEN resets OR day - since >= 90 THEN day ELSE since END
    FROM passed_on JOIN instants USING (parentid, grp)
)
SELECT history_id, parentid, creationdate, postid, posthistorytypeid,
    CASE WHEN grp = 1 AND starts THEN 'start' WHEN grp > 1 AND resets THEN 'reset'
        WHEN day - since >= 90 THEN 'gap' END AS reason
FROM events LEFT JOIN passed_on USING (parentid, grp) WHERE reason IS NOT NULL
"""

FORKED_MILESTONES = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, {_EVENT_FLAG_COLUMNS} FROM ({_build_ranked_events_sql(_build_family_events_sql(_DATED_HISTORY))})
), passed_on AS (
    SELECT DISTINCT parentid, grp + 1 AS grp, day AS since FROM events WHERE grp = 1
    UNION
    SELECT parentid, grp + 1, CASE WHEN resets OR day - since >= 90 THEN day ELSE since END
    FROM passed_on JOIN events USING (parentid, grp)
)
SELECT DISTINCT history_id, parentid, creationdate, postid, posthistorytypeid,
    CASE WHEN grp = 1 AND starts THEN 'start' WHEN grp > 1 AND resets THEN 'reset'
        WHEN day - since >= 90 THEN 'gap' END AS reason
FROM events LEFT JOIN passed_on USING (parentid, grp) WHERE reason IS NOT NULL
"""

CLOSED_INTERVALS = f"""
WITH entries AS (
    SELECT postid, h.creationdate, posthistorytypeid AS kind,
        row_number() OVER (ORDER BY h.creationdate, h.id) AS place
    FROM {_DATED_HISTORY} h JOIN posts p ON p.id = postid WHERE posttypeid = 1
), turns AS (
    SELECT * FROM entries WHERE kind IN (10, 11)
    QUALIFY kind <> lag(kind, 1, 11) OVER (PARTITION BY postid ORDER BY place)
), spells AS (
    SELECT *, ((row_number() OVER w + 1) // 2)::INTEGER AS cycle_no,
        lead(creationdate) OVER w AS reopened_at, lead(place) OVER w AS end_place
    FROM turns WINDOW w AS (PARTITION BY postid ORDER BY place) QUALIFY kind = 10
)
SELECT postid, cycle_no, creationdate AS closed_at, reopened_at,
    (reopened_at::DATE - creationdate::DATE)::INTEGER AS closed_days,
    (
        SELECT count(*) FROM entries e
        WHERE e.postid = s.postid AND e.kind IN (4, 5, 6)
            AND e.place BETWEEN s.place AND coalesce(s.end_place, e.place)
    ) AS edits
FROM spells s
"""

BATCH_MEMBERS = f"""
SELECT parentid, batch.label AS batch_label, (place % batch.divisor + 1)::INTEGER AS batch_no
FROM (
    SELECT parentid, row_number() OVER (ORDER BY parentid) - 1 AS place,
        unnest([('G1', 300000), ('G2', 30000), ('G3', 3000), ('G4', 300), ('G5', 150)]
            ::STRUCT(label VARCHAR, divisor INTEGER)[]) AS batch
    FROM (SELECT DISTINCT {FAMILY_ID_EXPR} AS parentid FROM posts p)
)
"""

FAMILY_BATCHES = f"""
SELECT batch_label, batch_no, count(*) AS parent_count, list(parentid ORDER BY parentid) AS parents
FROM ({BATCH_MEMBERS}) GROUP BY ALL
"""

LARGEST_BATCHES = f"""
SELECT batch_label, parent_count, parents FROM ({FAMILY_BATCHES})
QUALIFY row_number() OVER (PARTITION BY batch_label ORDER BY parent_count DESC, batch_no) = 1
"""

LARGEST_BATCH_MEMBERS = (
    f"SELECT batch_label, unnest(parents) AS parentid FROM ({LARGEST_BATCHES})"
)

RANKED_BATCH_HISTORY = f"""
SELECT batch_label, b.parentid, h.id AS history_id, h.creationdate, posthistorytypeid, posttypeid,
    title, body,
    dense_rank() OVER (PARTITION BY batch_label, b.parentid ORDER BY h.creationdate NULLS LAST)
        AS rwn
FROM (SELECT batch_label, unnest(parents) AS parentid FROM ({LARGEST_BATCHES})) b
JOIN posts p ON {FAMILY_ID_EXPR} = b.parentid JOIN posthistory h ON h.postid = p.id
"""
