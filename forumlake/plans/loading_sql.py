"""DuckDB reference queries for the feed ingestion jobs."""


def _parse_integer(column: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"try_cast(nullif(regexp_extract({trimmed}, '^[+-]?[0-9]+$'), '') AS {sql_type})"


VALIDATED_DELIVERIES = f"""
WITH parsed AS (
    SELECT DISTINCT *,
        {_parse_integer("posttypeid", "SMALLINT")} AS type_value,
        {_parse_integer("score", "INTEGER")} AS score_value,
        {_parse_integer("viewcount", "INTEGER")} AS views_value,
        CASE WHEN strftime(try_cast(closeddate AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = closeddate
                AND length(closeddate) = 19 AND closeddate >= '0001'
            THEN try_cast(closeddate AS TIMESTAMP) END AS closed_value
    FROM post_feed
)
SELECT feedid, id, type_value AS posttypeid, owneruserid, score_value AS score,
    views_value AS viewcount, closed_value AS closeddate,
    concat_ws(',',
        CASE WHEN length(tags) > 250 THEN 'length:tags' END,
        CASE WHEN length(title) > 250 THEN 'length:title' END,
        CASE WHEN creationdate IS NULL THEN 'null:creationdate' END,
        CASE WHEN p.posttypeid IS NULL THEN 'null:posttypeid' END,
        CASE WHEN p.closeddate IS NOT NULL AND closed_value IS NULL THEN 'type:closeddate' END,
        CASE WHEN p.posttypeid IS NOT NULL AND type_value IS NULL THEN 'type:posttypeid' END,
        CASE WHEN p.score IS NOT NULL AND score_value IS NULL THEN 'type:score' END,
        CASE WHEN p.viewcount IS NOT NULL AND views_value IS NULL THEN 'type:viewcount' END
    ) AS faults,
    faults = '' AS is_valid
FROM parsed p
"""

NEW_POST_IDS = """
SELECT feedid, creationdate,
    row_number() OVER (ORDER BY creationdate NULLS LAST, feedid)
        + (SELECT coalesce(max(id), 0) FROM (SELECT id FROM posts UNION SELECT id FROM post_feed))
        AS new_id
FROM (SELECT DISTINCT feedid, creationdate FROM post_feed WHERE id IS NULL)
"""

_VERSION_COLUMNS = "lastactivitydate, owneruserid, acceptedanswerid, title, tags, body"

MERGED_POSTS = f"""
WITH candidates AS (
    SELECT * FROM post_feed
    WHERE id IS NOT NULL AND creationdate IS NOT NULL AND lastactivitydate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastactivitydate DESC, feedid DESC) = 1
), outdated AS (
    SELECT id, p.creationdate FROM posts p JOIN candidates c USING (id)
    WHERE p.lastactivitydate IS NULL OR p.lastactivitydate < c.lastactivitydate
)
SELECT id, creationdate, {_VERSION_COLUMNS}, 'kept' AS outcome FROM posts ANTI JOIN outdated USING (id)
UNION ALL
SELECT id, o.creationdate, {_VERSION_COLUMNS}, 'updated' FROM candidates JOIN outdated o USING (id)
UNION ALL
SELECT id, creationdate, {_VERSION_COLUMNS}, 'inserted' FROM candidates ANTI JOIN posts USING (id)
"""
