"""DuckDB reference queries for the expected output of the erasure jobs."""

from forumlake.plans.shared_sql import (
    ALL_ROWS,
    DORMANT_USERS,
    POST_FK_COLUMNS,
    USER_FK_COLUMNS,
    build_null_safe_in,
    build_step_report_sql,
    union,
)

_USER = "SELECT id FROM users WHERE id = 9"
_USER_POSTS = f"SELECT id FROM posts WHERE owneruserid IN ({_USER})"
_DORMANT_POSTS = f"SELECT id FROM posts WHERE owneruserid IN ({DORMANT_USERS})"

USER_ERASURE_STEPS = build_step_report_sql(
    [
        *(
            (4, table, column, build_null_safe_in(column, _USER_POSTS))
            for table, column in POST_FK_COLUMNS
        ),
        *(
            (3, table, column, build_null_safe_in(column, _USER))
            for table, column in USER_FK_COLUMNS
        ),
        (1, "users", "id", build_null_safe_in("id", _USER)),
    ],
    "step_level",
)

SURVIVING_ROWS = f"""
SELECT table_name, id FROM ({ALL_ROWS})
WHERE NOT {build_null_safe_in("user_id", DORMANT_USERS)}
    AND NOT {build_null_safe_in("post", _DORMANT_POSTS)} AND NOT {build_null_safe_in("other_post", _DORMANT_POSTS)}
"""

CASCADE_ROWS = union(
    [
        f"""SELECT id AS subject_id, 'users' AS table_name, id, 'id' AS via, 1 AS step_level
        FROM ({DORMANT_USERS})""",
        *(
            f"""SELECT {column}, '{table}', id, '{column}', 3 FROM {table}
            WHERE {column} IN ({DORMANT_USERS})""" for table, column in USER_FK_COLUMNS
        ),
        *(
            f"""SELECT p.owneruserid, '{table}', t.id, '{column}', 4
            FROM {table} t JOIN posts p ON t.{column} = p.id
            WHERE p.owneruserid IN ({DORMANT_USERS})"""
            for table, column in POST_FK_COLUMNS
        ),
    ]
)

OWNER_FILTER_OUTCOMES = f"""
WITH reached AS (
    SELECT table_name, id, subject_id, true AS removes FROM ({CASCADE_ROWS})
    UNION ALL
    SELECT 'posthistory', id, userid, true FROM posthistory WHERE userid IN ({DORMANT_USERS})
    UNION ALL
    SELECT 'posthistory', h.id, owneruserid, userid IS NOT DISTINCT FROM owneruserid
    FROM posthistory h JOIN posts p ON p.id = postid WHERE owneruserid IN ({DORMANT_USERS})
)
SELECT table_name, id, if(bool_or(removes), 'removed', 'spared') AS outcome,
    coalesce(min(subject_id) FILTER (removes), min(subject_id)) AS subject_id
FROM reached GROUP BY table_name, id
"""

REMOVALS_PER_USER = f"""
WITH rows AS ({ALL_ROWS}), reached AS (
    SELECT user_id AS subject, r.* FROM rows r
    UNION SELECT p.owneruserid, r.* FROM rows r JOIN posts p ON r.post = p.id
    UNION SELECT p.owneruserid, r.* FROM rows r JOIN posts p ON r.other_post = p.id
)
SELECT subject AS user_id,
    count(*) FILTER (table_name = 'posts') AS posts_removed,
    count(*) FILTER (table_name = 'postcomments') AS comments_removed,
    count(*) FILTER (table_name = 'votes') AS votes_removed,
    count(*) FILTER (table_name = 'badges') AS badges_removed,
    count(*) FILTER (table_name = 'postlinks') AS links_removed,
    count(*) FILTER (table_name = 'tags') AS tags_removed,
    count(*) AS total_removed,
    count(*) FILTER (table_name IN ('postcomments', 'votes') AND r.user_id IS DISTINCT FROM subject)
        AS others_removed
FROM reached r WHERE subject IN (SELECT id FROM users) GROUP BY subject
"""

_SURVIVORS = {
    "posts": f"SELECT * FROM posts WHERE id NOT IN ({_DORMANT_POSTS})",
    "posthistory": "SELECT DISTINCT * FROM posthistory",
}

DANGLING_REFERENCES = union(
    f"""SELECT '{table}' AS table_name, id, '{column}' AS via, '{parent}' AS erased_table,
        {column} AS erased_id FROM ({_SURVIVORS[table]}) WHERE {column} IN ({erased_ids})"""
    for table, column, parent, erased_ids in (
        ("posts", "lasteditoruserid", "users", DORMANT_USERS),
        ("posthistory", "userid", "users", DORMANT_USERS),
        ("posts", "parentid", "posts", _DORMANT_POSTS),
        ("posts", "acceptedanswerid", "posts", _DORMANT_POSTS),
        ("posthistory", "postid", "posts", _DORMANT_POSTS),
    )
)

ERASED_THREADS = f"""
WITH RECURSIVE erased AS (
    SELECT id AS postid, 0 AS depth, owneruserid AS subject_id FROM posts
    WHERE owneruserid IN ({DORMANT_USERS})
    UNION ALL
    SELECT p.id, depth + 1, subject_id FROM erased e JOIN posts p ON p.parentid = e.postid
    WHERE p.parentid > 0 AND NOT {build_null_safe_in("p.owneruserid", DORMANT_USERS)}
)
SELECT *,
    (SELECT count(DISTINCT id) FROM postcomments WHERE postid = e.postid) AS comments_removed,
    (SELECT count(DISTINCT id) FROM votes WHERE postid = e.postid) AS votes_removed,
    (SELECT count(DISTINCT id) FROM posthistory WHERE postid = e.postid) AS history_removed
FROM erased e
"""

_REGION = "SELECT min(r_regionkey) FROM region"
_NATIONS = f"SELECT n_nationkey FROM nation WHERE n_regionkey IN ({_REGION})"
_CUSTOMERS = f"SELECT c_custkey FROM customer WHERE c_nationkey IN ({_NATIONS})"
_SUPPLIERS = f"SELECT s_suppkey FROM supplier WHERE s_nationkey IN ({_NATIONS})"
_ORDERS = f"SELECT o_orderkey FROM orders WHERE o_custkey IN ({_CUSTOMERS})"

REGION_ERASURE_STEPS = build_step_report_sql(
    [
        (hops, table, column, build_null_safe_in(column, erased_ids))
        for hops, table, column, erased_ids in (
            (4, "lineitem", "l_orderkey", _ORDERS),
            (3, "lineitem", "l_suppkey", _SUPPLIERS),
            (3, "orders", "o_custkey", _CUSTOMERS),
            (2, "customer", "c_nationkey", _NATIONS),
            (2, "supplier", "s_nationkey", _NATIONS),
            (1, "nation", "n_regionkey", _REGION),
            (0, "region", "r_regionkey", _REGION),
        )
    ],
    "hops",
)
