"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

DORMANT_USERS = "SELECT id FROM users WHERE lastaccessdate < TIMESTAMP '2012-01-01'"
EXPIRED_POSTS = (
    "SELECT id FROM posts WHERE year(lastactivitydate) BETWEEN 2005 AND 2009"
)
ERA_NAMES = "'2005to2010', '2010to2015', '2015to2020', '2020to2025'"
FAMILY_ID_EXPR = "coalesce(nullif(p.parentid, 0), p.id)"

CORE_TABLES = ("users", "posts", "postcomments", "votes", "badges", "postlinks", "tags")
USER_FK_COLUMNS = (
    ("badges", "userid"),
    ("postcomments", "userid"),
    ("posts", "owneruserid"),
    ("votes", "userid"),
)
POST_FK_COLUMNS = (
    ("postcomments", "postid"),
    ("postlinks", "postid"),
    ("postlinks", "relatedpostid"),
    ("tags", "excerptpostid"),
    ("tags", "wikipostid"),
    ("votes", "postid"),
)

# Every core table row with its user ID, the post ID that determines its partition, and any
# secondary post reference.
ALL_ROWS = """
    SELECT 'users' AS table_name, id, id AS user_id, NULL AS post, NULL AS other_post FROM users
    UNION ALL SELECT 'badges', id, userid, NULL, NULL FROM badges
    UNION ALL SELECT 'posts', id, owneruserid, id, NULL FROM posts
    UNION ALL SELECT 'postcomments', id, userid, postid, NULL FROM postcomments
    UNION ALL SELECT 'votes', id, userid, postid, NULL FROM votes
    UNION ALL SELECT 'postlinks', id, NULL, postid, relatedpostid FROM postlinks
    UNION ALL SELECT 'tags', id, NULL, wikipostid, excerptpostid FROM tags
"""


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def build_null_safe_in(column: str, subquery: str) -> str:
    """Build an IN predicate that evaluates to false instead of null."""
    return f"coalesce({column} IN ({subquery}), false)"


def build_era_expr(time_expr: str) -> str:
    start_year = f"(year({time_expr}) // 5 * 5)"
    return f"CASE WHEN year({time_expr}) BETWEEN 2005 AND 2024 THEN {start_year} || 'to' || ({start_year} + 5) END"


def build_step_report_sql(
    steps: Iterable[tuple[int, str, str, str]], level_column: str
) -> str:
    """Build a query that counts removed and remaining rows for each delete step.

    Each step is a ``(level, table, column, condition)`` tuple.
    """
    delete_conditions: dict[str, str] = {}
    statements = []
    for step_number, (level, table, column, condition) in enumerate(steps, 1):
        already_deleted = delete_conditions.get(table, "false")
        statements.append(f"""
            SELECT {step_number} AS step, {level} AS {level_column}, '{table}' AS table_name,
                '{column}' AS via, count(*) FILTER ({condition}) AS removed,
                count(*) FILTER (NOT {condition}) AS remaining
            FROM {table} WHERE NOT ({already_deleted})""")
        delete_conditions[table] = f"{already_deleted} OR {condition}"
    return union(statements)
