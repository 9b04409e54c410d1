"""DuckDB reference queries for the scoring jobs. Totals are iterative, not closed-form."""

from forumlake.plans.segments_sql import build_tier_expr

_START = "DATE '2021-07-01'"
_MIDDLE = "DATE '2022-01-01'"
_END = "DATE '2022-07-01'"
_MIN_DATE = "DATE '0001-01-01'"
_EMPTY_BALANCES = "(SELECT 0 AS user_id, 0 AS tot, 0 AS tot_idle_score WHERE false)"


def build_events_sql(start: str, end: str, horizon: str) -> str:
    """Build a query for the weighted events in ``[start, end)``."""
    return f"""
    SELECT *, CASE action WHEN 'asked' THEN 3 WHEN 'accepted answer' THEN 10
        WHEN 'not accepted answer' THEN 5 WHEN 'commented' THEN 2 ELSE 1 END AS score
    FROM (
        SELECT owneruserid AS user_id, creationdate, id AS postid,
            CASE WHEN parentid = 0 THEN 'asked'
                WHEN id IN (SELECT acceptedanswerid FROM posts WHERE creationdate >= {horizon})
                THEN 'accepted answer' ELSE 'not accepted answer' END AS action
        FROM posts WHERE parentid >= 0
        UNION ALL SELECT userid, creationdate, postid, 'commented' FROM postcomments
        UNION ALL SELECT userid, creationdate, postid, 'voted' FROM votes
    )
    WHERE user_id > 0 AND postid > 0 AND creationdate >= {start} AND creationdate < {end}"""


def _build_latest_rows_sql(scores: str) -> str:
    return f"""(
    SELECT user_id, creationdate, rwn, tot, tot_idle_score FROM {scores}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY creationdate DESC, rwn DESC) = 1)"""


def _build_daily_totals_cte(
    events_sql: str, last_day: str, opening_balances: str = _EMPTY_BALANCES
) -> str:
    """Build the ``events``, ``days`` and ``walk`` CTEs.

    ``walk`` holds each user's running total and idle day count at the end of every day.
    """
    return f"""
    WITH RECURSIVE events AS MATERIALIZED (SELECT *, creationdate::DATE AS day FROM ({events_sql})),
    days AS MATERIALIZED (
        SELECT user_id, day, count(*) AS event_count, sum(score)::BIGINT AS points
        FROM events GROUP BY ALL
    ), walk AS (
        SELECT user_id, day, tot::BIGINT AS tot, idle::INTEGER AS idle, true AS is_seed FROM (
            SELECT user_id, (SELECT min(day) - 1 FROM days) AS day, tot, -tot_idle_score AS idle
            FROM {opening_balances}
            UNION ALL
            SELECT user_id, min(day) - 1, 0, 0 FROM days ANTI JOIN {opening_balances} USING (user_id)
            GROUP BY user_id
        )
        UNION ALL
        SELECT w.user_id, w.day + 1,
            CASE WHEN points IS NOT NULL THEN tot + points
                WHEN idle % 30 = 29 THEN greatest(tot - 5, 0) ELSE tot END,
            if(points IS NULL, idle + 1, 0), false
        FROM walk w LEFT JOIN days d ON d.user_id = w.user_id AND d.day = w.day + 1
        WHERE w.day < {last_day}
    )"""


def _build_score_rows_sql(
    events_sql: str,
    opening_balances: str = _EMPTY_BALANCES,
    last_day: str = "(SELECT max(day) FROM days)",
) -> str:
    window_spec = (
        "ORDER BY day, creationdate, postid, action, copy ROWS UNBOUNDED PRECEDING"
    )
    return f"""{_build_daily_totals_cte(events_sql, last_day, opening_balances)}
    SELECT user_id, coalesce(creationdate, day) AS creationdate, postid,
        coalesce(action, 'idle') AS action, coalesce(score, 0) AS score,
        (tot - coalesce(points - sum(score) OVER (PARTITION BY user_id, day {window_spec}), 0))::BIGINT
            AS tot,
        if(idle > 0, -1, 0) AS idle_score, -(idle % 30) AS tot_idle_score,
        row_number() OVER (PARTITION BY user_id {window_spec}) AS rwn
    FROM walk LEFT JOIN days USING (user_id, day)
    LEFT JOIN (SELECT *, row_number() OVER () AS copy FROM events) USING (user_id, day)
    WHERE NOT is_seed"""


def _build_standings_sql(events_sql: str) -> str:
    return f"""
    WITH steps AS (
        SELECT *, lead(day, 1, {_END}) OVER (PARTITION BY user_id ORDER BY day) - day - 1 AS gap
        FROM (
            SELECT user_id, creationdate::DATE AS day, min(creationdate) AS first_time,
                max(creationdate) AS last_time, sum(score)::BIGINT AS earned, count(*) AS n
            FROM ({events_sql}) GROUP BY ALL
        )
    )
    SELECT user_id, min(first_time) AS first_seen, max(last_time) AS last_seen,
        sum(earned)::BIGINT AS points, sum(gap // 30)::BIGINT AS penalties,
        list_reduce(list(earned - gap // 30 * 5 ORDER BY day), lambda t, x: greatest(t + x, 0), 0)
            AS tot,
        -(arg_max(gap, day) % 30)::INTEGER AS tot_idle_score, sum(n)::BIGINT AS event_count
    FROM steps GROUP BY user_id"""


_YEAR_EVENTS = build_events_sql(_START, _END, _START)
_PAST_EVENTS = build_events_sql(_MIN_DATE, _END, _MIN_DATE)
_FIRST_HALF_ROWS = _build_score_rows_sql(build_events_sql(_START, _MIDDLE, _START))

ALL_EVENTS = build_events_sql(_MIN_DATE, "DATE 'infinity'", _MIN_DATE)

WEIGHTED_EVENTS = build_events_sql(_MIDDLE, _END, _START)

YEAR_SCORE_ROWS = _build_score_rows_sql(_YEAR_EVENTS)

WHOLE_YEAR_SCORE_ROWS = _build_score_rows_sql(_YEAR_EVENTS, last_day=f"{_END} - 1")

# Same as a single full-year window, except that row numbers restart in the second half.
HALF_YEAR_SCORE_ROWS = f"""
SELECT * REPLACE (
    row_number() OVER (PARTITION BY user_id, creationdate < {_MIDDLE} ORDER BY rwn) AS rwn)
FROM ({WHOLE_YEAR_SCORE_ROWS})
"""

LAST_STORED_ROWS = f"SELECT * FROM {_build_latest_rows_sql(f'({_FIRST_HALF_ROWS})')}"

_SECOND_HALF_EVENTS = build_events_sql(
    _MIDDLE, _END, f"(SELECT coalesce(min(creationdate), {_MIDDLE}) FROM first_half)"
)

INCREMENTAL_SCORE_ROWS = f"""
WITH first_half AS MATERIALIZED ({_FIRST_HALF_ROWS})
SELECT * FROM first_half
UNION ALL SELECT * FROM ({_build_score_rows_sql(_SECOND_HALF_EVENTS, _build_latest_rows_sql("first_half"))})
"""

DAILY_SCORES = f"""{_build_daily_totals_cte(build_events_sql(_MIDDLE, _END, _MIDDLE), f"{_END} - 1")}
SELECT user_id, day AS activity_day,
    (SELECT min(creationdate) FROM events WHERE user_id = w.user_id) AS first_seen,
    coalesce(event_count, 0) AS event_count, coalesce(points, 0) AS points, tot, idle AS idle_days
FROM walk w LEFT JOIN days USING (user_id, day) WHERE NOT is_seed
"""

ALL_TIME_STANDINGS = (
    f"SELECT * EXCLUDE (event_count) FROM ({_build_standings_sql(_PAST_EVENTS)})"
)

IDLE_STREAKS = f"""
SELECT user_id, day + 1 AS first_day, coalesce(next_day, {_END}) - 1 AS last_day,
    (last_day - day)::INTEGER AS idle_days, idle_days // 30 AS penalties,
    next_day IS NOT NULL AS came_back
FROM (
    SELECT user_id, creationdate::DATE AS day,
        lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day
    FROM ({_PAST_EVENTS})
) WHERE idle_days >= 30
"""

MONTHLY_LEADERBOARD = f"""{_build_daily_totals_cte(_YEAR_EVENTS, f"{_END} - 1")}
SELECT day AS month_end,
    row_number() OVER (PARTITION BY day ORDER BY tot DESC, user_id)::INTEGER AS place, user_id, tot,
    tot - lag(tot, 1, 0) OVER (PARTITION BY user_id ORDER BY day) AS gain
FROM walk WHERE NOT is_seed AND day = last_day(day) QUALIFY place <= 10
"""

TIER_TRANSITIONS = f"""{_build_daily_totals_cte(_YEAR_EVENTS, f"{_END} - 1")},
tiered AS (
    SELECT user_id, day, {build_tier_expr("tot", "day", 80, 93)} AS tier
    FROM walk WHERE NOT is_seed AND day + 1 IN ({_MIDDLE}, {_END})
), moves AS (
    SELECT user_id, coalesce(max(tier) FILTER (day < {_MIDDLE}), 'unseen') AS from_tier,
        arg_max(tier, day) AS to_tier
    FROM tiered GROUP BY user_id
)
SELECT from_tier, to_tier, count(user_id) AS user_count
FROM (
    SELECT from_tier, unnest(['low', 'middle', 'high']) AS to_tier
    FROM unnest(['unseen', 'low', 'middle', 'high']) t(from_tier)
) LEFT JOIN moves USING (from_tier, to_tier) GROUP BY ALL
"""

_NOT_ERASED_FILTER = (
    "userid <> 9 AND postid NOT IN (SELECT id FROM posts WHERE owneruserid = 9)"
)

TOTALS_CHANGED_BY_ERASURE = f"""
WITH spared_posts AS (SELECT * FROM posts WHERE owneruserid IS DISTINCT FROM 9),
spared_comments AS (SELECT * FROM postcomments WHERE {_NOT_ERASED_FILTER}),
spared_votes AS (SELECT * FROM votes WHERE {_NOT_ERASED_FILTER})
SELECT user_id, b.tot AS tot_before, coalesce(a.tot, 0) AS tot_after,
    b.event_count - coalesce(a.event_count, 0) AS events_lost
FROM ({_build_standings_sql(_YEAR_EVENTS)}) b LEFT JOIN (
    WITH posts AS (FROM spared_posts), postcomments AS (FROM spared_comments),
    votes AS (FROM spared_votes)
    SELECT * FROM ({_build_standings_sql(_YEAR_EVENTS)})
) a USING (user_id)
WHERE user_id <> 9 AND tot_before <> tot_after
"""


def build_idle_candidates_sql(cutoff: str) -> str:
    """Select users active in the 90 days before ``cutoff``, flagging those idle for the next 30."""
    return f"""
    SELECT user_id, count(*) FILTER (creationdate < '{cutoff}') AS recent_events,
        max(creationdate) < '{cutoff}' AS went_idle
    FROM ({build_events_sql(f"DATE '{cutoff}' - 90", f"DATE '{cutoff}' + 30", _MIN_DATE)})
    GROUP BY user_id HAVING recent_events > 0"""
