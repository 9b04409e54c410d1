"""DuckDB reference queries for the query plan log jobs."""

_NODES_CTE = """
WITH RECURSIVE documents AS (
    SELECT id, try_cast(try_cast(plan AS JSON) AS JSON[]) AS elements FROM exec_plans
), tree AS (
    SELECT id, (generate_subscripts(elements, 1) - 1)::VARCHAR AS node_path,
        NULL::VARCHAR AS parent_path, 0 AS node_level, unnest(elements) -> 'Plan' AS node
    FROM documents
    UNION ALL
    SELECT id, node_path || '.' || (generate_subscripts(children, 1) - 1), node_path,
        node_level + 1, unnest(children)
    FROM (SELECT *, node -> '$.Plans[*]' AS children FROM tree)
), nodes AS (
    SELECT id AS plan_id, node_path, parent_path, node_level, runid, "grouping" AS batch_label,
        plan_type, creationdate,
        coalesce(json_array_length(node -> 'Plans'), 0)::INTEGER AS child_count,
        node ->> 'Node Type' AS node_type,
        try_cast(node ->> 'Plan Rows' AS BIGINT) AS plan_rows,
        try_cast(node ->> 'Plan Width' AS BIGINT) AS plan_width,
        try_cast(node ->> 'Startup Cost' AS DOUBLE) AS startup_cost,
        try_cast(node ->> 'Total Cost' AS DOUBLE) AS total_cost,
        node ->> 'Sort Method' AS sort_method,
        node ->> 'Sort Space Type' AS sort_space_type,
        try_cast(node ->> 'Sort Space Used' AS DOUBLE) AS sort_space_used
    FROM tree JOIN exec_plans USING (id) WHERE json_type(node) = 'OBJECT'
), sorts AS (
    SELECT *, plan_rows::HUGEINT * plan_width AS product, try_cast(product AS BIGINT) AS sort_bytes
    FROM nodes WHERE node_type IN ('Sort', 'Incremental Sort')
)
"""

_SORT_COLUMNS = "plan_id, node_path, batch_label, node_level, node_type, plan_rows, plan_width, sort_bytes"


def _convert_bytes_to_unit(power: int) -> str:
    return f"(product + {1024**power // 2}) // {1024**power}"


PLAN_NODES = f"""{_NODES_CTE}
SELECT plan_id, node_path, parent_path, node_level, child_count, node_type, plan_rows, plan_width,
    startup_cost, total_cost
FROM nodes
"""

SORT_SIZES = f"""{_NODES_CTE}
SELECT {_SORT_COLUMNS},
    CASE WHEN sort_bytes IS NULL THEN NULL
        WHEN product < 10240 THEN product || ' bytes'
        WHEN {_convert_bytes_to_unit(1)} < 10240 THEN {_convert_bytes_to_unit(1)} || ' kB'
        WHEN {_convert_bytes_to_unit(2)} < 10240 THEN {_convert_bytes_to_unit(2)} || ' MB'
        WHEN {_convert_bytes_to_unit(3)} < 10240 THEN {_convert_bytes_to_unit(3)} || ' GB'
        ELSE {_convert_bytes_to_unit(4)} || ' TB' END AS size_text,
    sort_bytes > 67108864 AS over_budget, startup_cost, total_cost
FROM sorts WHERE plan_type = 'estimated'
"""

SORT_OUTCOMES = f"""{_NODES_CTE}
SELECT {_SORT_COLUMNS}, sort_method, sort_space_type, startup_cost, total_cost,
    CASE WHEN sort_space_type = 'Disk' THEN if(sort_bytes > 67108864, 'hit', 'missed')
        ELSE if(sort_bytes > 67108864, 'false_alarm', 'in_memory') END AS verdict
FROM sorts WHERE plan_type = 'actual'
"""

SPILL_BOUNDARIES = f"""{_NODES_CTE}
SELECT runid,
    min(batch_label) FILTER (plan_type = 'estimated' AND product > 67108864) AS first_predicted,
    min(batch_label) FILTER (plan_type = 'actual' AND sort_space_type = 'Disk') AS first_observed,
    CASE WHEN first_predicted IS NOT DISTINCT FROM first_observed THEN 'match'
        WHEN first_predicted = least(first_predicted, first_observed) THEN 'early'
        ELSE 'late' END AS verdict
FROM (SELECT DISTINCT runid FROM exec_plans WHERE runid IS NOT NULL) LEFT JOIN sorts USING (runid)
GROUP BY runid
"""

DAILY_SPILL_COUNTS = f"""{_NODES_CTE}
SELECT e.creationdate::DATE AS log_day, count(DISTINCT id) AS entries,
    count(DISTINCT id) FILTER (id NOT IN (SELECT plan_id FROM nodes)) AS unreadable,
    count(plan_id) AS sorts, count(*) FILTER (product > 67108864) AS predicted,
    count(*) FILTER (sort_space_type = 'Disk') AS spilled,
    count(*) FILTER (sort_space_type = 'Disk' AND coalesce(product, 0) <= 67108864) AS missed
FROM exec_plans e LEFT JOIN sorts ON plan_id = id
WHERE e.plan_type = 'actual' AND e.creationdate IS NOT NULL GROUP BY log_day
"""

MEASURED_SORTS = f"""{_NODES_CTE}
SELECT * FROM sorts WHERE plan_type = 'actual' AND node_type = 'Sort'
    AND plan_rows > 0 AND plan_width > 0 AND sort_space_type IS NOT NULL
"""


def _list_increased_node_types(types: str, baseline_types: str) -> str:
    count, baseline_count = (
        f"len([u FOR u IN {column} IF u = t])" for column in (types, baseline_types)
    )
    increased_types = (
        f"list_sort(list_distinct([t FOR t IN {types} IF {count} > {baseline_count}]))"
    )
    return f"if(prev_label IS NULL, NULL, coalesce(array_to_string({increased_types}, ','), ''))"


SHAPE_CHANGES = f"""{_NODES_CTE}, latest AS (
    SELECT runid, batch_label, plan_id, count(*) AS node_count,
        list(node_path ORDER BY node_path) AS paths,
        list(coalesce(node_type, '?') ORDER BY node_path) AS types
    FROM nodes WHERE plan_type = 'estimated' AND runid IS NOT NULL AND batch_label IS NOT NULL
    GROUP BY runid, batch_label, plan_id
    QUALIFY plan_id = max(plan_id) OVER (PARTITION BY runid, batch_label)
), compared AS (
    SELECT *, lag(batch_label) OVER trial AS prev_label, lag(paths) OVER trial AS old_paths,
        lag(types) OVER trial AS old_types
    FROM latest WINDOW trial AS (PARTITION BY runid ORDER BY batch_label)
)
SELECT runid, batch_label, plan_id, node_count, prev_label,
    paths <> old_paths OR types <> old_types AS shape_changed,
    {_list_increased_node_types("types", "old_types")} AS types_gained,
    {_list_increased_node_types("old_types", "types")} AS types_lost
FROM compared
"""
