"""Axis lists and SQL fragments shared across queries."""

XY = ("x", "y")
XYZ = ("x", "y", "z")

POINTS_2D = "p AS (FROM points_2d WHERE x IS NOT NULL AND y IS NOT NULL)"
POINTS_3D = (
    "p AS (FROM points_3d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)"
)
LOCATIONS_2D = (
    f"{POINTS_2D}, l AS (SELECT x, y, count(*) AS n_points FROM p GROUP BY ALL)"
)
LOCATIONS_3D = (
    f"{POINTS_3D}, l AS (SELECT x, y, z, count(*) AS n_points FROM p GROUP BY ALL)"
)

# Predicates that are true when row d dominates row q.
DOMINATES_2D = "d.x >= q.x AND d.y >= q.y AND (d.x > q.x OR d.y > q.y)"
DOMINATES_3D = (
    "d.x >= q.x AND d.y >= q.y AND d.z >= q.z AND (d.x > q.x OR d.y > q.y OR d.z > q.z)"
)

# Defines CTE `f`: the Pareto front of each 2D dataset.
FRONTS_2D = f"""{POINTS_2D},
f AS (
    SELECT dataset_id, x, y, count(*) AS n_points, min(recorded_at) AS first_seen FROM p q
    WHERE NOT EXISTS (FROM p d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D})
    GROUP BY ALL
)"""

# Defines CTE `merged`: points_2d with the latest upsert or delete per id from point_changes applied.
MERGED_2D = """winners AS (
    FROM point_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT point_id, x, y, dataset_id, NULL::BIGINT AS change_id
    FROM points_2d ANTI JOIN winners USING (point_id)
    UNION ALL
    SELECT point_id, x, y, dataset_id, change_id FROM winners WHERE change_kind = 'upsert'
)"""


def parsed_lines_sql(table: str, axes: tuple[str, ...]) -> str:
    """Build the CTEs that parse CSV lines: ``headers``, ``body``, ``parsed`` and ``p`` (valid points)."""
    column_types = {"index": "BIGINT", **dict.fromkeys(axes, "INT")}
    header_check = " AND ".join(
        f"len([n FOR n IN names IF n = '{name}']) = 1" for name in column_types
    )
    value_exprs = ", ".join(
        f"try_cast(regexp_extract(fields[list_position(names, '{name}')], '^[+-]?[0-9]+$') "
        f"AS {sql_type}) AS {name}_value"
        for name, sql_type in column_types.items()
    )
    coordinate_exprs = ", ".join(
        f"if(status = 'ok', {axis}_value, NULL) AS {axis}" for axis in axes
    )
    return f"""lines AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [regexp_replace(f, '^"(.*)"$', '\\1') FOR f IN string_split(line_text, ',')] AS fields
    FROM {table}
),
headers AS (
    SELECT *, {header_check} AS header_ok
    FROM (SELECT file_name, fields AS names FROM lines WHERE is_header)
),
body AS (FROM lines JOIN headers USING (file_name) WHERE NOT is_header),
parsed AS (
    SELECT file_name, line_no,
        CASE WHEN NOT header_ok THEN 'bad_header'
             WHEN len(fields) != len(names) THEN 'field_count'
             WHEN list_contains(fields, '') THEN 'incomplete'
             WHEN {" OR ".join(f"{name}_value IS NULL" for name in column_types)} THEN 'not_integer'
             ELSE 'ok' END AS status,
        if(status = 'ok', index_value, NULL) AS point_id, {coordinate_exprs}
    FROM (SELECT *, {value_exprs} FROM body)
),
p AS (FROM parsed WHERE status = 'ok')"""
