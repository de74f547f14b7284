"""DuckDB SQL equivalents of the ``quality`` jobs."""

from wearcast.plans.preparation_sql import present
from wearcast.spec import FLEET

_SENSORS = ", ".join(FLEET.sensors)
_EXPECTED_COLUMNS = ["vehicle_id", "time_step", *FLEET.sensors]

_FIELDS = f"""
fields AS (
    SELECT line_id, generate_subscripts(parts, 1) AS column_no, trim(unnest(parts), ' ') AS field
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM readout_lines)
    WHERE len(parts) = {len(_EXPECTED_COLUMNS)} AND NOT starts_with(line_text, 'vehicle_id,')
), kinds AS (
    SELECT *, CASE
        WHEN field IN ('', 'NaN') THEN 'missing'
        WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
        ELSE 'text' END AS kind
    FROM fields
), judged AS (
    SELECT readout_lines.*, CASE
        WHEN trim(line_text, ' ') = '' OR starts_with(line_text, 'vehicle_id,') THEN 'skipped'
        WHEN bad_key IS NULL THEN 'bad_width'
        WHEN bad_key THEN 'bad_key'
        WHEN bad_value THEN 'bad_value'
        ELSE 'accepted' END AS verdict
    FROM readout_lines LEFT JOIN (
        SELECT line_id, bool_or(kind = 'text') AS bad_value,
            bool_or(column_no = 1 AND kind != 'integer' OR column_no = 2 AND kind IN ('missing', 'text')) AS bad_key
        FROM kinds GROUP BY line_id
    ) USING (line_id)
)"""

PARSED_READOUTS = f"""
WITH {_FIELDS}
SELECT line_id, file_name, line_no, trim(parts[1])::BIGINT AS vehicle_id,
    {", ".join(f"nullif(try_cast(parts[{index}] AS DOUBLE), 'NaN') AS {name}" for index, name in enumerate(_EXPECTED_COLUMNS[1:], 2))}
FROM (SELECT *, string_split(line_text, ',') AS parts FROM judged WHERE verdict = 'accepted')
"""

LINE_VERDICTS_PER_FILE = f"""
WITH {_FIELDS}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'bad_width') AS n_bad_width,
    count(*) FILTER (verdict = 'bad_key') AS n_bad_key,
    count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM judged GROUP BY file_name
"""

INFERRED_FILE_SCHEMA = f"""
WITH {_FIELDS}
SELECT column_no::INT AS column_no, {_EXPECTED_COLUMNS}[column_no] AS column_name,
    CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string' WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END
        AS column_type,
    n_missing, n_integer, n_decimal, n_text
FROM (
    SELECT column_no, count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
    FROM range(1, {len(_EXPECTED_COLUMNS) + 1}) AS positions(column_no) LEFT JOIN kinds USING (column_no) GROUP BY column_no
)
"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
        CASE cell.kind WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(cell.kind) END AS column_type,
        count(*) AS n_rows, count(*) FILTER (cell.is_missing) AS n_missing, n_missing / n_rows AS missing_share
    FROM (
        UNPIVOT (
            SELECT {{
                'kind': typeof(COLUMNS(*)),
                'is_missing': COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
            }} FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    ) GROUP BY column_name, cell.kind
    """ for table in ("readouts", "outcomes", "specifications"))

TOP_MISSING_COLUMNS = f"""
SELECT column_name, (row_number() OVER (ORDER BY count(*) DESC, column_name))::INT AS rank,
    count(*) AS n_missing, count(DISTINCT vehicle_id) AS n_vehicles
FROM readouts UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_SENSORS}))
WHERE value IS NULL OR isnan(value)
GROUP BY column_name QUALIFY rank <= 10
"""

REPEATED_READOUTS = f"""
SELECT min(readout_id) AS first_readout_id, vehicle_id, time_step, count(*) - 1 AS n_duplicates,
    count(DISTINCT [{", ".join(map(present, FLEET.sensors))}]) AS n_variants
FROM readouts GROUP BY vehicle_id, time_step HAVING count(*) > 1
"""

DELIVERY_COMPLETENESS = f"""
WITH per_vehicle AS (
    SELECT column_name, count(*) - count({present("value")}) AS n_gaps,
        column_name IN {FLEET.counters} AND n_gaps = count(*) AS stays_missing
    FROM (SELECT DISTINCT ON (message_id) * FROM readout_feed)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_SENSORS}))
    GROUP BY column_name, vehicle_id
)
SELECT column_name, sum(if(stays_missing, 0, n_gaps))::BIGINT AS n_filled,
    sum(if(stays_missing, n_gaps, 0))::BIGINT AS n_left, count(*) FILTER (stays_missing) AS n_vehicles_left,
    n_left = 0 AS passed
FROM per_vehicle GROUP BY column_name
"""

VEHICLE_COVERAGE = """
SELECT n IS NOT NULL AS has_readouts, in_study_repair IS NOT NULL AS has_outcome,
    is_specified IS NOT NULL AS has_specification, count(*) AS n_vehicles,
    coalesce(sum(n), 0)::BIGINT AS n_readouts, count(*) FILTER (in_study_repair = 1) AS n_repaired
FROM (SELECT vehicle_id, count(*) AS n FROM readouts GROUP BY vehicle_id)
FULL JOIN outcomes USING (vehicle_id)
FULL JOIN (SELECT vehicle_id, true AS is_specified FROM specifications) USING (vehicle_id)
GROUP BY ALL
"""

COUNTER_DROPS = f"""
SELECT readout_id, vehicle_id, time_step, counter, value,
    lag(value) OVER series AS previous_value, lag(readout_id) OVER series AS previous_readout_id
FROM readouts UNPIVOT (value FOR counter IN ({", ".join(FLEET.counters)}))
WHERE NOT isnan(value)
WINDOW series AS (PARTITION BY vehicle_id, counter ORDER BY time_step, readout_id)
QUALIFY value < previous_value
"""
