"""DuckDB reference queries for the ``datasets`` jobs."""

from wearcast.plans.preparation_sql import FEATURE_TABLE, MERGED_READOUTS, features
from wearcast.spec import FLEET


def splits_query(source: str) -> str:
    """Build a query for the label, fold and split of each vehicle that has an outcome and a row in ``source``."""
    return f"""
    SELECT *, CASE WHEN fold < 7 THEN 'train' WHEN fold < 9 THEN 'validation' ELSE 'test' END AS split FROM (
        SELECT vehicle_id, in_study_repair AS label,
            ((row_number() OVER (ORDER BY in_study_repair, vehicle_id) - 1) % 10)::INT AS fold
        FROM outcomes SEMI JOIN {source} USING (vehicle_id)
    )"""


VEHICLE_SPLITS = splits_query("readouts")

CLASS_BALANCE = f"""
SELECT split, count(DISTINCT vehicle_id) AS n_vehicles,
    count(DISTINCT vehicle_id) FILTER (label = 1) AS n_repaired_vehicles,
    count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS base_rate, avg(1 - label) AS baseline_accuracy, n_negative / nullif(n_positive, 0) AS positive_weight
FROM readouts JOIN ({VEHICLE_SPLITS}) USING (vehicle_id)
RIGHT JOIN (VALUES ('train'), ('validation'), ('test')) AS every_split(split) USING (split)
GROUP BY split
"""

LABELLED_MODEL_INPUTS = f"""
SELECT readout_id, vehicle_id, in_study_repair AS label, {", ".join(FLEET.model_inputs)}
FROM ({FEATURE_TABLE}) JOIN outcomes USING (vehicle_id)
"""

WEIGHTED_SPLIT_READOUTS = f"""
SELECT readout_id, vehicle_id, split, label, if(split = 'train' AND label = 1, positive_weight, 1) AS weight
FROM readouts JOIN ({VEHICLE_SPLITS}) USING (vehicle_id) JOIN ({CLASS_BALANCE}) USING (split)
"""

LEAK_CORRELATIONS = f"""
WITH train AS (
    SELECT label, if(isfinite(length_of_study_time_step), length_of_study_time_step, NULL) AS study_length,
        {", ".join(f"{name}::DOUBLE AS {name}" for name in [*FLEET.model_inputs, *FLEET.length_proxies])}
    FROM ({FEATURE_TABLE}) JOIN ({VEHICLE_SPLITS}) USING (vehicle_id) JOIN outcomes USING (vehicle_id)
    WHERE split = 'train'
)
SELECT feature, feature NOT IN {tuple(FLEET.length_proxies)} AS is_model_input, count(value) AS n_present,
    nullif(corr(value, label), 'NaN') AS label_corr, nullif(corr(value, study_length), 'NaN') AS length_corr
FROM train UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label, study_length))))
GROUP BY feature
"""

_INPUTS = ", ".join(f"{name}::DOUBLE AS {name}" for name in FLEET.model_inputs)

INPUT_DRIFT = f"""
WITH sides AS (
    SELECT false AS is_recent, {_INPUTS}
    FROM ({FEATURE_TABLE}) JOIN ({VEHICLE_SPLITS}) USING (vehicle_id) WHERE split = 'train'
    UNION ALL SELECT true, {_INPUTS} FROM ({features(f"({MERGED_READOUTS})")}) WHERE message_id IS NOT NULL
), cells AS MATERIALIZED (
    SELECT * FROM sides UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_recent))))
), deciles AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM (
        SELECT feature, list(value ORDER BY value) AS ordered
        FROM cells WHERE NOT is_recent AND value IS NOT NULL GROUP BY feature
    )
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_recent) AS in_baseline, count(*) FILTER (is_recent) AS in_recent,
        if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF value - e > 1e-9 * greatest(1, abs(e))]), 0)) AS bin
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY feature, bin
), shares AS (
    SELECT *, greatest(in_baseline / sum(in_baseline) OVER whole, 0.0001) AS b,
        greatest(in_recent / sum(in_recent) OVER whole, 0.0001) AS r
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, sum(if(bin < 10, in_baseline, 0))::BIGINT AS n_baseline,
    sum(if(bin < 10, in_recent, 0))::BIGINT AS n_recent, sum((r - b) * ln(r / b)) AS psi, psi > 0.2 AS drifted
FROM shares GROUP BY feature HAVING sum(in_baseline) > 0 AND sum(in_recent) > 0
"""

SURVIVAL_CURVES = """
WITH described AS (
    SELECT length_of_study_time_step AS time_step, in_study_repair, 'all' AS "all", COLUMNS('^spec_')
    FROM outcomes LEFT JOIN specifications USING (vehicle_id) WHERE isfinite(length_of_study_time_step)
), steps AS (
    SELECT spec_name, spec_value, time_step,
        (sum(count(*)) OVER (PARTITION BY spec_name, spec_value ORDER BY time_step DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (in_study_repair = 1) AS n_repaired, count(*) FILTER (in_study_repair = 0) AS n_censored
    FROM described UNPIVOT INCLUDE NULLS (spec_value FOR spec_name IN (COLUMNS(* EXCLUDE (time_step, in_study_repair))))
    GROUP BY spec_name, spec_value, time_step
)
SELECT *, product(1 - n_repaired / n_at_risk) OVER (PARTITION BY spec_name, spec_value ORDER BY time_step) AS survival
FROM steps
"""
