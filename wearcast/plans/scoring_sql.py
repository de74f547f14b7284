"""DuckDB SQL equivalents of the ``scoring`` jobs."""

from wearcast.plans.datasets_sql import VEHICLE_SPLITS
from wearcast.plans.preparation_sql import FEATURE_TABLE, features
from wearcast.plans.reporting_sql import band_expr, cohort_query
from wearcast.spec import FLEET


def scoring_ctes(source: str) -> str:
    """Build a ``WITH`` clause that scores the rows of the ``source`` query by traversing the stored trees.

    It defines ``feature_rows``, ``inputs`` (unpivoted features), ``reached`` (one leaf per row and tree) and ``scored``.
    """
    return f"""
    WITH RECURSIVE feature_rows AS MATERIALIZED ({source}), inputs AS MATERIALIZED (
        SELECT readout_id, feature, value
        FROM feature_rows UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FLEET.model_inputs)}))
    ), visits AS (
        SELECT readout_id, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0)) AS node_id
        FROM feature_rows
        UNION ALL
        SELECT readout_id, if(coalesce(value <= threshold, missing_left), left_id, right_id)
        FROM visits JOIN model_nodes USING (node_id) JOIN inputs USING (readout_id, feature)
    ), reached AS (
        SELECT readout_id, tree_no, leaf_value FROM visits JOIN model_nodes USING (node_id) WHERE is_leaf
    ), scored AS (
        SELECT *, 1 / (1 + exp(-margin)) AS risk FROM feature_rows
        JOIN (SELECT readout_id, sum(leaf_value ORDER BY tree_no) AS margin FROM reached GROUP BY 1) USING (readout_id)
    )"""


HOLDOUT_FEATURES = f"""
SELECT *, in_study_repair AS label
FROM ({FEATURE_TABLE}) JOIN outcomes USING (vehicle_id) JOIN holdout_vehicles USING (vehicle_id)
"""

READOUT_SCORES = f"""
{scoring_ctes(FEATURE_TABLE)}
SELECT readout_id, vehicle_id, time_step, margin, risk, n_missing_inputs FROM scored
JOIN (SELECT readout_id, (count(*) - count(value))::INT AS n_missing_inputs FROM inputs GROUP BY 1) USING (readout_id)
"""

LATEST_VEHICLE_RISK = f"""
{scoring_ctes(FEATURE_TABLE)}
SELECT vehicle_id, readout_id, time_step, risk, lag(risk) OVER series AS previous_risk,
    risk - previous_risk AS risk_change, {band_expr("risk")} AS band
FROM scored WINDOW series AS (PARTITION BY vehicle_id ORDER BY time_step, readout_id)
QUALIFY lead(readout_id) OVER series IS NULL
"""

HOLDOUT_VEHICLES = f"""
SELECT vehicle_id, label, count(*) AS n_readouts, avg(risk) AS mean_risk, max(risk) AS max_risk,
    {band_expr("mean_risk")} AS band,
    nullif(least(row_number() OVER (ORDER BY mean_risk DESC, vehicle_id), 41), 41)::INT AS queue_rank
FROM scored GROUP BY vehicle_id, label
"""

FLEET_RISK_REPORT = f"""
{scoring_ctes(HOLDOUT_FEATURES)}, vehicles AS ({HOLDOUT_VEHICLES})
SELECT *, vehicle_id IN (SELECT vehicle_id FROM ({cohort_query("vehicles")})) AS in_timeline FROM vehicles
"""

VALIDATION_LOSS_CURVE = f"""
{scoring_ctes(f"SELECT * FROM ({FEATURE_TABLE}) JOIN ({VEHICLE_SPLITS}) USING (vehicle_id) WHERE split = 'validation'")},
staged AS (
    SELECT tree_no, label, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY readout_id ORDER BY tree_no))) AS p
    FROM reached JOIN feature_rows USING (readout_id)
), losses AS MATERIALIZED (
    SELECT tree_no, avg(-ln(if(label = 1, p, 1 - p))) AS logloss FROM staged GROUP BY tree_no
), progress AS (
    SELECT *, (min((logloss, tree_no)) OVER (ORDER BY tree_no))[2] AS best_so_far FROM losses
), stop AS (
    SELECT * FROM progress
    WHERE tree_no - best_so_far >= 50 OR tree_no = (SELECT max(tree_no) FROM losses) ORDER BY tree_no LIMIT 1
)
SELECT tree_no, logloss, tree_no <= (SELECT tree_no FROM stop) AS is_reached,
    tree_no = (SELECT best_so_far FROM stop) AS is_best
FROM losses
"""

# Replicate each vehicle and its readouts up to each cutoff, with surrogate ids that are unique to that cutoff.
_BACKTEST_READOUTS = """(
SELECT readouts.* REPLACE (4 * vehicle_id + k AS vehicle_id, 4 * readout_id + k AS readout_id),
    vehicle_id AS own_vehicle_id, readout_id AS own_readout_id, (100 * k)::DOUBLE AS cutoff,
    CASE WHEN in_study_repair = 1 AND length <= cutoff + 100 THEN 1 WHEN length >= cutoff + 100 THEN 0 END AS label
FROM readouts JOIN holdout_vehicles USING (vehicle_id)
JOIN (SELECT *, length_of_study_time_step AS length, unnest([1, 2, 3, 4]) AS k FROM outcomes) USING (vehicle_id)
WHERE time_step <= 100 * k AND isfinite(length) AND length > 100 * k
)"""

BACKTEST_SCORES = f"""
{scoring_ctes(features(_BACKTEST_READOUTS))}, last_known AS (
    SELECT DISTINCT ON (scored.vehicle_id) cutoff, own_vehicle_id, own_readout_id, risk, label
    FROM scored ORDER BY time_step DESC, readout_id DESC
), ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY cutoff ORDER BY risk DESC) AS precision_here FROM last_known
)
SELECT cutoff, own_vehicle_id AS vehicle_id, own_readout_id AS readout_id, risk, label,
    avg(label) OVER whole AS base_rate,
    if(base_rate > 0, avg(precision_here) FILTER (label = 1) OVER whole, base_rate) AS pr_auc
FROM ranked WINDOW whole AS (PARTITION BY cutoff)
"""
