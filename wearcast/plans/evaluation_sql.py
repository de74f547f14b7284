"""DuckDB SQL equivalents of the ``evaluation`` jobs."""

from wearcast.plans.datasets_sql import splits_query
from wearcast.plans.preparation_sql import present

PRESENT_SCORES = "SELECT DISTINCT ON (readout_id) * FROM risk_log WHERE NOT isnan(risk)"

SCORES = f"SELECT * FROM ({PRESENT_SCORES}) JOIN ({splits_query(f'({PRESENT_SCORES})')}) USING (vehicle_id)"


def _with_precision(scores_sql: str, partition_by: str = "true") -> str:
    """Build a query that adds TP, FP, precision and recall per partition, using each row's risk as the threshold."""
    return f"""
    SELECT *, (sum(label) OVER alarms)::BIGINT AS tp, (sum(1 - label) OVER alarms)::BIGINT AS fp,
        tp / (tp + fp) AS precision, coalesce(tp / nullif(sum(label) OVER (PARTITION BY {partition_by}), 0), 0) AS recall
    FROM ({scores_sql}) WINDOW alarms AS (PARTITION BY {partition_by} ORDER BY risk DESC)"""


def _best_f1(scores_sql: str) -> str:
    return f"""
    SELECT risk AS threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1
    FROM ({_with_precision(scores_sql, "split")}) WHERE split = 'validation' ORDER BY f1 DESC, threshold LIMIT 1"""


def _test_predictions(scores_sql: str) -> str:
    return f"""
    SELECT *, (risk >= threshold)::INT AS prediction FROM (
        SELECT *, (SELECT threshold FROM ({_best_f1(scores_sql)})) AS threshold FROM ({_with_precision(scores_sql, "split")})
    ) WHERE split = 'test' AND threshold IS NOT NULL"""


def _test_quality(scores_sql: str) -> str:
    return f"""
    SELECT threshold, count(*) AS n, sum(label)::BIGINT AS n_positive, sum(prediction)::BIGINT AS n_flagged,
        coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
        coalesce(avg(prediction) FILTER (label = 1), 0) AS recall, {_PR_AUC} AS pr_auc, avg(label) AS base_rate
    FROM ({_test_predictions(scores_sql)}) GROUP BY threshold"""


_PR_AUC = "coalesce(avg(precision) FILTER (label = 1), 0)"

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT risk AS threshold, tp, fp, precision, recall FROM ({_with_precision(SCORES)})
"""

AVERAGE_PRECISION = f"""
SELECT split, count(*) AS n_scores, sum(label)::BIGINT AS n_positive, avg(label) AS base_rate, {_PR_AUC} AS pr_auc,
    pr_auc / nullif(base_rate, 0) AS ranking_lift
FROM ({_with_precision(f"SELECT risk, label, unnest([split, 'all']) AS split FROM ({SCORES})", "split")})
GROUP BY split
"""

BEST_F1_THRESHOLD = _best_f1(SCORES)

_THRESHOLD = f"(SELECT threshold FROM ({BEST_F1_THRESHOLD}))"

THRESHOLD_ALARMS = f"""
SELECT readout_id, vehicle_id, risk, threshold, (risk >= threshold)::INT AS prediction, in_study_repair AS label
FROM (SELECT DISTINCT readout_id, vehicle_id, {present("risk")} AS risk, {_THRESHOLD} AS threshold FROM risk_log)
LEFT JOIN outcomes USING (vehicle_id)
"""

CLASSIFICATION_REPORT = f"""
WITH predictions AS ({_test_predictions(SCORES)}), classes AS (
    SELECT class, coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS p,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (label = class) AS n
    FROM (SELECT label, prediction, unnest([0, 1]) AS class FROM predictions) GROUP BY class
)
SELECT class::VARCHAR AS row_name, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, avg((label = prediction)::INT), count(*) FROM predictions HAVING count(*) > 0
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
    FROM classes HAVING count(*) > 0
"""

METRICS_RECORD = f"SELECT recall, precision, pr_auc, base_rate, threshold FROM ({_test_quality(SCORES)})"

INSPECTION_VALUE = f"""
SELECT strategy, 100 * hit_rate AS failures_per_100, hit_rate / nullif(base_rate, 0) AS lift FROM (
    SELECT unnest(['random', 'guided']) AS strategy, unnest([base_rate, precision]) AS hit_rate, base_rate
    FROM ({METRICS_RECORD})
)
"""

METRICS_CARD = f"""
SELECT round_even(100 * recall, 0)::INT AS caught_per_100,
    round_even(precision / nullif(base_rate, 0), 1) AS inspection_lift,
    round_even(pr_auc / nullif(base_rate, 0), 1) AS ranking_lift, round_even(100 * precision, 0)::INT AS true_alarm_pct
FROM ({METRICS_RECORD})
"""

_VEHICLE_SCORES = f"SELECT split, label, avg(risk) AS risk FROM ({SCORES}) GROUP BY vehicle_id, split, label"

VEHICLE_LEVEL_METRICS = f"""
SELECT threshold, n AS n_vehicles, n_positive AS n_repaired, n_flagged, precision, recall, pr_auc, base_rate
FROM ({_test_quality(_VEHICLE_SCORES)})
"""

INSPECTION_POLICY_COSTS = f"""
WITH cheapest AS (
    SELECT risk AS threshold, 20 * tp - (tp + fp) AS saving FROM ({_with_precision(_VEHICLE_SCORES, "split")})
    WHERE split = 'validation' AND saving > 0 ORDER BY saving DESC, threshold DESC LIMIT 1
), best_f1 AS ({_best_f1(_VEHICLE_SCORES)}), judged AS (
    SELECT label, risk, unnest(['none', 'all', 'best_f1', 'cheapest']) AS policy,
        unnest([NULL, 0, (SELECT threshold FROM best_f1), (SELECT threshold FROM cheapest)]) AS threshold
    FROM ({_VEHICLE_SCORES}) WHERE split = 'test'
)
SELECT policy, threshold, count(*) FILTER (risk >= threshold) AS n_flagged,
    count(*) FILTER (label = 1 AND (risk >= threshold) IS NOT TRUE) AS n_missed,
    (n_flagged + 20 * n_missed)::DOUBLE AS cost
FROM judged GROUP BY policy, threshold
"""

_SEGMENT_SCORES = f"""
SELECT * FROM (SELECT * FROM ({SCORES}) LEFT JOIN specifications USING (vehicle_id))
    UNPIVOT INCLUDE NULLS (spec_value FOR spec_name IN (COLUMNS('^spec_')))
"""

METRICS_BY_SPECIFICATION = f"""
SELECT spec_name, spec_value, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_scores, avg(label) AS base_rate,
    avg(risk) AS mean_risk, {_PR_AUC} AS pr_auc
FROM ({_with_precision(_SEGMENT_SCORES, "spec_name, spec_value")}) GROUP BY spec_name, spec_value
"""

ALARM_LEAD_TIMES = f"""
SELECT outcomes.vehicle_id, length_of_study_time_step AS repair_time_step, count(readout_id) AS n_alarms,
    min(time_step) AS first_alarm_time_step, length_of_study_time_step - min(time_step) AS lead_time
FROM outcomes LEFT JOIN (SELECT * FROM ({PRESENT_SCORES}) WHERE risk >= {_THRESHOLD}) AS alarms
    ON alarms.vehicle_id = outcomes.vehicle_id AND time_step <= length_of_study_time_step
WHERE in_study_repair = 1 AND isfinite(length_of_study_time_step)
GROUP BY outcomes.vehicle_id, length_of_study_time_step
"""

RISK_CALIBRATION = f"""
SELECT least(floor(10 * risk), 9)::INT AS bin_no, count(*) AS n_scores, count(DISTINCT vehicle_id) AS n_vehicles,
    avg(risk) AS mean_risk, avg(label) AS failure_rate
FROM ({SCORES}) GROUP BY bin_no
"""
