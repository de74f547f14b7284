"""DuckDB SQL queries that reproduce the final output of the ``monitoring`` jobs."""

from wearcast.plans.evaluation_sql import PRESENT_SCORES, SCORES
from wearcast.plans.preparation_sql import (
    MERGED_READOUTS,
    LATEST_MESSAGES,
    features,
    trends,
    nan_to_null,
)
from wearcast.plans.reporting_sql import band_expr
from wearcast.plans.scoring_sql import scoring_ctes
from wearcast.spec import FLEET

_ALARMS = f"SELECT * FROM ({PRESENT_SCORES}) WHERE risk >= 0.7"

DAILY_SENSOR_GAPS = f"""
SELECT sent_at::DATE AS sent_date, column_name, count(*) AS n_messages,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS n_late,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, n_missing / n_messages AS missing_share
FROM (SELECT DISTINCT ON (message_id) * FROM readout_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(FLEET.sensors)}))
GROUP BY sent_date, column_name
"""

FEED_COUNTER_TRENDS = f"""
SELECT vehicle_id, time_step, message_id, {trends(FLEET.counters)}
FROM (SELECT vehicle_id, time_step, message_id, {nan_to_null(FLEET.counters)} FROM ({LATEST_MESSAGES}))
WINDOW series AS (PARTITION BY vehicle_id ORDER BY time_step)
"""

_RENUMBERED_READOUTS = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY vehicle_id, time_step) AS readout_id) FROM ({MERGED_READOUTS})
)"""

FEED_SCORES = f"""
{scoring_ctes(f"SELECT * FROM ({features(_RENUMBERED_READOUTS)}) WHERE message_id IS NOT NULL")}
SELECT vehicle_id, time_step, message_id, risk, {band_expr("risk")} AS band FROM scored
"""

CURRENT_VEHICLE_RISK = f"""
SELECT vehicle_id, count(*) AS n_scores, avg(risk) AS mean_risk, max(risk) AS max_risk,
    last(risk ORDER BY time_step, readout_id) AS latest_risk, {band_expr("mean_risk")} AS band
FROM ({PRESENT_SCORES}) GROUP BY vehicle_id
"""

WEEKLY_ALARM_PRECISION = f"""
SELECT date_trunc('week', scored_at)::DATE AS week_start,
    count(*) FILTER (risk >= 0.7 AND label = 1) AS tp, count(*) FILTER (risk >= 0.7 AND label = 0) AS fp,
    count(*) FILTER (risk < 0.7 AND label = 1) AS fn, count(*) FILTER (risk < 0.7 AND label = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ({SCORES}) GROUP BY week_start
"""

ALARM_EPISODES = f"""
WITH marked AS (
    SELECT *, scored_at > lag(scored_at) OVER (PARTITION BY vehicle_id ORDER BY scored_at) + INTERVAL 14 DAYS AS is_new
    FROM ({_ALARMS})
)
SELECT vehicle_id, min(scored_at) AS started_at, max(scored_at) AS ended_at, count(*) AS n_alarms, max(risk) AS max_risk
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY vehicle_id ORDER BY scored_at) AS episode_no FROM marked)
GROUP BY vehicle_id, episode_no
"""

ALARMS_BEFORE_REPAIRS = f"""
SELECT update_id, repairs.vehicle_id, reported_at, count(readout_id) AS n_alarms, min(scored_at) AS first_alarm_at,
    max(risk) AS max_risk
FROM (SELECT DISTINCT ON (update_id) * FROM outcome_updates) AS repairs LEFT JOIN ({_ALARMS}) AS alarms
    ON alarms.vehicle_id = repairs.vehicle_id AND scored_at BETWEEN reported_at - INTERVAL 90 DAYS AND reported_at
WHERE repairs.vehicle_id IS NOT NULL AND in_study_repair = 1
GROUP BY ALL
"""
