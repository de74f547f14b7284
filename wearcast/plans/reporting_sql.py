"""DuckDB SQL equivalents of the ``reporting`` jobs."""

from wearcast.plans.evaluation_sql import SCORES


def band_expr(risk: str) -> str:
    """Build an expression that maps ``risk`` to its risk band."""
    return f"CASE WHEN {risk} > 0.7 THEN 'high' WHEN {risk} > 0.4 THEN 'medium' ELSE 'low' END"


def cohort_query(vehicles: str) -> str:
    """Build a query that fills the 18 slots of the timeline chart from ``vehicles``."""
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY max_risk DESC, vehicle_id) - 1 AS place FROM {vehicles}
    ), slots AS (
        SELECT unnest(range(1, 19)) AS slot, f, n
        FROM (SELECT least(6, count(*) FILTER (label = 1)) AS f, count(*) FILTER (label = 0) AS n FROM placed)
    )
    SELECT slot::INT AS slot, vehicle_id, label, max_risk FROM slots JOIN placed
        ON label = (slot <= f)::INT AND place = CASE
            WHEN slot <= f THEN slot - 1 WHEN slot = 18 THEN n - 1 ELSE floor((slot - f - 1) * ((n - 1) / (17 - f))) END
    """


_BANDS = "unnest(['high', 'medium', 'low'])"

VEHICLE_RISK_BANDS = f"""
SELECT vehicle_id, label, count(*) AS n_scores, avg(risk) AS mean_risk, max(risk) AS max_risk,
    {band_expr("mean_risk")} AS band
FROM ({SCORES}) GROUP BY vehicle_id, label
"""

BAND_SUMMARY = f"""
SELECT band, count(label) AS n_vehicles, 100 * n_vehicles / nullif(sum(n_vehicles) OVER (), 0) AS pct,
    count(*) FILTER (label = 1) AS n_failed, avg(label) AS failure_rate
FROM (SELECT {_BANDS} AS band) LEFT JOIN ({VEHICLE_RISK_BANDS}) USING (band) GROUP BY band
"""

BAND_MIGRATION = f"""
SELECT band, candidate_band, count(label) AS n_vehicles, count(*) FILTER (label = 1) AS n_failed,
    avg(label) AS failure_rate
FROM (SELECT band, {_BANDS} AS candidate_band FROM (SELECT {_BANDS} AS band)) LEFT JOIN (
    SELECT label, {band_expr("avg(risk)")} AS band, {band_expr("avg(candidate_risk)")} AS candidate_band
    FROM ({SCORES}) WHERE NOT isnan(candidate_risk) GROUP BY vehicle_id, label
) USING (band, candidate_band) GROUP BY band, candidate_band
"""

INSPECTION_QUEUE = f"""
SELECT vehicle_id, (row_number() OVER (ORDER BY mean_risk DESC, vehicle_id))::INT AS rank,
    100 * mean_risk AS risk_pct, label
FROM ({VEHICLE_RISK_BANDS}) QUALIFY rank <= 40
"""

GAIN_CURVE = f"""
WITH ranked AS (
    SELECT row_number() OVER queue AS n_inspected, (sum(label) OVER queue)::BIGINT AS n_found,
        count(*) OVER () AS n_vehicles, sum(label) OVER () AS n_failed
    FROM ({VEHICLE_RISK_BANDS}) WINDOW queue AS (ORDER BY mean_risk DESC, vehicle_id)
)
SELECT pct::INT AS budget_pct, n_inspected, n_found, n_found / nullif(n_failed, 0) AS caught_share,
    100 * n_found / n_inspected AS failures_per_100, caught_share / (n_inspected / n_vehicles) AS lift
FROM range(1, 101) AS budgets(pct) JOIN ranked ON n_inspected = (pct * n_vehicles + 99) // 100
"""

HIGHEST_RISK_READOUT = f"""
SELECT readout_id, vehicle_id, time_step, risk, label, count(*) OVER (PARTITION BY risk) AS n_tied
FROM ({SCORES}) ORDER BY risk DESC, vehicle_id, time_step, readout_id LIMIT 1
"""

TIMELINE_COHORT = cohort_query(f"({VEHICLE_RISK_BANDS})")

RISK_TIMELINES = f"""
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step, readout_id) - 1 AS readout_no,
    readout_id, time_step, 100 * risk AS risk_pct, label
FROM ({SCORES}) SEMI JOIN ({TIMELINE_COHORT}) USING (vehicle_id)
"""
