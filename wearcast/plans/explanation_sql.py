"""DuckDB SQL equivalents of the ``explanation`` jobs, computing SHAP values by enumerating feature coalitions."""

from wearcast.plans.scoring_sql import HOLDOUT_FEATURES, HOLDOUT_VEHICLES, scoring_ctes

_ATTRIBUTION_CTES = f"""
{scoring_ctes(HOLDOUT_FEATURES)}, edges AS (
    SELECT parent.*, child.node_id AS child_id, child.node_id = parent.left_id AS is_left,
        child.cover / parent.cover AS share
    FROM model_nodes AS parent JOIN model_nodes AS child
        ON child.tree_no = parent.tree_no AND child.node_id IN (parent.left_id, parent.right_id)
), ancestry AS (
    SELECT node_id AS leaf, leaf_value AS worth, node_id AS child_id FROM model_nodes WHERE is_leaf
    UNION ALL SELECT leaf, worth, node_id FROM ancestry JOIN edges USING (child_id)
), steps AS (
    SELECT * FROM ancestry JOIN edges USING (child_id)
), players AS (
    SELECT leaf, worth, feature, product(share) AS share, (count(*) OVER (PARTITION BY leaf))::INT AS n,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS flag
    FROM steps GROUP BY leaf, worth, feature
), coalitions AS (
    SELECT leaf, known, bit_count(known) AS size, worth * product(if(known & flag > 0, 1, share)) AS worth_if_followed
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM players) GROUP BY leaf, worth, known
), payouts AS (
    SELECT leaf, feature, followed, sum(worth_if_followed / factorial(n) * if(
        known & flag > 0, factorial(size - 1) * factorial(n - size), -factorial(size) * factorial(n - size - 1)
    )) AS payout
    FROM (SELECT *, unnest(range(1 << n)) AS followed FROM players) JOIN coalitions USING (leaf)
    WHERE known & followed = known GROUP BY leaf, feature, followed
), patterns AS (
    SELECT readout_id, leaf,
        bit_or(flag) - bit_or(if(coalesce(value <= threshold, missing_left) = is_left, 0, flag)) AS followed
    FROM steps JOIN players USING (leaf, feature) JOIN inputs USING (feature) GROUP BY readout_id, leaf
), attributions AS (
    SELECT readout_id, feature, value, coalesce(shap, 0) AS shap, (
        SELECT sum(node.leaf_value * node.cover / root.cover)
        FROM model_nodes AS node JOIN model_nodes AS root USING (tree_no) WHERE root.node_depth = 0
    ) AS base_value
    FROM inputs LEFT JOIN (
        SELECT readout_id, feature, sum(payout) AS shap FROM patterns JOIN payouts USING (leaf, followed) GROUP BY ALL
    ) USING (readout_id, feature)
), ranking AS (
    SELECT feature, (row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature))::INT AS rank,
        avg(abs(shap)) AS mean_abs_shap, count(*) AS n_readouts
    FROM attributions GROUP BY feature QUALIFY rank <= 20
)"""

READOUT_ATTRIBUTIONS = f"{_ATTRIBUTION_CTES} SELECT * FROM attributions"

ATTRIBUTION_RANKING = f"{_ATTRIBUTION_CTES} SELECT * FROM ranking"

ATTRIBUTION_WATERFALL = f"""
{_ATTRIBUTION_CTES}, placed AS (
    SELECT *, least(row_number() OVER (ORDER BY abs(shap) DESC, feature), 10)::INT AS rank FROM attributions
    WHERE readout_id = (SELECT readout_id FROM scored ORDER BY margin DESC, vehicle_id, time_step, readout_id LIMIT 1)
)
SELECT rank, readout_id, if(rank < 10, min(feature), 'other') AS feature, if(rank < 10, min(value), NULL) AS value,
    sum(shap) AS shap, base_value, base_value + sum(sum(shap)) OVER (ORDER BY rank) AS running_total
FROM placed GROUP BY rank, readout_id, base_value
"""

ATTRIBUTION_DIRECTION = f"""
{_ATTRIBUTION_CTES}
SELECT feature, CASE WHEN value IS NULL THEN 'missing' WHEN value > mean THEN 'high' ELSE 'low' END AS value_side,
    count(*) AS n_readouts, avg(shap) AS mean_shap, min(shap) AS min_shap, max(shap) AS max_shap
FROM (SELECT *, avg(value) OVER (PARTITION BY feature) AS mean FROM attributions SEMI JOIN ranking USING (feature))
GROUP BY ALL
"""

ATTRIBUTION_BY_SENSOR = f"""
{_ATTRIBUTION_CTES}
SELECT sensor, (row_number() OVER (ORDER BY avg(abs(pooled)) DESC, sensor))::INT AS rank, n_inputs,
    avg(pooled) AS mean_shap, avg(abs(pooled)) AS mean_abs_shap
FROM (
    SELECT readout_id, split_part(feature, '_', 1) AS sensor, count(*)::INT AS n_inputs, sum(shap) AS pooled
    FROM attributions GROUP BY ALL
) GROUP BY sensor, n_inputs
"""

INSPECTION_QUEUE_REASONS = f"""
{_ATTRIBUTION_CTES}
SELECT vehicle_id, (row_number() OVER (PARTITION BY vehicle_id ORDER BY avg(shap) DESC, feature))::INT AS reason_no,
    queue_rank, mean_risk, feature, avg(shap) AS mean_shap
FROM attributions JOIN feature_rows USING (readout_id) JOIN ({HOLDOUT_VEHICLES}) USING (vehicle_id)
WHERE queue_rank IS NOT NULL GROUP BY vehicle_id, queue_rank, mean_risk, feature QUALIFY reason_no <= 3
"""
