"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from collections.abc import Iterable

from wearcast.spec import FLEET


def present(value: str) -> str:
    """Build an expression that returns ``value`` with NaN replaced by null.

    Comparing with NaN is unsafe: DuckDB may optimise the comparison away using Parquet statistics, which exclude NaN.
    """
    return f"if(isnan({value}), NULL, {value})"


def nan_to_null(columns: Iterable[str]) -> str:
    """Build a select list of ``columns`` with NaN replaced by null."""
    return ", ".join(f"{present(column)} AS {column}" for column in columns)


def trends(columns: Iterable[str], window_size: int = FLEET.window) -> str:
    """Build a select list of trend features for ``columns`` over the ordered window named ``series``."""
    frame = f"OVER (series ROWS {window_size - 1} PRECEDING)"
    return ", ".join(
        f"""if(count({column}) {frame} = {window_size}, avg({column}) {frame}, NULL) AS {column}_rolling_mean,
        if(count({column}) {frame} = {window_size}, list_stddev_samp(list({column}) {frame}), NULL) AS {column}_rolling_std,
        {column} - lag({column}) OVER series AS {column}_delta"""
        for column in columns
    )


def imputation_query(source: str) -> str:
    """Build a query that imputes the missing sensor values in ``source``."""
    counter_exprs = (
        f"coalesce({name}, median({name}) OVER (PARTITION BY vehicle_id)) AS {name}"
        for name in FLEET.counters
    )
    bin_exprs = (f"coalesce({name}, 0) AS {name}" for name in FLEET.bins)
    return f"""
    SELECT * REPLACE ({", ".join([*counter_exprs, *bin_exprs])})
    FROM (SELECT * REPLACE ({nan_to_null(FLEET.sensors)}) FROM {source})"""


def features(source: str) -> str:
    """Build a query that computes the feature table from the raw rows in ``source``."""
    return f"""
    SELECT *, {trends(FLEET.trended)} FROM (
        SELECT *, count(*) OVER vehicle AS readout_count, avg(time_step) OVER vehicle AS mean_time_step,
            {", ".join(map(_histogram_shapes, FLEET.histograms))}
        FROM ({imputation_query(source)}) WINDOW vehicle AS (PARTITION BY vehicle_id)
    ) WINDOW series AS (PARTITION BY vehicle_id ORDER BY time_step, readout_id)"""


def _histogram_shapes(family: str) -> str:
    bins = f"[{', '.join(FLEET.bins_of(family))}]"
    shares = f"[x / coalesce(nullif(list_sum({bins}), 0), 1) FOR x IN {bins}]"
    return f"""list_sum([p * (i - 1) FOR p, i IN {shares}]) AS {family}_mean_index,
        -list_sum([p * ln(p) FOR p IN [if(share = 0, 1e-12, share) FOR share IN {shares}]]) AS {family}_entropy,
        list_position({bins}, list_max({bins}))::BIGINT - 1 AS {family}_max_bin"""


CLEAN_READOUTS = imputation_query("readouts")

FEATURE_TABLE = features("readouts")

COUNTER_TRENDS = f"""
SELECT readout_id, vehicle_id, time_step, {trends(FLEET.counters)}
FROM (SELECT readout_id, vehicle_id, time_step, {nan_to_null(FLEET.counters)} FROM readouts)
WINDOW series AS (PARTITION BY vehicle_id ORDER BY time_step, readout_id)
"""

EVENT_TRENDS = f"""
WITH kept AS (
    SELECT user_id, ts, event_id, if(isfinite(value), value, NULL) AS present
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT user_id, row_number() OVER (person ORDER BY ts, event_id, present NULLS LAST) - 1 AS readout_no, event_id,
        coalesce(present, median(present) OVER person) AS x, count(*) OVER person AS readout_count
    FROM kept WINDOW person AS (PARTITION BY user_id)
)
SELECT user_id, readout_no, event_id, x AS filled_value,
    x_rolling_mean AS rolling_mean, x_rolling_std AS rolling_std, x_delta AS delta, readout_count
FROM (SELECT *, {trends(["x"], 3)} FROM numbered WINDOW series AS (PARTITION BY user_id ORDER BY readout_no))
"""

PAST_MEDIANS = f"""
SELECT readout_id, counter, vehicle_id, count(value) OVER earlier AS n_earlier,
    median(value) OVER earlier AS past_median, median(value) OVER (PARTITION BY vehicle_id, counter) AS history_median
FROM (SELECT readout_id, vehicle_id, time_step, {nan_to_null(FLEET.counters)} FROM readouts)
    UNPIVOT INCLUDE NULLS (value FOR counter IN ({", ".join(FLEET.counters)}))
WINDOW earlier AS (
    PARTITION BY vehicle_id, counter ORDER BY time_step, readout_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY value IS NULL
"""

HISTOGRAM_PROFILE = f"""
WITH last_readouts AS (
    SELECT DISTINCT ON (vehicle_id) * FROM readouts ORDER BY vehicle_id, time_step DESC, readout_id DESC
), bins AS (
    SELECT vehicle_id, split_part(bin, '_', 1) AS family, split_part(bin, '_', 2)::INT AS bin_no,
        coalesce(nullif(value, 'NaN'), 0) AS amount
    FROM last_readouts UNPIVOT INCLUDE NULLS (value FOR bin IN ({", ".join(FLEET.bins)}))
), placed AS (
    SELECT *, sum(amount) OVER histogram AS total, row_number() OVER (histogram ORDER BY amount DESC, bin_no) AS place
    FROM bins WINDOW histogram AS (PARTITION BY vehicle_id, family)
)
SELECT in_study_repair AS label, family, bin_no, count(*) AS n_vehicles, avg(amount / total) AS mean_share,
    count(*) FILTER (place = 1) AS n_max_bin
FROM placed JOIN outcomes USING (vehicle_id) WHERE total > 0 GROUP BY ALL
"""

SERIES_POSITIONS = """
SELECT readout_id, vehicle_id, time_step,
    row_number() OVER (ORDER BY vehicle_id, time_step, readout_id) - 1 AS row_no,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step, readout_id) - 1 AS readout_no
FROM readouts
"""

LATEST_MESSAGES = """
SELECT DISTINCT ON (vehicle_id, time_step) * FROM readout_feed ORDER BY sent_at DESC, message_id DESC
"""

MERGED_READOUTS = f"""
SELECT vehicle_id, time_step, readout_id, message_id, {nan_to_null(FLEET.sensors)} FROM (
    ({LATEST_MESSAGES})
    UNION ALL BY NAME (
        SELECT DISTINCT ON (vehicle_id, time_step) * FROM readouts ANTI JOIN readout_feed USING (vehicle_id, time_step)
        ORDER BY readout_id DESC
    )
)
"""

MERGED_OUTCOMES = f"""
WITH winners AS (
    SELECT DISTINCT ON (vehicle_id) * FROM outcome_updates
    WHERE vehicle_id IS NOT NULL AND in_study_repair IN (0, 1) ORDER BY reported_at DESC, update_id DESC
)
SELECT vehicle_id, {nan_to_null(["length_of_study_time_step"])}, in_study_repair, update_id
FROM (SELECT * FROM winners UNION ALL BY NAME SELECT * FROM outcomes ANTI JOIN winners USING (vehicle_id))
"""
