"""DuckDB reference SQL for the scraped-gauge jobs in ``asterion.plans.history``."""

from __future__ import annotations

from asterion.plans.lake_sql import ACCEPTED_LAKE_RECORDS

# Timestamps are returned as UTC wall-clock TIMESTAMP values.

FLEET_DETECTED_TOTAL = """
WITH valid AS (
    SELECT metric, labels['instance'] AS instance, step_ts, value
    FROM scrape_samples
    WHERE metric IN ('asteroid_total', 'asteroid_threat_high_total', 'asteroid_threat_medium_total',
                     'asteroid_threat_low_total')
      AND value IS NOT NULL AND NOT isnan(value)
),
latest AS (
    SELECT metric, instance, value,
           row_number() OVER (PARTITION BY metric, instance ORDER BY step_ts DESC, value DESC) AS rn
    FROM valid
)
SELECT metric, sum(value) AS value, CAST(count(*) AS BIGINT) AS instances
FROM latest
WHERE rn = 1
GROUP BY metric
"""

THREAT_HISTORY = ACCEPTED_LAKE_RECORDS + """
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AS window_start, threat_level,
       CAST(count(*) AS BIGINT) AS rows
FROM accepted
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

OBJECTS_DETECTED_OVER_TIME = ACCEPTED_LAKE_RECORDS + """
SELECT TIMESTAMP '2025-03-15 12:00:00' AS step_ts,
       CAST(count(*) FILTER (WHERE event_time <= TIMESTAMPTZ '2025-03-15 12:00:00+00:00') AS BIGINT) AS total
FROM accepted
"""

RUNNING_COUNTS = ACCEPTED_LAKE_RECORDS + """
, grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-31 00:00:00',
                                  INTERVAL 15 SECOND)) AS step_ts
),
metrics(metric, level) AS (VALUES ('asteroid_total', NULL), ('asteroid_threat_high_total', 'ALTO'),
                                  ('asteroid_threat_medium_total', 'MEDIO'), ('asteroid_threat_low_total', 'BAJO')),
timed AS (SELECT event_time AT TIME ZONE 'UTC' AS t, threat_level FROM accepted WHERE event_time IS NOT NULL),
per_step AS (
    SELECT m.metric, greatest(TIMESTAMP '2025-03-01 00:00:00',
                              TIMESTAMP '2025-03-01 00:00:00'
                              + INTERVAL 15 SECOND * CAST(ceil(epoch(t - TIMESTAMP '2025-03-01 00:00:00') / 15) AS BIGINT))
             AS step_ts,
           count(*) AS n
    FROM timed JOIN metrics m ON m.level IS NULL OR m.level = timed.threat_level
    GROUP BY 1, 2
)
SELECT g.step_ts, m.metric,
       CAST(coalesce(sum(p.n) OVER (PARTITION BY m.metric ORDER BY g.step_ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS value
FROM grid g CROSS JOIN metrics m
LEFT JOIN per_step p ON p.metric = m.metric AND p.step_ts = g.step_ts
"""

FILTER_TIME_RANGE = "SELECT * FROM (" + RUNNING_COUNTS + """) WHERE step_ts BETWEEN TIMESTAMP '2025-03-15 11:00:00'
                                                         AND TIMESTAMP '2025-03-15 12:00:00'
"""

# Every series' last values at each daily step from its first record on.
SERIES_HISTORY_ROWS = ACCEPTED_LAKE_RECORDS + """
, grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-31 00:00:00',
                                  INTERVAL 1 DAY)) AS step_ts
),
timed AS (
    SELECT object_id, threat_level, event_time AT TIME ZONE 'UTC' AS t, path, line_no,
           coalesce(CASE WHEN isnan(mass_kg) THEN 0.0 ELSE mass_kg END, 0.0) AS mass_kg,
           coalesce(CASE WHEN isnan(density_kg_m3) THEN 0.0 ELSE density_kg_m3 END, 0.0) AS density_kg_m3,
           coalesce(CASE WHEN isnan(min_distance_au) THEN 0.0 ELSE min_distance_au END, 0.0) AS min_distance_au,
           coalesce(CASE WHEN isnan(impact_probability) THEN 0.0 ELSE impact_probability END, 0.0)
               AS impact_probability,
           coalesce(CASE WHEN isnan(orbital_period_days) THEN 0.0 ELSE orbital_period_days END, 0.0)
               AS orbital_period_days
    FROM accepted
    WHERE event_time IS NOT NULL
),
ranked AS (
    SELECT g.step_ts, r.*,
           row_number() OVER (PARTITION BY g.step_ts, r.object_id, r.threat_level
                              ORDER BY r.t DESC, r.path DESC, r.line_no DESC) AS rn
    FROM grid g JOIN timed r ON r.t <= g.step_ts
),
series_history AS (
    SELECT step_ts, object_id, threat_level, mass_kg, density_kg_m3, min_distance_au, impact_probability,
           orbital_period_days
    FROM ranked WHERE rn = 1
)
"""

SERIES_HISTORY = SERIES_HISTORY_ROWS + """
SELECT * FROM series_history
"""

MIN_DISTANCE_PANEL = SERIES_HISTORY_ROWS + """
SELECT step_ts, object_id, max(min_distance_au) AS value FROM series_history GROUP BY 1, 2
"""

MASS_DENSITY_PANEL = SERIES_HISTORY_ROWS + """
, maxima AS (
    SELECT step_ts, object_id, 'mass' AS measure, object_id || ' – Masa' AS label, max(mass_kg) AS value
    FROM series_history GROUP BY 1, 2
    UNION ALL
    SELECT step_ts, object_id, 'density', object_id || ' – Densidad', max(density_kg_m3)
    FROM series_history GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY step_ts, measure ORDER BY value DESC, object_id) AS INTEGER) AS rank
FROM maxima
"""

TOP_RISK_OVER_TIME = SERIES_HISTORY_ROWS + """
SELECT step_ts, rank, object_id, threat_level, impact_probability FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY step_ts
                                      ORDER BY impact_probability DESC, object_id, threat_level) AS INTEGER) AS rank
    FROM series_history)
WHERE rank <= 50
"""

LAST_NOT_NULL = """
SELECT metric, labels['instance'] AS instance, labels['job'] AS job, labels['object_id'] AS object_id,
       labels['threat_level'] AS threat_level, labels['json_raw'] AS json_raw,
       step_ts AT TIME ZONE 'UTC' AS step_ts, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, labels ORDER BY step_ts DESC, value DESC) AS rn
    FROM scrape_samples
    WHERE value IS NOT NULL AND NOT isnan(value)
)
WHERE rn = 1
"""

TOP_RISK_PER_STEP = """
WITH per_series AS (
    SELECT step_ts, labels, max(value) AS value
    FROM scrape_samples
    WHERE metric = 'asteroid_impact_probability' AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY step_ts, labels
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY step_ts
                                 ORDER BY value DESC, labels['object_id'], labels['threat_level'],
                                          labels['instance'], labels['job']) AS rank
    FROM per_series
)
SELECT step_ts AT TIME ZONE 'UTC' AS step_ts, CAST(rank AS INTEGER) AS rank, labels['instance'] AS instance,
       labels['object_id'] AS object_id, labels['threat_level'] AS threat_level, value
FROM ranked
WHERE rank <= 50
"""

DETECTION_RATE = """
WITH steps AS (
  SELECT metric, labels['instance'] AS instance, step_ts, max(value) AS value
  FROM scrape_samples
  WHERE metric IN ('asteroid_total', 'asteroid_threat_high_total', 'asteroid_threat_medium_total',
                   'asteroid_threat_low_total') AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL),
compared AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, instance ORDER BY step_ts) AS before FROM steps)
SELECT metric, date_trunc('hour', step_ts AT TIME ZONE 'UTC') AS hour,
  sum(CASE WHEN value >= before THEN value - before ELSE value END) AS detected,
  count(*) FILTER (value < before) AS restarts,
  count(DISTINCT coalesce(instance, '')) AS instances
FROM compared GROUP BY ALL
"""


STATEMENTS = {
    "fleet_detected_total": FLEET_DETECTED_TOTAL,
    "detection_rate": DETECTION_RATE,
    "last_not_null": LAST_NOT_NULL,
    "top_risk_per_step": TOP_RISK_PER_STEP,
    "series_history": SERIES_HISTORY,
    "min_distance_panel": MIN_DISTANCE_PANEL,
    "mass_density_panel": MASS_DENSITY_PANEL,
    "top_risk_over_time": TOP_RISK_OVER_TIME,
    "threat_history": THREAT_HISTORY,
    "objects_detected_over_time": OBJECTS_DETECTED_OVER_TIME,
    "running_counts": RUNNING_COUNTS,
    "filter_time_range": FILTER_TIME_RANGE,
}
