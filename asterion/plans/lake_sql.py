"""DuckDB reference SQL for the lake jobs in ``asterion.plans.lake``.

Each statement restates what its job returns, independently of Spark: the
committed-file rule, JSON acceptance, the level default and the reductions.
Statements read ``lake_lines`` and ``alert_rules`` as views.
"""

from __future__ import annotations


def _number(field: str) -> str:
    """A stored JSON number as DOUBLE (NaN kept); null when absent, null or not a number."""
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(j ->> '$.{field}' AS DOUBLE) END")


def _zero_if_missing(field: str) -> str:
    return f"CASE WHEN {field} IS NULL OR isnan({field}) THEN 0.0 ELSE {field} END"


# Committed data lines parsed as JSON objects, then the accepted records among them.
ACCEPTED_LAKE_RECORDS = rf"""
WITH lake_log AS (
    SELECT try_cast(line AS JSON) ->> '$.path' AS uri
    FROM lake_lines
    WHERE starts_with(path, 'lake/_spark_metadata/')
),
lake_data AS (
    SELECT path, line_no, line
    FROM lake_lines
    WHERE starts_with(path, 'lake/topic=') AND ends_with(path, '.json')
),
committed AS (
    SELECT DISTINCT f.path
    FROM (SELECT DISTINCT path FROM lake_data) f
    JOIN lake_log l ON l.uri IS NOT NULL AND ends_with(l.uri, '/' || f.path)
),
committed_lines AS (
    SELECT path, line_no, line, try_cast(line AS JSON) AS j
    FROM lake_data
    WHERE path IN (SELECT path FROM committed)
),
lake_objects AS (
    SELECT path, line_no, j,
           j ->> '$.object_id' AS object_id,
           j ->> '$.threat_level' AS stored_level,
           j ->> '$.timestamp' AS ts_text,
           {_number('mass_kg')} AS mass_kg,
           {_number('density_kg_m3')} AS density_kg_m3,
           {_number('min_distance_au')} AS min_distance_au,
           {_number('impact_probability')} AS impact_probability,
           {_number('orbital_period_days')} AS orbital_period_days,
           {_number('diameter_m')} AS diameter_m,
           {_number('celestial_coords.ra_hours')} AS ra_hours,
           {_number('celestial_coords.dec_degrees')} AS dec_degrees,
           {_number('observation_id')} AS observation_id
    FROM committed_lines
    WHERE json_type(j) = 'OBJECT'
),
accepted AS (
    SELECT *,
           coalesce(stored_level, 'BAJO') AS threat_level,
           CASE WHEN regexp_full_match(ts_text,
                     '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
                THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN ts_text
                                   ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS event_time
    FROM lake_objects
    WHERE object_id IS NOT NULL AND (stored_level IS NULL OR stored_level IN ('ALTO', 'MEDIO', 'BAJO'))
),
levels(threat_level) AS (VALUES ('ALTO'), ('MEDIO'), ('BAJO')),
latest AS (
    SELECT object_id, threat_level,
           {_zero_if_missing('mass_kg')} AS mass_kg,
           {_zero_if_missing('density_kg_m3')} AS density_kg_m3,
           {_zero_if_missing('min_distance_au')} AS min_distance_au,
           {_zero_if_missing('impact_probability')} AS impact_probability,
           {_zero_if_missing('orbital_period_days')} AS orbital_period_days
    FROM (SELECT *, row_number() OVER (PARTITION BY object_id, threat_level
                                       ORDER BY event_time DESC NULLS LAST, path DESC, line_no DESC) AS rn
          FROM accepted)
    WHERE rn = 1
)
"""

TOTAL_COUNT = ACCEPTED_LAKE_RECORDS + """
SELECT CAST(count(*) AS BIGINT) AS total FROM accepted
"""

THREAT_COUNTS = ACCEPTED_LAKE_RECORDS + """
SELECT l.threat_level, CAST(count(a.path) AS BIGINT) AS rows
FROM levels l LEFT JOIN accepted a ON a.threat_level = l.threat_level
GROUP BY l.threat_level
"""

THREAT_DISTRIBUTION = ACCEPTED_LAKE_RECORDS + """
SELECT l.threat_level, CAST(count(a.path) AS BIGINT) AS rows,
       count(a.path) / nullif((SELECT count(*) FROM accepted), 0) AS share
FROM levels l LEFT JOIN accepted a ON a.threat_level = l.threat_level
GROUP BY l.threat_level
"""

STACK_SERIES = ACCEPTED_LAKE_RECORDS + """
SELECT CASE l.threat_level WHEN 'ALTO' THEN 'asteroid_threat_high_total'
                           WHEN 'MEDIO' THEN 'asteroid_threat_medium_total'
                           ELSE 'asteroid_threat_low_total' END AS series,
       CAST(count(a.path) AS DOUBLE) AS value
FROM levels l LEFT JOIN accepted a ON a.threat_level = l.threat_level
GROUP BY l.threat_level
"""

LATEST_SERIES = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, threat_level, mass_kg, density_kg_m3, min_distance_au, impact_probability,
       orbital_period_days
FROM latest
"""

FILL_DEFAULTS = ACCEPTED_LAKE_RECORDS + f"""
SELECT path, line_no, object_id, threat_level,
       {_zero_if_missing('mass_kg')} AS mass_kg,
       {_zero_if_missing('density_kg_m3')} AS density_kg_m3,
       {_zero_if_missing('min_distance_au')} AS min_distance_au,
       {_zero_if_missing('impact_probability')} AS impact_probability,
       {_zero_if_missing('orbital_period_days')} AS orbital_period_days
FROM accepted
"""

MAX_DISTANCE_BY_OBJECT = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, max(min_distance_au) AS value FROM latest GROUP BY object_id
"""

MAX_MASS_BY_OBJECT = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, max(mass_kg) AS value FROM latest GROUP BY object_id
"""

MAX_DENSITY_BY_OBJECT = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, max(density_kg_m3) AS value FROM latest GROUP BY object_id
"""

FILTER_LEVELS = ACCEPTED_LAKE_RECORDS + """
SELECT * FROM latest WHERE threat_level IN ('ALTO', 'MEDIO')
"""

FILTER_PERIOD = ACCEPTED_LAKE_RECORDS + """
SELECT * FROM latest WHERE orbital_period_days <= 500
"""

TOP_RISK = ACCEPTED_LAKE_RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY impact_probability DESC, object_id, threat_level) AS INTEGER) AS rank,
       object_id, threat_level, impact_probability
FROM latest
ORDER BY impact_probability DESC, object_id, threat_level
LIMIT 50
"""

DISTINCT_LEVELS = ACCEPTED_LAKE_RECORDS + """
SELECT DISTINCT threat_level FROM accepted
"""

DISTINCT_OBJECTS = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, CAST(count(*) AS BIGINT) AS records FROM accepted GROUP BY object_id
"""

RISK_SUMMARY = ACCEPTED_LAKE_RECORDS + f"""
SELECT l.threat_level,
       CAST(count(a.path) AS BIGINT) AS records,
       CAST(count(DISTINCT a.object_id) AS BIGINT) AS objects,
       sum({_zero_if_missing('a.impact_probability')}) AS total_probability,
       avg({_zero_if_missing('a.impact_probability')}) AS mean_probability,
       max({_zero_if_missing('a.impact_probability')}) AS max_probability
FROM levels l LEFT JOIN accepted a ON a.threat_level = l.threat_level
GROUP BY l.threat_level
"""

SPLIT_CORRUPT = ACCEPTED_LAKE_RECORDS + """
SELECT path, line_no,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
            WHEN j ->> '$.object_id' IS NULL THEN 'missing_id'
            WHEN j ->> '$.threat_level' IS NOT NULL
                 AND j ->> '$.threat_level' NOT IN ('ALTO', 'MEDIO', 'BAJO') THEN 'bad_level'
       END AS reason
FROM committed_lines
"""

SKY_CELL_COUNTS = ACCEPTED_LAKE_RECORDS + """
SELECT CAST(((floor(ra_hours) % 24) + 24) % 24 AS INTEGER) AS ra_cell,
       CAST(greatest(-90, least(80, floor(dec_degrees / 10) * 10)) AS INTEGER) AS dec_cell,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT object_id) AS BIGINT) AS objects,
       CAST(count(*) FILTER (WHERE threat_level = 'ALTO') AS BIGINT) AS high
FROM accepted
WHERE ra_hours IS NOT NULL AND dec_degrees IS NOT NULL
GROUP BY 1, 2
"""

REPLICA_SPREAD = ACCEPTED_LAKE_RECORDS + """
SELECT CAST(observation_id AS BIGINT) AS observation_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT threat_level) AS BIGINT) AS levels,
       max(ra_hours) - min(ra_hours) AS ra_spread,
       max(dec_degrees) - min(dec_degrees) AS dec_spread
FROM accepted
WHERE observation_id IS NOT NULL
GROUP BY 1
"""

DESIGNATION_COLLISIONS = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, CAST(count(DISTINCT observation_id) AS BIGINT) AS observations,
       CAST(count(*) AS BIGINT) AS records
FROM accepted
WHERE observation_id IS NOT NULL
GROUP BY object_id
HAVING count(DISTINCT observation_id) >= 2
"""

THRESHOLD_ALERTS = ACCEPTED_LAKE_RECORDS + """
, measured AS (
    SELECT a.path, a.line_no, a.object_id, r.rule_id, r.rule_name, r.severity, r.comparison, r.threshold,
           CASE WHEN json_type(a.j, '$.' || r.measure) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(a.j ->> ('$.' || r.measure) AS DOUBLE) END AS value
    FROM accepted a, alert_rules r
    WHERE r.enabled
)
SELECT path, line_no, rule_id, object_id, rule_name, severity, value
FROM measured
WHERE value IS NOT NULL AND NOT isnan(value)
  AND CASE comparison WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
                      WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold ELSE false END
"""

ORPHAN_LAKE_FILES = ACCEPTED_LAKE_RECORDS + """
SELECT path, CAST(count(*) AS BIGINT) AS lines,
       coalesce(json_type(try_cast(arg_max(line, line_no) AS JSON)), '') <> 'OBJECT' AS bad_last_line
FROM lake_data
WHERE path NOT IN (SELECT path FROM committed)
GROUP BY path
"""

THREAT_CLASSIFICATION = ACCEPTED_LAKE_RECORDS + """
SELECT path, line_no, impact_probability,
       CASE WHEN impact_probability > 0.05 THEN 'ALTO'
            WHEN impact_probability > 0.01 THEN 'MEDIO' ELSE 'BAJO' END AS level
FROM lake_objects
WHERE impact_probability IS NOT NULL
"""

FLATTEN_STRUCT = ACCEPTED_LAKE_RECORDS + f"""
SELECT path, line_no, object_id, ra_hours, dec_degrees,
       {_number('cartesian_coords_km.x')} AS x,
       {_number('cartesian_coords_km.y')} AS y,
       {_number('cartesian_coords_km.z')} AS z
FROM lake_objects
"""

SERIES_LABEL = ACCEPTED_LAKE_RECORDS + """
SELECT object_id, 'mass' AS measure, object_id || ' – Masa' AS label, max(mass_kg) AS value
FROM latest GROUP BY object_id
UNION ALL
SELECT object_id, 'density' AS measure, object_id || ' – Densidad' AS label, max(density_kg_m3) AS value
FROM latest GROUP BY object_id
"""

SORT_REPORT = ACCEPTED_LAKE_RECORDS + """
, maxima AS (SELECT object_id, max(min_distance_au) AS value FROM latest GROUP BY object_id)
SELECT object_id, value,
       CAST(row_number() OVER (ORDER BY value DESC, object_id) AS INTEGER) AS rank_by_value,
       CAST(row_number() OVER (ORDER BY object_id) AS INTEGER) AS rank_by_name
FROM maxima
"""

FILTER_OBJECTS = ACCEPTED_LAKE_RECORDS + """
, busiest AS (
    SELECT object_id FROM accepted GROUP BY object_id ORDER BY count(*) DESC, object_id LIMIT 1
)
SELECT * FROM latest
WHERE object_id IN (SELECT object_id FROM busiest) OR object_id = '(2025 ZZ99)'
"""

DIAMETER_HISTOGRAM = ACCEPTED_LAKE_RECORDS + """
, binned AS (
    SELECT threat_level, object_id, ts_text, CAST(floor(4 * log10(diameter_m)) AS INTEGER) AS bin
    FROM accepted
    WHERE diameter_m IS NOT NULL AND diameter_m > 0 AND NOT isnan(diameter_m) AND NOT isinf(diameter_m)
)
SELECT threat_level, bin, pow(10, bin / 4.0) AS lower_m, pow(10, (bin + 1) / 4.0) AS upper_m,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT {'o': object_id, 't': ts_text}) AS BIGINT) AS observations
FROM binned
GROUP BY threat_level, bin
"""

DASHBOARD_SNAPSHOT = ACCEPTED_LAKE_RECORDS + """
, level_counts AS (
    SELECT l.threat_level, count(a.path) AS n
    FROM levels l LEFT JOIN accepted a ON a.threat_level = l.threat_level
    GROUP BY l.threat_level
),
top AS (
    SELECT object_id, threat_level, impact_probability,
           row_number() OVER (ORDER BY impact_probability DESC, object_id, threat_level) AS rank
    FROM latest
)
SELECT 'objects_detected' AS panel, 'total' AS series, CAST(NULL AS INTEGER) AS rank,
       CAST((SELECT count(*) FROM accepted) AS DOUBLE) AS value
UNION ALL
SELECT 'threat_distribution', threat_level, NULL, n / nullif((SELECT count(*) FROM accepted), 0)
FROM level_counts
UNION ALL
SELECT 'top_risk', object_id || ' ' || threat_level, CAST(rank AS INTEGER), impact_probability
FROM top WHERE rank <= 50
UNION ALL
SELECT 'min_distance', object_id, NULL, max(min_distance_au) FROM latest GROUP BY object_id
UNION ALL
SELECT 'mass', object_id, NULL, max(mass_kg) FROM latest GROUP BY object_id
UNION ALL
SELECT 'density', object_id, NULL, max(density_kg_m3) FROM latest GROUP BY object_id
"""

def _text(field: str) -> str:
    """A stored field read as text: strings as they are, other values as their JSON text."""
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN j ->> '$.{field}' "
            f"WHEN json_type(j, '$.{field}') <> 'NULL' THEN CAST(j -> '$.{field}' AS VARCHAR) END")


def _whole(field: str, sql_type: str) -> str:
    """A stored JSON integer that fits ``sql_type``; null otherwise."""
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN try_cast(j ->> '$.{field}' AS {sql_type}) END")


def _record(fields: dict[str, str]) -> str:
    return "struct_pack(" + ", ".join(f"{k} := {v}" for k, v in fields.items()) + ")"


_DOUBLES_BEFORE = ["diameter_m", "brightness_mag", "image_noise_level"]
_DOUBLES_AFTER = ["x_km", "y_km", "z_km", "min_distance_km", "min_distance_au"]
_DOUBLES_PHYSICAL = ["volume_m3", "surface_area_m2", "mass_kg", "escape_velocity_m_s",
                     "semi_major_axis_m", "eccentricity", "orbital_period_days", "inclination_degrees",
                     "periapsis_m", "apoapsis_m", "orbital_period_years", "impact_probability"]

# The 26 enriched fields in published order.
_ENRICHED_FIELDS = (["timestamp", "object_id", "celestial_coords"] + _DOUBLES_BEFORE + ["cartesian_coords_km"]
                    + _DOUBLES_AFTER + ["density_kg_m3"] + _DOUBLES_PHYSICAL + ["threat_level"])

# Every committed object line with the stored fields by name and the folder columns of its path.
LAKE_OBJECT_ROWS = ACCEPTED_LAKE_RECORDS + f"""
, lake_rows AS (
    SELECT path, line_no,
           {_text('timestamp')} AS timestamp, {_text('object_id')} AS object_id,
           CASE WHEN json_type(j, '$.celestial_coords') = 'OBJECT' THEN
                {_record({'ra_hours': _number('celestial_coords.ra_hours'),
                          'dec_degrees': _number('celestial_coords.dec_degrees')})} END AS celestial_coords,
           {', '.join(f"{_number(f)} AS {f}" for f in _DOUBLES_BEFORE)},
           CASE WHEN json_type(j, '$.cartesian_coords_km') = 'OBJECT' THEN
                {_record({k: _number(f'cartesian_coords_km.{k}') for k in 'xyz'})} END AS cartesian_coords_km,
           {', '.join(f"{_number(f)} AS {f}" for f in _DOUBLES_AFTER)},
           {_whole('density_kg_m3', 'INTEGER')} AS density_kg_m3,
           {', '.join(f"{_number(f)} AS {f}" for f in _DOUBLES_PHYSICAL)},
           {_text('threat_level')} AS threat_level,
           {_whole('observation_id', 'BIGINT')} AS observation_id,
           {_whole('replica', 'INTEGER')} AS replica,
           regexp_extract(path, '(?:^|/)topic=([^/]*)', 1) AS topic,
           try_cast(regexp_extract(path, '(?:^|/)partition=([^/]*)', 1) AS INTEGER) AS "partition",
           try_cast(regexp_extract(path, '(?:^|/)date=([^/]*)', 1) AS DATE) AS date
    FROM lake_objects
)
"""

READ_LAKE = LAKE_OBJECT_ROWS + """
SELECT * FROM lake_rows
"""

READ_LAKE_DATES = LAKE_OBJECT_ROWS + """
SELECT * FROM lake_rows WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-03-12'
"""

# The busiest designation's sky positions in degrees, with times as UTC wall-clock values.
SKY_TRACK_ROWS = ACCEPTED_LAKE_RECORDS + """
, busiest AS (
    SELECT object_id FROM accepted GROUP BY object_id ORDER BY count(*) DESC, object_id LIMIT 1
),
track AS (
    SELECT path, line_no, object_id, event_time AT TIME ZONE 'UTC' AS event_time,
           ra_hours * 15.0 AS ra_deg, dec_degrees AS dec_deg
    FROM accepted
    WHERE object_id IN (SELECT object_id FROM busiest)
)
"""

SKY_TRACK = SKY_TRACK_ROWS + """
SELECT * FROM track
"""

SKY_POSITION_PANEL = SKY_TRACK_ROWS + """
SELECT path, line_no, object_id || ' RA' AS series, event_time, ra_deg AS value FROM track
UNION ALL
SELECT path, line_no, object_id || ' DEC' AS series, event_time, dec_deg AS value FROM track
"""

# Distinct stored records of the designation with the most committed object lines.
OBJECT_DETAILS = LAKE_OBJECT_ROWS + f"""
, busiest AS (
    SELECT object_id FROM lake_objects WHERE object_id IS NOT NULL
    GROUP BY object_id ORDER BY count(*) DESC, object_id LIMIT 1
)
SELECT {', '.join(_ENRICHED_FIELDS)}
FROM (SELECT DISTINCT {', '.join('r.' + c for c in _ENRICHED_FIELDS + ['observation_id', 'replica'])}
      FROM lake_rows r JOIN accepted a ON a.path = r.path AND a.line_no = r.line_no
      WHERE a.object_id IN (SELECT object_id FROM busiest))
"""

STATEMENTS = {
    "object_details": OBJECT_DETAILS,
    "sky_track": SKY_TRACK,
    "sky_position_panel": SKY_POSITION_PANEL,
    "read_lake": READ_LAKE,
    "read_lake_dates": READ_LAKE_DATES,
    "threat_classification": THREAT_CLASSIFICATION,
    "flatten_struct": FLATTEN_STRUCT,
    "series_label": SERIES_LABEL,
    "sort_report": SORT_REPORT,
    "filter_objects": FILTER_OBJECTS,
    "diameter_histogram": DIAMETER_HISTOGRAM,
    "dashboard_snapshot": DASHBOARD_SNAPSHOT,
    "total_count": TOTAL_COUNT,
    "threat_counts": THREAT_COUNTS,
    "threat_distribution": THREAT_DISTRIBUTION,
    "stack_series": STACK_SERIES,
    "latest_series": LATEST_SERIES,
    "fill_defaults": FILL_DEFAULTS,
    "max_distance_by_object": MAX_DISTANCE_BY_OBJECT,
    "max_mass_by_object": MAX_MASS_BY_OBJECT,
    "max_density_by_object": MAX_DENSITY_BY_OBJECT,
    "filter_levels": FILTER_LEVELS,
    "filter_period": FILTER_PERIOD,
    "top_risk": TOP_RISK,
    "distinct_levels": DISTINCT_LEVELS,
    "distinct_objects": DISTINCT_OBJECTS,
    "risk_summary": RISK_SUMMARY,
    "split_corrupt": SPLIT_CORRUPT,
    "sky_cell_counts": SKY_CELL_COUNTS,
    "replica_spread": REPLICA_SPREAD,
    "designation_collisions": DESIGNATION_COLLISIONS,
    "threshold_alerts": THRESHOLD_ALERTS,
    "orphan_lake_files": ORPHAN_LAKE_FILES,
}
