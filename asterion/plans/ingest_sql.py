"""DuckDB reference SQL for the landing-file jobs in ``asterion.plans.ingest``."""

from __future__ import annotations

from asterion.plans.observations_sql import JUDGED_MESSAGES, judged

# Landing-file lines after cleaning: a leading byte-order mark, then surrounding white space.
CLEANED_FILE_LINES = r"""
SELECT path, line_no,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS payload
FROM obs_files
"""

INGEST_QUALITY_REPORT = """
WITH message_reasons AS (
""" + JUDGED_MESSAGES + """
    SELECT 'messages' AS source, coalesce(reason, 'ok') AS reason FROM judged
),
file_reasons AS (
""" + judged(CLEANED_FILE_LINES) + """
    SELECT 'files' AS source, coalesce(reason, 'ok') AS reason FROM judged
),
both_sources AS (SELECT * FROM message_reasons UNION ALL SELECT * FROM file_reasons)
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM both_sources
GROUP BY source, reason
"""

STATEMENTS = {
    "ingest_quality_report": INGEST_QUALITY_REPORT,
}
