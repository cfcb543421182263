"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

The statements live beside each job's code; this module gathers them under
the job names.  Each reads the input tables as views named after them.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from asterion.plans import history_sql, ingest_sql, lake_sql, observations_sql
    out: dict[str, str] = {}
    for module in (lake_sql, observations_sql, ingest_sql, history_sql):
        out.update(module.STATEMENTS)
    return out
