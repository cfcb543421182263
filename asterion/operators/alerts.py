"""Threshold alerts: one row per record and enabled rule whose limit the record breaches.

Each record becomes one row per numeric measure and is joined to the enabled rules on the
measure's name.  There are only some twenty names, so each is split over ``SHARES`` join keys
by a hash of the record, with the rules repeated for each; whether to broadcast the rules is
left to Spark.  A rule on a field that is no number, or with an unknown comparison, never fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 32


def _breached(value: Column, comparison: Column, threshold: Column) -> Column:
    return (F.when(comparison == "<", value < threshold)
            .when(comparison == "<=", value <= threshold)
            .when(comparison == ">", value > threshold)
            .when(comparison == ">=", value >= threshold)
            .otherwise(F.lit(False)))


def threshold_alerts(records: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """Alerts as ``keys`` + rule_id, object_id, rule_name, severity, value; null and NaN values never fire."""
    measures = [name for name, kind in records.dtypes
                if kind in ("double", "float", "int", "bigint") and name not in keys]
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"))
                       for name in measures])
    measured = records.select(*keys, "object_id", F.pmod(F.xxhash64(*keys), F.lit(SHARES)).cast("int").alias("share"),
                              F.inline(values)).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    limits = rules.filter("enabled").select(
        F.col("rule_id").cast("bigint").alias("rule_id"), "rule_name", "measure", "comparison",
        F.col("threshold").cast("double").alias("threshold"), "severity",
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    fired = measured.join(limits, ["measure", "share"]).filter(
        _breached(F.col("value"), F.col("comparison"), F.col("threshold")))
    return fired.select(*keys, "rule_id", "object_id", "rule_name", "severity", "value")
