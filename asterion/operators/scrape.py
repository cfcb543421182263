"""Reductions of scraped gauge history ``(step_ts, metric, labels, value)``.

A series is a metric with its whole label map.  Maps cannot be grouped on,
so the map is turned into its entries sorted by key, which identify the
same series.  NaN is a stale marker and null an export glitch; neither is a
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.functions.timeparse import utc_hour_start
from asterion.operators.ranking import top_k_per_group

LABELS = ["instance", "job", "object_id", "threat_level", "json_raw"]
COUNT_METRICS = ["asteroid_total", "asteroid_threat_high_total", "asteroid_threat_medium_total",
                 "asteroid_threat_low_total"]


def series_key(labels: Column) -> Column:
    """A groupable identity for a label map: its entries sorted by key."""
    return F.array_sort(F.map_entries(labels))


def valid(samples: DataFrame) -> DataFrame:
    """Samples that carry a value (neither null nor NaN)."""
    return samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def flatten_labels(labels: Column) -> list[Column]:
    return [labels.getItem(k).alias(k) for k in LABELS]


def last_not_null(samples: DataFrame) -> DataFrame:
    """Each series' latest value and its time; ties at that time take the largest value."""
    keyed = valid(samples).withColumn("_series", series_key(F.col("labels")))
    order = F.struct(F.col("step_ts"), F.col("value"))
    last = keyed.groupBy("metric", "_series").agg(
        F.max_by(F.struct("step_ts", "value", "labels"), order).alias("s"))
    return last.select("metric", *flatten_labels(F.col("s.labels")), "s.step_ts", "s.value")


def top_per_step(samples: DataFrame, metric: str = "asteroid_impact_probability",
                 k: int = 50) -> DataFrame:
    """At each step, the ``k`` series of ``metric`` with the highest value."""
    chosen = valid(samples.filter(F.col("metric") == metric))
    keyed = chosen.withColumn("_series", series_key(F.col("labels")))
    per_series = keyed.groupBy("step_ts", "_series").agg(
        F.max("value").alias("value"), F.first("labels").alias("labels"))
    flat = per_series.select("step_ts", "value", "_series", *flatten_labels(F.col("labels")))
    order = [F.col("value").desc(), F.col("object_id").asc(), F.col("threat_level").asc(),
             F.col("instance").asc(), F.col("job").asc(), F.col("_series").asc()]
    ranked = top_k_per_group(flat, ["step_ts"], k, order)
    return ranked.select("step_ts", "rank", "instance", "object_id", "threat_level", "value")


def fleet_totals(samples: DataFrame) -> DataFrame:
    """Per count metric, the sum over instances of each instance's latest value."""
    chosen = valid(samples.filter(F.col("metric").isin(*COUNT_METRICS)))
    instance = F.col("labels").getItem("instance")
    latest = chosen.groupBy("metric", instance.alias("instance")).agg(
        F.max_by("value", F.struct("step_ts", "value")).alias("value"))
    return latest.groupBy("metric").agg(F.sum("value").alias("value"),
                                        F.count(F.lit(1)).alias("instances"))


def detection_rate(samples: DataFrame) -> DataFrame:
    """Per count metric and hour, what the counters of all instances rose by.

    A counter that falls has restarted from zero, so its new value is the rise; so is a
    counter's first value.  Steps within an hour are compared first, and then only the
    hours' first and last values, so that no task orders a counter's whole history.
    """
    def rise(value: str, before: str) -> Column:
        return F.when(F.col(value) >= F.col(before), F.col(value) - F.col(before)).otherwise(F.col(value))

    def fell(value: str, before: str) -> Column:
        return F.when(F.col(value) < F.col(before), 1).otherwise(0)

    counter = ["metric", "instance"]
    steps = valid(samples.filter(F.col("metric").isin(*COUNT_METRICS))) \
        .groupBy("metric", F.col("labels").getItem("instance").alias("instance"), "step_ts") \
        .agg(F.max("value").alias("value")).withColumn("hour", utc_hour_start(F.col("step_ts")))
    before = F.lag("value").over(Window.partitionBy(*counter, "hour").orderBy("step_ts"))
    hours = steps.withColumn("before", before).groupBy(*counter, "hour").agg(
        F.sum(F.when(F.col("before").isNotNull(), rise("value", "before")).otherwise(0.0)).alias("rises"),
        F.sum(fell("value", "before")).alias("falls"),
        F.min_by("value", "step_ts").alias("first"), F.max_by("value", "step_ts").alias("last"))
    carried = hours.withColumn("before", F.lag("last").over(Window.partitionBy(*counter).orderBy("hour")))
    return carried.groupBy("metric", "hour").agg(
        F.sum(F.col("rises") + rise("first", "before")).alias("detected"),
        F.sum(F.col("falls") + fell("first", "before")).alias("restarts"),
        F.count(F.lit(1)).alias("instances"))
