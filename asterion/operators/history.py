"""Time series on event time: running counts and last-value series on a regular grid.

The exporter sampled its gauges every 15 s of wall-clock time; here the same
figures are rebuilt from observation time, so history can be replayed.  The
value at step t reflects every record with ``event_time <= t``.  A record is
assigned to the first grid step at or after its time; grids are generated
from their parameters (``spark.range``), so their size does not depend on
the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asterion.operators.lake import fill_defaults
from asterion.schemas import SERIES_MEASURES, THREAT_LEVELS

COUNT_METRICS = {
    "asteroid_total": None,
    "asteroid_threat_high_total": "ALTO",
    "asteroid_threat_medium_total": "MEDIO",
    "asteroid_threat_low_total": "BAJO",
}


def micros(when: datetime | str) -> int:
    """Microseconds since the epoch of a UTC instant (naive values are UTC)."""
    if isinstance(when, str):
        when = datetime.fromisoformat(when.replace("Z", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    delta = when - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


class Grid:
    """Steps ``start, start + step, ...`` up to and including ``end``."""

    def __init__(self, start: datetime | str, end: datetime | str, step_seconds: int):
        self.start_us = micros(start)
        self.step_us = int(step_seconds) * 1_000_000
        self.steps = (micros(end) - self.start_us) // self.step_us + 1

    def index(self, ts: Column) -> Column:
        """The first step index at or after ``ts`` (0 for times before the start)."""
        offset = F.unix_micros(ts) - F.lit(self.start_us)
        return F.greatest(F.lit(0), F.ceil(offset / F.lit(self.step_us))).cast("long")

    def time(self, index: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + index * F.lit(self.step_us))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per step index."""
        return spark.range(self.steps).withColumnRenamed("id", "idx")


def running_counts(records: DataFrame, grid: Grid, block_steps: int = 5760) -> DataFrame:
    """Cumulative total and per-level record counts at every grid step.

    Counts per step are aggregated first (partial aggregation, then at most
    one row per step).  The cumulative sum runs inside blocks of
    ``block_steps`` steps, in parallel, and each block adds the total of the
    blocks before it, a table with one row per block.
    """
    timed = records.filter(F.col("event_time").isNotNull()).withColumn("idx", grid.index(F.col("event_time")))
    timed = timed.filter(F.col("idx") < F.lit(grid.steps))
    level = F.col("threat_level")
    per_step = timed.groupBy("idx").agg(*[
        (F.count(F.lit(1)) if lvl is None else F.count_if(level == lvl)).alias(metric)
        for metric, lvl in COUNT_METRICS.items()])
    metrics = list(COUNT_METRICS)
    full = grid.frame(records.sparkSession).join(per_step, "idx", "left").fillna(0, metrics)
    full = full.withColumn("block", F.floor(F.col("idx") / F.lit(block_steps)))
    within = Window.partitionBy("block").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = full.select("idx", "block", *[F.sum(m).over(within).alias(m) for m in metrics])
    block_sums = full.groupBy("block").agg(*[F.sum(m).alias(m) for m in metrics])
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select("block", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_o_{m}")
                                           for m in metrics])
    totals = cumulative.join(F.broadcast(offsets), "block")
    long = totals.select(grid.time(F.col("idx")).alias("step_ts"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), (F.col(m) + F.col(f"_o_{m}")).cast("bigint").alias("value"))
        for m in metrics])).alias("s"))
    return long.select("step_ts", "s.metric", "s.value")


def filter_time_range(history: DataFrame, end: datetime | str, lookback_seconds: int = 3600) -> DataFrame:
    """History rows with ``end - lookback <= step_ts <= end``; apply after the history is built."""
    end_us = micros(end)
    lo = F.timestamp_micros(F.lit(end_us - lookback_seconds * 1_000_000))
    hi = F.timestamp_micros(F.lit(end_us))
    return history.filter((F.col("step_ts") >= lo) & (F.col("step_ts") <= hi))


def total_at(records: DataFrame, end: datetime | str, step_seconds: int = 15) -> DataFrame:
    """The running total at the last grid time at or before ``end`` (one row).

    Totals never fall, so the latest value within any trailing range ending
    at ``end`` is this one.
    """
    step_us = step_seconds * 1_000_000
    at_us = (micros(end) // step_us) * step_us
    at = F.timestamp_micros(F.lit(at_us))
    return records.agg(F.count_if(F.col("event_time") <= at).alias("total")) \
        .select(at.alias("step_ts"), "total")


def series_history(records: DataFrame, grid: Grid) -> DataFrame:
    """Every (object_id, threat_level) series sampled at each grid step from its first record on.

    The value at step t is that of the series' last record with
    ``event_time <= t`` (last by time, then path, then line number); series
    never disappear.  Records are reduced to one change per series and step
    first, so a hot series costs no more than its number of steps.
    """
    filled = fill_defaults(records.filter(F.col("event_time").isNotNull()))
    filled = filled.withColumn("idx", grid.index(F.col("event_time"))) \
        .filter(F.col("idx") < F.lit(grid.steps))
    order = F.struct(F.col("event_time"), F.col("path"), F.col("line_no"))
    changes = filled.groupBy("object_id", "threat_level", "idx").agg(
        F.max_by(F.struct(*SERIES_MEASURES), order).alias("v"))
    w = Window.partitionBy("object_id", "threat_level").orderBy("idx")
    spans = changes.withColumn("next_idx", F.coalesce(F.lead("idx").over(w), F.lit(grid.steps)))
    steps = spans.withColumn("step", F.explode(F.sequence(F.col("idx"), F.col("next_idx") - F.lit(1))))
    return steps.select(grid.time(F.col("step")).alias("step_ts"), "object_id", "threat_level",
                        *[F.col("v").getField(m).alias(m) for m in SERIES_MEASURES])


def levels_filter(levels: list[str] | None) -> Column:
    return F.col("threat_level").isin(*(levels or THREAT_LEVELS))
