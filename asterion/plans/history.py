"""History jobs: the dashboard's time series rebuilt on event time, and scraped gauges.

The lake covers March 2025; the grids below span it, daily for per-series
history and every 15 s for the running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asterion.functions.labels import MEASURE_SUFFIXES, series_label
from asterion.operators import history, scrape
from asterion.operators.ranking import top_k_per_group
from asterion.plans.lake import ALL_LEVELS, records
from asterion.session import table_path
from asterion.sources.tables import read_table

GRID_START = "2025-03-01T00:00:00"
GRID_END = "2025-03-31T00:00:00"
PANEL_END = "2025-03-15T12:00:00"
LOOKBACK_SECONDS = 3600
SCRAPE_STEP_SECONDS = 15
DAY_SECONDS = 86_400


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "scrape_samples"))


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative total and per-level counts at every 15 s step of the month."""
    grid = history.Grid(GRID_START, GRID_END, SCRAPE_STEP_SECONDS)
    return history.running_counts(records(spark, tables_dir), grid)


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running counts of the hour ending at the panel time."""
    return history.filter_time_range(running_counts(spark, tables_dir), PANEL_END, LOOKBACK_SECONDS)


def objects_detected_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects-detected figure at the panel time: the latest running total."""
    return history.total_at(records(spark, tables_dir), PANEL_END, SCRAPE_STEP_SECONDS)


def series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' last values at each day of the month."""
    grid = history.Grid(GRID_START, GRID_END, DAY_SECONDS)
    return history.series_history(records(spark, tables_dir), grid)


def min_distance_panel(spark: SparkSession, tables_dir: str, levels: list[str] | None = None) -> DataFrame:
    """Per day and object, the largest last distance across the selected levels' series."""
    hist = series_history(spark, tables_dir).filter(history.levels_filter(levels or ALL_LEVELS))
    return hist.groupBy("step_ts", "object_id").agg(F.max("min_distance_au").alias("value"))


def mass_density_panel(spark: SparkSession, tables_dir: str, levels: list[str] | None = None) -> DataFrame:
    """Per day and object, largest last mass and density, labelled and ranked within day and measure."""
    hist = series_history(spark, tables_dir).filter(history.levels_filter(levels or ALL_LEVELS))
    maxima = hist.groupBy("step_ts", "object_id").agg(F.max("mass_kg").alias("mass"),
                                                      F.max("density_kg_m3").alias("density"))
    long = maxima.select("step_ts", "object_id", F.explode(F.array(
        F.struct(F.lit("mass").alias("measure"),
                 series_label(F.col("object_id"), MEASURE_SUFFIXES["mass"]).alias("label"),
                 F.col("mass").alias("value")),
        F.struct(F.lit("density").alias("measure"),
                 series_label(F.col("object_id"), MEASURE_SUFFIXES["density"]).alias("label"),
                 F.col("density").alias("value")),
    )).alias("m")).select("step_ts", "object_id", "m.measure", "m.label", "m.value")
    w = Window.partitionBy("step_ts", "measure").orderBy(F.col("value").desc(), F.col("object_id").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def top_risk_over_time(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """At each day, the k series with the highest last impact probability."""
    hist = series_history(spark, tables_dir).filter(history.levels_filter(ALL_LEVELS))
    order = [F.col("impact_probability").desc(), F.col("object_id").asc(), F.col("threat_level").asc()]
    ranked = top_k_per_group(hist, ["step_ts"], k, order)
    return ranked.select("step_ts", "rank", "object_id", "threat_level", "impact_probability")


def last_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraped series' latest value and its time."""
    return scrape.last_not_null(samples(spark, tables_dir))


def top_risk_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each scrape step, the 50 impact-probability series with the highest value."""
    return scrape.top_per_step(samples(spark, tables_dir))


def fleet_detected_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects detected across all exporters: the sum of each instance's last totals."""
    return scrape.fleet_totals(samples(spark, tables_dir))


def detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New detections per hour over all exporters, right across restarts that reset their totals."""
    return scrape.detection_rate(samples(spark, tables_dir))
