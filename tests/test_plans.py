"""Physical plans: no Python workers, no shuffle in enrichment, filters reach the scans."""

import os

from pyspark.sql import functions as F

from asterion.operators import enrich as E
from asterion.plans import history, lake, observations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_hot_paths(spark, small_dir):
    for job in (observations.enrich_observations, observations.risk_injection, lake.latest_series,
                lake.metric_samples, lake.threshold_alerts, history.series_history):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_enrichment_has_no_exchange(spark):
    df = spark.createDataFrame([(1.0, 2.0, 100.0, 1.5e8, 7)],
                               "ra_hours double, dec_degrees double, diameter_m double, distance_km double, k int")
    df = df.withColumns({"timestamp": F.lit("2025-03-01T00:00:00"), "object_id": F.lit("x"),
                         "brightness_mag": F.lit(1.0), "image_noise_level": F.lit(0.5)})
    for model in (E.DEMO, E.HELIOCENTRIC):
        plan = _plan(E.enrich_observations(df, model, ["k"]))
        assert "Exchange" not in plan


def test_lake_scan_filters_are_pushed(spark, small_dir):
    plan = _plan(lake.total_count(spark, small_dir))
    assert "StringStartsWith(path,lake/topic=)" in plan
    assert "StringStartsWith(path,lake/_spark_metadata/)" in plan


def test_lake_round_trips(spark, small_dir):
    source = lake.read_lake(spark, small_dir)
    written = lake.write_lake(spark, small_dir)
    assert written.count() == source.count()
    assert written.exceptAll(source.drop("path", "line_no")).count() == 0
    converted = lake.convert_lake_parquet(spark, small_dir)
    assert converted.count() == source.count()
    assert converted.exceptAll(source).count() == 0
