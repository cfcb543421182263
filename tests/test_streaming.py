"""Streaming jobs give the batch results, across triggers and a restart."""

import os

from pyspark.sql import functions as F

from asterion.operators import lake, reductions
from asterion.plans import lake as lake_plans
from asterion.schemas import LINES
from asterion.streaming import lake_streams


def _arrivals(df, folder, groups):
    """Write ``df`` as ``groups`` files (by the ``g`` column), one folder per file."""
    df.repartition("g").write.partitionBy("g").parquet(folder)
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder)) if d.startswith("g=")]


def _committed_lines(spark, small_dir):
    lines = lake_plans.lines(spark, small_dir)
    return lake.committed_data_lines(lines)


def test_lake_streams_equal_batch(spark, small_dir, scratch):
    data = _committed_lines(spark, small_dir).withColumn("g", F.abs(F.hash("path")) % 5)
    _arrivals(data, f"{scratch}/in", 5)
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", "2").parquet(f"{scratch}/in/*/*.parquet")
    qs = [lake_streams.start_latest_series(stream, f"{scratch}/series", f"{scratch}/ck1"),
          lake_streams.start_threat_counts(stream, f"{scratch}/counts", f"{scratch}/ck2"),
          lake_streams.start_threat_history(stream, f"{scratch}/hist", f"{scratch}/ck3")]
    lake_streams.wait(qs)
    recs = lake_plans.records(spark, small_dir)
    batch = reductions.latest_series(recs)
    streamed = lake_streams.read_latest_series(spark, f"{scratch}/series")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    counts = {r["metric"]: r["value"] for r in lake_streams.read_newest_version(spark, f"{scratch}/counts").collect()}
    levels = {r["threat_level"]: r["rows"] for r in reductions.threat_counts(recs).collect()}
    assert counts["asteroid_total"] == sum(levels.values())
    assert counts["asteroid_threat_high_total"] == levels["ALTO"]
    hist = lake_streams.read_newest_version(spark, f"{scratch}/hist")
    assert hist.exceptAll(reductions.threat_history(recs)).count() == 0


def test_late_file_never_overwrites_newer_value(spark, scratch):
    path = "lake/topic=asteroid-events/partition=0/date=2025-03-0{}/part-{}.json"
    newer = (path.format(2, 1), 1, '{"timestamp": "2025-03-02T00:00:00", "object_id": "A", "mass_kg": 2}')
    older = (path.format(1, 2), 1, '{"timestamp": "2025-03-01T00:00:00", "object_id": "A", "mass_kg": 1}')
    df = spark.createDataFrame([newer + (0,), older + (1,)], "path string, line_no long, line string, g int")
    _arrivals(df, f"{scratch}/in", 2)
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in/*/*.parquet")
    lake_streams.wait(lake_streams.start_latest_series(stream, f"{scratch}/s", f"{scratch}/ck"))
    rows = lake_streams.read_latest_series(spark, f"{scratch}/s").collect()
    assert [(r["object_id"], r["threat_level"], r["mass_kg"]) for r in rows] == [("A", "BAJO", 2.0)]


def test_state_of_distinct_records_holds_no_texts(spark, small_dir, scratch):
    data = _committed_lines(spark, small_dir)
    data.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(LINES).parquet(f"{scratch}/in")
    lake_streams.wait(lake_streams.start_distinct_records(stream, f"{scratch}/info", f"{scratch}/ck"))
    found, wanted = spark.read.parquet(f"{scratch}/info"), reductions.distinct_records(lake_plans.records(spark, small_dir))
    assert found.count() == wanted.count() > 100 and not found.exceptAll(wanted).count()
    keys = spark.read.format("statestore").load(f"{scratch}/ck").schema["key"].dataType
    assert [field.dataType.typeName() for field in keys] == ["long", "long"]
