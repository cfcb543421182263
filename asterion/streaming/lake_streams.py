"""Keeping the monitoring figures current as committed lake files arrive.

The input is a stream of lake lines ``(path, line_no, line)`` from committed
data files in commit order (a lake read as a file stream lists only files
its commit log names).  Stateful results never expire state and never drop
late records: a late record counts in its own day and can never replace a
newer value, because "last" is decided by event time, path and line number,
not by arrival.

Results are written through ``foreachBatch`` into versioned folders
``v=<batch id>``; a replayed batch overwrites its own folder, so writes are
idempotent.  Readers take the newest version of a complete result, or the
newest row per key of an upserted one.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from asterion.operators import gauges, lake, reductions
from asterion.operators.alerts import threshold_alerts
from asterion.schemas import SERIES_MEASURES
from asterion.functions.timeparse import utc_day_start

VERSION = "v"


def records(lines: DataFrame) -> DataFrame:
    """Accepted records of a stream (or batch) of committed lake lines."""
    return lake.accept(lake.parse_records(lines))


def _version_path(table: str, batch_id: int) -> str:
    return f"{table}/{VERSION}={batch_id:020d}"


def _writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_path(table, batch_id))
    return write


def _start(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_newest_version(spark: SparkSession, table: str) -> DataFrame:
    """The complete result written by the newest batch."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max(VERSION).alias("_newest"))
    return versions.join(F.broadcast(newest), F.col(VERSION) == F.col("_newest"), "left_semi").drop(VERSION)


# Each so many batches, the changes so far are merged into one snapshot of the whole table.
SNAPSHOT_EVERY = 16


def _current(spark: SparkSession, table: str, keys: list[str], batch_id: int) -> DataFrame:
    """The newest row per key after a batch: the last snapshot before it and the changes since.

    Snapshots stand at known batches, so however long the stream has run, this reads one
    snapshot and at most ``SNAPSHOT_EVERY`` batches of changes.
    """
    since = batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    changes = spark.read.option("basePath", f"{table}/changes").parquet(
        *(_version_path(f"{table}/changes", n) for n in range(since, batch_id + 1)))
    if since:
        snapshot = spark.read.parquet(_version_path(f"{table}/snapshots", since - 1)).withColumn(VERSION, F.lit(-1))
        changes = changes.unionByName(snapshot)
    cols = [c for c in changes.columns if c not in keys + [VERSION]]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(VERSION)).alias("_row"))
    return newest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in cols])


def _upsert(table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A sink for changed rows.  A replayed batch writes its own folders again, with the same rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_path(f"{table}/changes", batch_id))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = _current(batch.sparkSession, table, keys, batch_id)
            current.write.mode("overwrite").parquet(_version_path(f"{table}/snapshots", batch_id))
    return write


def read_upserted(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a table that a stream keeps current."""
    newest = spark.read.parquet(f"{table}/changes").agg(F.max(VERSION)).first()[0]
    if newest is None:  # every batch so far was empty
        return spark.read.parquet(f"{table}/changes").drop(VERSION)
    return _current(spark, table, keys, newest)


# --- counts ----------------------------------------------------------------------------------

def count_metrics(recs: DataFrame) -> DataFrame:
    """The four count gauges as ``(metric, value)`` from one global aggregation."""
    counted = gauges.count_gauges(recs)
    return counted.select("metric", F.col("value").cast("bigint").alias("value"))


def start_threat_counts(lines: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the total and per-level counts current (complete output each trigger).

    Counts of zero are there from the start, before the lake has any record.
    """
    return _start_counts(count_metrics(records(lines)), table, checkpoint, trigger)


def _start_counts(counts: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    zeros = [(metric, 0) for metric in gauges.COUNT_GAUGES]
    none = counts.sparkSession.createDataFrame(zeros, "metric string, value bigint")
    none.coalesce(1).write.mode("overwrite").parquet(_version_path(table, -1))
    return _start(counts, "complete", _writer(table), checkpoint, trigger)


# --- last values per series ------------------------------------------------------------------

def latest_values(recs: DataFrame) -> DataFrame:
    """The streaming form of the last-value reduction (state holds one row per series)."""
    return reductions.latest_series(recs)


def start_latest_series(lines: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert each trigger's changed series into ``table``."""
    return _start(latest_values(records(lines)), "update", _upsert(table, reductions.SERIES_KEYS), checkpoint, trigger)


def read_latest_series(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, reductions.SERIES_KEYS).select(
        *reductions.SERIES_KEYS, *SERIES_MEASURES)


def start_top_risk(lines: DataFrame, snapshot_table: str, top_table: str, checkpoint: str,
                   k: int = 50, trigger: dict | None = None) -> StreamingQuery:
    """Upsert changed series, then overwrite the top-k table from the whole snapshot."""
    upsert = _upsert(snapshot_table, reductions.SERIES_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        top = gauges.top_risk(_current(batch.sparkSession, snapshot_table, reductions.SERIES_KEYS, batch_id), k)
        top.write.mode("overwrite").parquet(_version_path(top_table, batch_id))

    return _start(latest_values(records(lines)), "update", sink, checkpoint, trigger)


# --- distinct records, gauges ----------------------------------------------------------------

def start_distinct_records(lines: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct stored record once.

    Deduplication state is never expired, so it holds a digest of each record, not its text.
    """
    info = gauges.with_digest(reductions.record_texts(records(lines)))
    info = info.dropDuplicates(gauges.INFO_DIGEST).drop(*gauges.INFO_DIGEST)
    return (info.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_record_gauges(records: DataFrame, root: str, checkpoints: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """The gauges of a lake read as a stream of its own records, each part its own query."""
    info = gauges.info_of_records(records).dropDuplicates(gauges.INFO_DIGEST).drop(*gauges.INFO_DIGEST)
    return [
        _start_counts(count_metrics(records), f"{root}/counts", f"{checkpoints}/counts", trigger),
        _start(gauges.latest_measures(records), "update", _upsert(f"{root}/series", reductions.SERIES_KEYS),
               f"{checkpoints}/series", trigger),
        info.writeStream.format("parquet").outputMode("append").option("path", f"{root}/info")
            .option("checkpointLocation", f"{checkpoints}/info").trigger(**(trigger or {"availableNow": True})).start(),
    ]


def start_gauge_export(lines: DataFrame, root: str, checkpoints: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """The full gauge set: counts, last values and distinct records, each its own query."""
    return [
        start_threat_counts(lines, f"{root}/counts", f"{checkpoints}/counts", trigger),
        start_latest_series(lines, f"{root}/series", f"{checkpoints}/series", trigger),
        start_distinct_records(lines, f"{root}/info", f"{checkpoints}/info", trigger),
    ]


def read_gauges(spark: SparkSession, root: str) -> DataFrame:
    """The gauge table assembled from the three results."""
    counts = read_newest_version(spark, f"{root}/counts").select(
        "metric", F.lit(None).cast("string").alias("object_id"),
        F.lit(None).cast("string").alias("threat_level"), F.lit(None).cast("string").alias("json_raw"),
        F.col("value").cast("double").alias("value"))
    series = gauges.series_gauges(read_latest_series(spark, f"{root}/series"))
    info = gauges.info_gauges(spark.read.parquet(f"{root}/info"))
    return counts.unionByName(series).unionByName(info)


# --- alerts and history ----------------------------------------------------------------------

def start_threshold_alerts(lines: DataFrame, rules: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append alerts to an alert table; the file sink's log makes each alert land once."""
    alerts = threshold_alerts(records(lines), rules, ["path", "line_no"])
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_threat_history(lines: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Records per UTC day and level; no watermark, so late records still count in their day."""
    recs = records(lines).filter(F.col("event_time").isNotNull())
    daily = recs.groupBy(utc_day_start(F.col("event_time")).alias("window_start"), "threat_level") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return _start(daily, "complete", _writer(table), checkpoint, trigger)


def wait(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Block until one-shot queries finish; a failed query raises."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()

