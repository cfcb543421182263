"""Reductions of accepted lake records: the exporter's gauges and population statistics.

All of them are hash aggregations with a map-side partial step, so a hot
object (one designation can carry a large share of the lake) is combined
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.functions import physics
from asterion.functions.labels import record_json
from asterion.functions.timeparse import utc_day_start
from asterion.operators.lake import fill_defaults, stored_record
from asterion.schemas import ENRICHED_COLUMNS, SERIES_MEASURES, THREAT_LEVELS

SERIES_KEYS = ["object_id", "threat_level"]


def _levels(df: DataFrame) -> DataFrame:
    """The three threat levels as a tiny literal table (always three rows)."""
    return F.broadcast(df.sparkSession.createDataFrame([(lvl,) for lvl in THREAT_LEVELS],
                                                       "threat_level string"))


def _per_level(df: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Give every level a row, in ALTO, MEDIO, BAJO order, even when it has no records."""
    return _levels(df).join(aggregated, "threat_level", "left")


def total_count(records: DataFrame) -> DataFrame:
    """Accepted records, copies and duplicates included; 0 when there are none."""
    return records.agg(F.count(F.lit(1)).alias("total"))


def threat_counts(records: DataFrame, with_share: bool = False) -> DataFrame:
    """Accepted records per level: exactly three rows, from one aggregation pass.

    With ``with_share``, also each level's share of all records (null when
    there are none).
    """
    level = F.col("threat_level")
    one_row = records.agg(F.count(F.lit(1)).alias("_total"),
                          *[F.count_if(level == lvl).alias(lvl) for lvl in THREAT_LEVELS])
    rows = []
    for lvl in THREAT_LEVELS:
        fields = [F.lit(lvl).alias("threat_level"), F.col(lvl).alias("rows")]
        if with_share:
            fields.append(F.try_divide(F.col(lvl).cast("double"),
                                       F.nullif(F.col("_total"), F.lit(0)).cast("double")).alias("share"))
        rows.append(F.struct(*fields))
    return one_row.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def threat_distribution(records: DataFrame) -> DataFrame:
    """Each level's count and its share of all accepted records (null when there are none)."""
    return threat_counts(records, with_share=True)


def latest_series(records: DataFrame) -> DataFrame:
    """The last values of each (object_id, threat_level) series.

    Missing or NaN measures read as 0.  "Last" is by event time (unparseable
    times first), then path, then line number, so the result does not depend
    on file listing order.  ``max_by`` is partially aggregated per task.
    """
    filled = fill_defaults(records)
    order = F.struct(F.col("event_time"), F.col("path"), F.col("line_no"))
    last = filled.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct(*SERIES_MEASURES), order).alias("_last"))
    return last.select(*SERIES_KEYS, *[F.col("_last").getField(m).alias(m) for m in SERIES_MEASURES])


def filter_levels(snapshot: DataFrame, levels: list[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Rows of the chosen levels: a list, or a pattern that must match the whole level."""
    if levels is not None:
        return snapshot.filter(F.col("threat_level").isin(*levels))
    if pattern is not None:
        return snapshot.filter(F.col("threat_level").rlike(rf"\A(?:{pattern})\z"))
    return snapshot


def filter_objects(snapshot: DataFrame, ids: list[str] | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Rows of the listed objects, matched literally, or of objects whose whole id matches
    ``pattern``; neither keeps all.  Designations contain parentheses, so literal matching
    is the default."""
    if ids is not None:
        return snapshot.filter(F.col("object_id").isin(*ids))
    if pattern is not None:
        return snapshot.filter(F.col("object_id").rlike(rf"\A(?:{pattern})\z"))
    return snapshot


def filter_period(snapshot: DataFrame, max_days: float = 500) -> DataFrame:
    """Series whose last orbital period is at most ``max_days`` (a missing period, 0, passes)."""
    return snapshot.filter(F.col("orbital_period_days") <= F.lit(float(max_days)))


def max_by_object(snapshot: DataFrame, measure: str, levels: list[str] | None = None) -> DataFrame:
    """Per object, the largest last value of ``measure`` across its selected series."""
    return (filter_levels(snapshot, levels).groupBy("object_id")
            .agg(F.max(F.col(measure).cast("double")).alias("value")))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each distinct stored record once per object, serialised as JSON (the info gauge)."""
    return record_texts(records).distinct()


def record_texts(records: DataFrame) -> DataFrame:
    """Each stored record's object and its JSON text."""
    return records.select("object_id", record_json(stored_record(records)).alias("json_raw"))


def distinct_levels(records: DataFrame) -> DataFrame:
    return records.select("threat_level").distinct()


def distinct_objects(records: DataFrame) -> DataFrame:
    return records.groupBy("object_id").agg(F.count(F.lit(1)).alias("records"))


def risk_summary(records: DataFrame) -> DataFrame:
    """Per level: records, distinct objects, and sum, mean and max of the probability."""
    p = F.coalesce(F.when(~F.isnan("impact_probability"), F.col("impact_probability")), F.lit(0.0))
    agg = records.groupBy("threat_level").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("object_id").alias("objects"),
        F.sum(p).alias("total_probability"),
        F.avg(p).alias("mean_probability"),
        F.max(p).alias("max_probability"))
    out = _per_level(records, agg)
    return out.select("threat_level",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
                      "total_probability", "mean_probability", "max_probability")


def approx_risk_summary(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per level: exact records, approximate distinct objects (HyperLogLog++), exact max."""
    p = F.coalesce(F.when(~F.isnan("impact_probability"), F.col("impact_probability")), F.lit(0.0))
    agg = records.groupBy("threat_level").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("object_id", rsd).alias("approx_objects"),
        F.max(p).alias("max_probability"))
    out = _per_level(records, agg)
    return out.select("threat_level",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("approx_objects", F.lit(0)).cast("bigint").alias("approx_objects"),
                      "max_probability")


def approx_property_quantiles(records: DataFrame, measures: tuple[str, ...] = ("diameter_m",
                              "impact_probability"), accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per level and measure (rank error at most n / accuracy)."""
    long = records.select("threat_level", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("m")).select("threat_level", "m.measure", "m.v")
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (long.groupBy("threat_level", "measure")
            .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select("threat_level", "measure", "values", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def diameter_histogram(records: DataFrame) -> DataFrame:
    """Counts per level on quarter-decade logarithmic diameter bins."""
    d = F.col("diameter_m")
    sized = records.filter(d.isNotNull() & (d > 0) & ~F.isnan(d) & (d < F.lit(float("inf"))))
    binned = sized.withColumn("bin", F.floor(F.lit(4.0) * F.log10(d)).cast("int"))
    return (binned.groupBy("threat_level", "bin")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct("object_id", "timestamp")).alias("observations"))
            .select("threat_level", "bin",
                    F.pow(F.lit(10.0), F.col("bin") / F.lit(4.0)).alias("lower_m"),
                    F.pow(F.lit(10.0), (F.col("bin") + F.lit(1)) / F.lit(4.0)).alias("upper_m"),
                    "records", "observations"))


def sky_cells(ra_hours: Column, dec_degrees: Column) -> tuple[Column, Column]:
    """(ra_cell, dec_cell): one hour of RA (wrapped into 0-23) by ten degrees of Dec (-90..80)."""
    ra_cell = F.pmod(F.floor(ra_hours), F.lit(24)).cast("int")
    dec_cell = F.greatest(F.lit(-90), F.least(F.lit(80), F.floor(dec_degrees / F.lit(10.0)) * F.lit(10)))
    return ra_cell, dec_cell.cast("int")


def sky_cell_counts(records: DataFrame) -> DataFrame:
    """Detections per sky cell: records, distinct objects and ALTO records."""
    ra = F.col("celestial_coords.ra_hours")
    dec = F.col("celestial_coords.dec_degrees")
    ra_cell, dec_cell = sky_cells(ra, dec)
    placed = records.filter(ra.isNotNull() & dec.isNotNull()).select(
        ra_cell.alias("ra_cell"), dec_cell.alias("dec_cell"), "object_id", "threat_level")
    return placed.groupBy("ra_cell", "dec_cell").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("object_id").alias("objects"),
        F.count_if(F.col("threat_level") == "ALTO").alias("high"))


def replica_spread(records: DataFrame) -> DataFrame:
    """Per stored observation: copies, distinct levels, and RA and Dec spread of the copies."""
    ra = F.col("celestial_coords.ra_hours")
    dec = F.col("celestial_coords.dec_degrees")
    return (records.filter(F.col("observation_id").isNotNull())
            .groupBy("observation_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("threat_level").alias("levels"),
                 (F.max(ra) - F.min(ra)).alias("ra_spread"),
                 (F.max(dec) - F.min(dec)).alias("dec_spread")))


def designation_collisions(records: DataFrame) -> DataFrame:
    """Designations carried by two or more different stored observations."""
    return (records.filter(F.col("observation_id").isNotNull())
            .groupBy("object_id")
            .agg(F.count_distinct("observation_id").alias("observations"),
                 F.count(F.lit(1)).alias("records"))
            .filter(F.col("observations") >= 2))


def threat_history(records: DataFrame) -> DataFrame:
    """Records per UTC day and level, by observation time (late records in their own day)."""
    timed = records.filter(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_day_start(F.col("event_time")).alias("window_start"), "threat_level")
            .agg(F.count(F.lit(1)).alias("rows")))


def object_details(records: DataFrame, ids: list[str]) -> DataFrame:
    """The distinct stored records of the listed objects, expanded into the 26 fields."""
    chosen = records.filter(F.col("object_id").isin(*ids))
    distinct = chosen.select(stored_record(chosen).alias("r")).distinct()
    return distinct.select(*[F.col("r").getField(c).alias(c) for c in ENRICHED_COLUMNS])


def lake_freshness(records: DataFrame, commits: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Per lake date and partition: files, records, and how long records took to become visible.

    The lag of a record is its file's commit time minus its observation time;
    a record is late when the lag exceeds ``late_hours``.
    """
    timed = records.filter(F.col("event_time").isNotNull()).join(commits, "path")
    lag = (F.unix_micros("committed_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (timed.withColumn("lag_hours", lag)
            .groupBy("date", "partition")
            .agg(F.count_distinct("path").alias("files"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag_hours") > F.lit(late_hours)).alias("late_records"),
                 F.percentile_approx("lag_hours", 0.5, 10_000).alias("median_lag_hours"),
                 F.max("lag_hours").alias("max_lag_hours")))


def quarantine_trend(judged: DataFrame, time_col: str) -> DataFrame:
    """Per UTC day of ``time_col`` and reason: rejected inputs and their share of the day's inputs."""
    day = utc_day_start(F.col(time_col)).alias("day")
    per_day = judged.groupBy(day).agg(F.count(F.lit(1)).alias("_day_total"),
                                      F.count_if(F.col("reason").isNotNull()).alias("_rejected"))
    rejected = judged.filter(F.col("reason").isNotNull()).groupBy(day, "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    return rejected.join(per_day, "day").select(
        "day", "reason", "rows", (F.col("rows") / F.col("_day_total")).alias("share_of_day"))


def threat_level_audit(records: DataFrame) -> DataFrame:
    """Records and distinct objects per stored threat level and the level that the impact formula gives.

    The formula takes the stored diameter and distance, with the Sun's gravity and no random
    risk; a record without finite positive values of both is `unscored`.
    """
    def measured(name: str) -> Column:
        return (F.col(name) > 0) & (F.col(name) < float("inf"))

    axis = physics.semi_major_axis(F.col("min_distance_au"))
    eccentricity = F.lit(physics.ECCENTRICITY)
    crosses = physics.crosses_earth_orbit(physics.periapsis(axis, eccentricity), physics.apoapsis(axis, eccentricity))
    days = physics.period_days(physics.orbital_period_seconds(axis, F.lit(physics.SUN_GM)))
    probability = physics.impact_probability(F.col("diameter_m"), F.col("min_distance_au"), physics.sync_factor(days), crosses)
    level = F.when(measured("diameter_m") & measured("min_distance_au"), physics.threat_level(probability)).otherwise("unscored")
    return records.groupBy(F.col("threat_level").alias("stored_level"), level.alias("model_level")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("object_id").alias("objects"))
