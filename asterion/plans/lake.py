"""Jobs over the enriched lake, given as the lines of its files.

Each job takes a session and the folder holding the input tables
(``lake_lines``: path, line_no, line) and returns a DataFrame.  Only
committed data files count; "accepted records" are committed lines that are
one JSON object with an object id and a known or absent threat level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.sources.tables import read_table
from asterion.functions import physics
from asterion.functions.labels import record_json as record_json_of
from asterion.operators import gauges, insights, lake, reductions
from asterion.operators.alerts import threshold_alerts as alerts_of
from asterion.operators.ranking import global_rank
from asterion.operators.rows import keep_where
from asterion.schemas import ENRICHED_COLUMNS, LAKE_PARTITIONS, LAKE_RECORD_COLUMNS, LINES
from asterion.session import materialize, scratch_path, table_path
from asterion.sources import lakefiles

ALL_LEVELS = ["ALTO", "MEDIO", "BAJO"]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "lake_lines"), LINES)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lake records, with the level default applied and ``event_time`` parsed."""
    return lake.accepted_records(lines(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.latest_series(records(spark, tables_dir))


def busiest_object(recs: DataFrame) -> DataFrame:
    """The object id with the most records (ties: smallest id), as a one-row table."""
    counts = recs.filter(F.col("object_id").isNotNull()).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("object_id").asc()).limit(1).select("object_id")


def _only_busiest(recs: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Rows of ``recs`` whose object is the busiest of ``basis`` (a one-row semi-join)."""
    return recs.join(F.broadcast(busiest_object(basis if basis is not None else recs)), "object_id",
                     "left_semi")


# --- reading the lake -------------------------------------------------------------------------

def read_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed lake lines that are JSON objects: record fields by name plus path columns."""
    objs = lake.object_lines(lines(spark, tables_dir))
    return objs.select("path", "line_no", *LAKE_RECORD_COLUMNS, *LAKE_PARTITIONS)


def read_lake_dates(spark: SparkSession, tables_dir: str, first: str = "2025-03-10",
                    last: str = "2025-03-12") -> DataFrame:
    """``read_lake`` for a range of observation (folder) dates; the range is applied before parsing."""
    data = lake.data_lines(lines(spark, tables_dir))
    folder_date = F.regexp_extract(F.col("path"), r"(?:^|/)date=([^/]*)", 1).try_cast("date")
    in_range = data.filter(folder_date.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    committed = in_range.join(lake.committed_files(lines(spark, tables_dir)), "path", "left_semi")
    objs = keep_where(lake.parse_records(committed), F.col("is_object"))
    return objs.select("path", "line_no", *LAKE_RECORD_COLUMNS, *LAKE_PARTITIONS)


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested coordinates of each lake record lifted to columns, values as stored."""
    objs = lake.object_lines(lines(spark, tables_dir))
    return objs.select("path", "line_no", "object_id",
                       F.col("celestial_coords.ra_hours").alias("ra_hours"),
                       F.col("celestial_coords.dec_degrees").alias("dec_degrees"),
                       F.col("cartesian_coords_km.x").alias("x"),
                       F.col("cartesian_coords_km.y").alias("y"),
                       F.col("cartesian_coords_km.z").alias("z"))


def split_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committed data line with a rejection reason (null when accepted).

    The rejected lines (with their text) are kept in a table for inspection;
    the result is read back from the judged table written once.
    """
    judged = lake.judged_lines(lines(spark, tables_dir)).select("path", "line_no", "reason", "line")
    out = scratch_path(spark, "judged-lake-lines")
    judged.write.parquet(out)
    return spark.read.parquet(out).select("path", "line_no", "reason")


def orphan_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files no commit log lists, with their line count and whether the last line is cut short."""
    all_lines = lines(spark, tables_dir)
    orphans = lake.data_lines(all_lines).join(lake.committed_files(all_lines), "path", "left_anti")
    per_file = orphans.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                           F.max_by("line", "line_no").alias("last_line"))
    last_is_object = lake.parse_records(per_file.select("path", F.lit(0).alias("line_no"),
                                                        F.col("last_line").alias("line"), "lines"))
    return last_is_object.select("path", "lines", (~F.col("is_object")).alias("bad_last_line"))


def threat_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level implied by each stored probability (NaN is ALTO); the stored level is ignored."""
    objs = lake.object_lines(lines(spark, tables_dir))
    scored = objs.filter(F.col("impact_probability").isNotNull())
    return scored.select("path", "line_no", "impact_probability",
                         physics.threat_level(F.col("impact_probability")).alias("level"))


def record_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored record serialised back to one JSON object (non-null fields only)."""
    objs = lake.object_lines(lines(spark, tables_dir))
    return objs.select("path", "line_no", "object_id",
                       record_json_of(F.struct(*LAKE_RECORD_COLUMNS)).alias("json_raw"))


def object_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored records of the busiest designation, expanded into the 26 fields."""
    all_lines = lines(spark, tables_dir)
    recs = lake.accepted_records(all_lines)
    chosen = _only_busiest(recs, lake.object_lines(all_lines))
    distinct = chosen.select(lake.stored_record(chosen).alias("r")).distinct()
    return distinct.select(*[F.col("r").getField(c).alias(c) for c in ENRICHED_COLUMNS])


# --- exporter reductions ----------------------------------------------------------------------

def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with the exporter's defaults: level BAJO, missing measures 0."""
    filled = lake.fill_defaults(records(spark, tables_dir))
    return filled.select("path", "line_no", "object_id", "threat_level", "mass_kg", "density_kg_m3",
                         "min_distance_au", "impact_probability", "orbital_period_days")


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.total_count(records(spark, tables_dir))


def threat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.threat_counts(records(spark, tables_dir))


def threat_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.threat_distribution(records(spark, tables_dir))


def latest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot(spark, tables_dir)


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.distinct_records(records(spark, tables_dir))


def distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.distinct_levels(records(spark, tables_dir))


def distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.distinct_objects(records(spark, tables_dir))


def filter_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of the ALTO and MEDIO levels."""
    return reductions.filter_levels(snapshot(spark, tables_dir), ["ALTO", "MEDIO"])


def filter_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of the busiest designation and of one that does not occur."""
    recs = records(spark, tables_dir)
    snap = reductions.latest_series(recs)
    wanted = busiest_object(recs).unionByName(
        spark.createDataFrame([("(2025 ZZ99)",)], "object_id string"))
    return snap.join(F.broadcast(wanted), "object_id", "left_semi")


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.filter_period(snapshot(spark, tables_dir), 500)


def max_distance_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.max_by_object(snapshot(spark, tables_dir), "min_distance_au", ALL_LEVELS)


def max_mass_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.max_by_object(snapshot(spark, tables_dir), "mass_kg", ALL_LEVELS)


def max_density_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.max_by_object(snapshot(spark, tables_dir), "density_kg_m3", ALL_LEVELS)


def series_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object, the mass and density maxima with their display labels."""
    return gauges.labelled_maxima(snapshot(spark, tables_dir), ALL_LEVELS)


def top_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gauges.top_risk(snapshot(spark, tables_dir), 50, ALL_LEVELS)


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-object maximum distances with their rank by value (descending) and by name."""
    maxima = reductions.max_by_object(snapshot(spark, tables_dir), "min_distance_au", ALL_LEVELS)
    by_value = global_rank(maxima, [F.col("value").desc(), F.col("object_id").asc()], "rank_by_value")
    by_name = global_rank(by_value, [F.col("object_id").asc()], "rank_by_name")
    return by_name.select("object_id", "value", "rank_by_value", "rank_by_name")


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exporter's ten gauges; the parsed records are written once and reduced three ways."""
    return gauges.metric_samples(materialize(records(spark, tables_dir), "gauge-records"))


def lake_gauge_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exporter's full gauge set from committed files.

    Rejected lines are written with their reason, and the gauges to a
    table, which is what the result reads back.
    """
    root = scratch_path(spark, "gauge-export")
    judged = materialize(lake.judged_lines(lines(spark, tables_dir)), "gauge-export-judged")
    judged.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason", "line") \
        .write.parquet(f"{root}/rejected")
    accepted = lake.accept(judged.filter(F.col("reason").isNull()).drop("reason"))
    gauges.metric_samples(accepted).write.parquet(f"{root}/gauges")
    return spark.read.parquet(f"{root}/gauges").select(*gauges.GAUGE_COLUMNS)


def stack_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gauges.stack_series(records(spark, tables_dir))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel's figures; the parsed records are written once and reduced per panel."""
    return gauges.dashboard_snapshot(materialize(records(spark, tables_dir), "dashboard-records"))


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.risk_summary(records(spark, tables_dir))


def threat_level_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stored threat levels agree with those that the impact formula gives."""
    return reductions.threat_level_audit(records(spark, tables_dir))


def approx_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.approx_risk_summary(records(spark, tables_dir))


def approx_property_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.approx_property_quantiles(records(spark, tables_dir))


def diameter_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.diameter_histogram(records(spark, tables_dir))


def sky_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.sky_cell_counts(records(spark, tables_dir))


def replica_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.replica_spread(records(spark, tables_dir))


def designation_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.designation_collisions(records(spark, tables_dir))


def threat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reductions.threat_history(records(spark, tables_dir))


def sky_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RA and Dec in degrees over time for the busiest designation."""
    chosen = _only_busiest(records(spark, tables_dir))
    return chosen.select("path", "line_no", "object_id", "event_time",
                         (F.col("celestial_coords.ra_hours") * F.lit(15.0)).alias("ra_deg"),
                         F.col("celestial_coords.dec_degrees").alias("dec_deg"))


def sky_position_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest designation's RA and Dec tracks stacked into two labelled series."""
    track = sky_track(spark, tables_dir)
    return track.select("path", "line_no", "event_time", F.explode(F.array(
        F.struct(F.concat(F.col("object_id"), F.lit(" RA")).alias("series"), F.col("ra_deg").alias("value")),
        F.struct(F.concat(F.col("object_id"), F.lit(" DEC")).alias("series"), F.col("dec_deg").alias("value")),
    )).alias("s")).select("path", "line_no", "s.series", "event_time", "s.value")


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per accepted record and enabled rule whose limit it breaches."""
    rules = spark.read.parquet(table_path(tables_dir, "alert_rules"))
    return alerts_of(records(spark, tables_dir), rules, ["path", "line_no"])


# --- writing the lake -------------------------------------------------------------------------

def write_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the committed records to an empty lake folder (with a commit log) and read it back."""
    rows = read_lake(spark, tables_dir).drop("path", "line_no")
    root = scratch_path(spark, "lake-copy")
    lakefiles.write_lake(rows, f"{root}/lake", f"{root}/checkpoint", f"{root}/staging")
    return lakefiles.read_lake(spark, f"{root}/lake")


def convert_lake_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the committed JSON lake as Parquet in the same partition folders and read it back."""
    rows = read_lake(spark, tables_dir)
    out = scratch_path(spark, "lake-parquet")
    lakefiles.write_parquet_lake(rows, out)
    return lakefiles.read_parquet_lake(spark, out).select("path", "line_no", *LAKE_RECORD_COLUMNS,
                                                          *LAKE_PARTITIONS)


# --- beyond the dashboard ---------------------------------------------------------------------

def threat_level_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the level from size, distance and period on odd lines; label the even lines."""
    usable = insights.usable_for_model(records(spark, tables_dir))
    odd = F.col("line_no") % 2 == 1
    model = insights.train_threat_model(usable.filter(odd))
    held_out = usable.filter(~odd)
    return insights.predict_levels(model, held_out).select("path", "line_no", "predicted_level")


def observation_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects ranked for follow-up telescope time."""
    recs = records(spark, tables_dir)
    return insights.observation_priority(recs, reductions.latest_series(recs))


def follow_up_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 objects first in line for follow-up, with their last sky position."""
    recs = records(spark, tables_dir)
    return insights.follow_up_list(recs, reductions.latest_series(recs), 25)


def likely_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earth-crossing objects and the time of their next return."""
    return insights.likely_returns(records(spark, tables_dir))


def lake_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake date and partition: files, records and the lag from observation to commit."""
    all_lines = lines(spark, tables_dir)
    return reductions.lake_freshness(lake.accepted_records(all_lines), lake.commit_times(all_lines))
