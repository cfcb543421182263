"""The exporter's gauges and the dashboard's panels as labelled rows.

Every panel is a union of small, already-reduced results; nothing here
touches individual records except through the reductions it composes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.functions.labels import MEASURE_SUFFIXES, series_label
from asterion.functions.timeparse import parse_utc_timestamp
from asterion.operators.lake import zero_if_missing
from asterion.operators.ranking import top_k
from asterion.operators.reductions import (distinct_records, filter_levels, latest_series, max_by_object,
                                           threat_counts)
from asterion.schemas import ENRICHED_COLUMNS, SERIES_MEASURES

# Gauge names: the unlabelled counts, and the per-series last values.
COUNT_GAUGES = {
    "asteroid_total": None,
    "asteroid_threat_high_total": "ALTO",
    "asteroid_threat_medium_total": "MEDIO",
    "asteroid_threat_low_total": "BAJO",
}
SERIES_GAUGES = {
    "asteroid_mass_kg": "mass_kg",
    "asteroid_density_kg_m3": "density_kg_m3",
    "asteroid_min_distance_au": "min_distance_au",
    "asteroid_impact_probability": "impact_probability",
    "asteroid_orbital_period_days": "orbital_period_days",
}
INFO_GAUGE = "asteroid_info"
GAUGE_COLUMNS = ["metric", "object_id", "threat_level", "json_raw", "value"]


def count_gauges(records: DataFrame) -> DataFrame:
    """The four unlabelled count gauges, from one aggregation pass."""
    level = F.col("threat_level")
    row = records.agg(*[(F.count(F.lit(1)) if lvl is None else F.count_if(level == lvl)).alias(g)
                        for g, lvl in COUNT_GAUGES.items()])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("metric"), F.col(g).cast("double").alias("value"))
        for g in COUNT_GAUGES])).alias("g")).select(
        "g.metric", F.lit(None).cast("string").alias("object_id"),
        F.lit(None).cast("string").alias("threat_level"), F.lit(None).cast("string").alias("json_raw"),
        "g.value")


def series_gauges(snapshot: DataFrame) -> DataFrame:
    """Five last-value gauges per (object_id, threat_level) series."""
    return snapshot.select("object_id", "threat_level", F.explode(F.array(*[
        F.struct(F.lit(g).alias("metric"), F.col(c).cast("double").alias("value"))
        for g, c in SERIES_GAUGES.items()])).alias("g")).select(
        "g.metric", "object_id", "threat_level", F.lit(None).cast("string").alias("json_raw"), "g.value")


def info_gauges(info: DataFrame) -> DataFrame:
    """One ``asteroid_info`` gauge of value 1 per distinct stored record."""
    return info.select(F.lit(INFO_GAUGE).alias("metric"), "object_id",
                       F.lit(None).cast("string").alias("threat_level"), "json_raw",
                       F.lit(1.0).alias("value"))


def metric_samples(records: DataFrame) -> DataFrame:
    """All ten gauges, one row per sample, labels flattened."""
    return (count_gauges(records)
            .unionByName(series_gauges(latest_series(records)))
            .unionByName(info_gauges(distinct_records(records))))


# Two independent hashes of a record's text: state that tells records apart needs 16 bytes for each, however long they are.
INFO_DIGEST = ["digest_a", "digest_b"]


def latest_measures(records: DataFrame) -> DataFrame:
    """Per series the value of each measure in its latest record; among equally late ones the largest.

    Unlike ``reductions.latest_series`` this needs no place in a file, so the order in which
    a lake was written doesn't matter.  A missing measure counts as 0.
    """
    at = parse_utc_timestamp(F.col("timestamp"))
    last = records.groupBy("object_id", "threat_level").agg(*(
        F.max(F.struct(at.alias("at"), zero_if_missing(F.col(m)).alias("value"))).alias(m) for m in SERIES_MEASURES))
    return last.select("object_id", "threat_level", *(F.col(m).getField("value").alias(m) for m in SERIES_MEASURES))


def info_of_records(records: DataFrame) -> DataFrame:
    """Each record's object and JSON text, with the text's digest."""
    return with_digest(records.select("object_id", F.to_json(F.struct(*ENRICHED_COLUMNS)).alias("json_raw")))


def with_digest(info: DataFrame) -> DataFrame:
    """``info`` with the digest of each record's JSON text."""
    return info.withColumns({name: F.xxhash64(F.lit(name), "json_raw") for name in INFO_DIGEST})


def record_gauges(records: DataFrame) -> DataFrame:
    """All ten gauges of enriched records, whatever order they were written in."""
    return (count_gauges(records)
            .unionByName(series_gauges(latest_measures(records)))
            .unionByName(info_gauges(info_of_records(records).dropDuplicates(INFO_DIGEST))))


def stack(frames: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """Several single-valued results combined into one labelled ``(series, value)`` result."""
    parts = [df.select(F.lit(label).alias("series"), F.col(value).cast("double").alias("value"))
             for label, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stack_series(records: DataFrame) -> DataFrame:
    """The three level counts as one labelled result, as the distribution panel stacks them."""
    names = {"ALTO": "asteroid_threat_high_total", "MEDIO": "asteroid_threat_medium_total",
             "BAJO": "asteroid_threat_low_total"}
    counts = threat_counts(records)
    series = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return counts.select(series[F.col("threat_level")].alias("series"),
                         F.col("rows").cast("double").alias("value"))


def labelled_maxima(snapshot: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Per object, the largest last mass and density, with their display labels."""
    mass = max_by_object(snapshot, "mass_kg", levels).withColumn("measure", F.lit("mass"))
    density = max_by_object(snapshot, "density_kg_m3", levels).withColumn("measure", F.lit("density"))
    both = mass.unionByName(density)
    label = F.when(F.col("measure") == "mass", series_label(F.col("object_id"), MEASURE_SUFFIXES["mass"])) \
        .otherwise(series_label(F.col("object_id"), MEASURE_SUFFIXES["density"]))
    return both.select("object_id", "measure", label.alias("label"), "value")


def top_risk(snapshot: DataFrame, k: int = 50, levels: list[str] | None = None) -> DataFrame:
    """The ``k`` series with the highest last probability (ties: object_id, then level)."""
    chosen = filter_levels(snapshot, levels)
    order = [F.col("impact_probability").desc(), F.col("object_id").asc(), F.col("threat_level").asc()]
    return top_k(chosen, k, order).select("rank", "object_id", "threat_level", "impact_probability")


def dashboard_snapshot(records: DataFrame) -> DataFrame:
    """Every panel's current figures as ``(panel, series, rank, value)`` rows."""
    snapshot = latest_series(records)
    no_rank = F.lit(None).cast("int").alias("rank")
    counts = threat_counts(records, with_share=True)
    total = counts.agg(F.sum("rows").cast("double").alias("value")).select(
        F.lit("objects_detected").alias("panel"), F.lit("total").alias("series"), no_rank, "value")
    shares = counts.select(F.lit("threat_distribution").alias("panel"),
                           F.col("threat_level").alias("series"), no_rank, F.col("share").alias("value"))
    risk = top_risk(snapshot).select(F.lit("top_risk").alias("panel"),
                                     F.concat_ws(" ", "object_id", "threat_level").alias("series"),
                                     "rank", F.col("impact_probability").alias("value"))
    maxima = [max_by_object(snapshot, m).select(F.lit(p).alias("panel"), F.col("object_id").alias("series"),
                                               no_rank, "value")
              for p, m in (("min_distance", "min_distance_au"), ("mass", "mass_kg"),
                           ("density", "density_kg_m3"))]
    out = total.unionByName(shares).unionByName(risk)
    for m in maxima:
        out = out.unionByName(m)
    return out
