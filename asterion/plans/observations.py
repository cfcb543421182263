"""Jobs over the raw observation topic (a table in the Kafka source's schema).

Each job takes a session and the folder holding the input tables, and
returns the result as a DataFrame.  Message identity is the partition and
offset within the raw topic; every seeded draw is keyed on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.functions import draws
from asterion.functions.labels import designation as designation_of
from asterion.functions.timeparse import utc_date
from asterion.operators import enrich as E
from asterion.operators import reductions
from asterion.operators.observations import accepted, canonical_object_id, has_distance
from asterion.schemas import ENRICHED_COLUMNS, OBSERVATION_COLUMNS
from asterion.session import scratch_path, table_path
from asterion.sources.kafka import MESSAGE_KEYS, decode_messages, read_topic_table

SEED = E.DEFAULT_SEED
LAKE_TOPIC = "asteroid-events"
LAKE_BUCKETS = 4


def _key_out():
    """The message identity as the output key columns."""
    return [F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset")]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables_dir, "obs_messages"))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(decode_messages(_messages(spark, tables_dir)))


def read_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the raw topic, the seven source columns unchanged."""
    return _messages(spark, tables_dir)


def decode_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message decoded into the raw observation fields (null where absent or mistyped)."""
    return decode_messages(_messages(spark, tables_dir)).select(*_key_out(), *OBSERVATION_COLUMNS)


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each message, with the first rejection reason.

    The judged messages are written once, partitioned by status, so the
    ``status=rejected`` folder is the quarantine table (reason and raw
    payload included); the result is read back from that table.
    """
    judged = decode_messages(_messages(spark, tables_dir)).select(
        *_key_out(),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason", F.col("msg_value").alias("payload"))
    out = scratch_path(spark, "validated-messages")
    judged.write.partitionBy("status").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).select("partition", "offset", "status", "reason")


def designation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded provisional designation (YYYY LLNN) per accepted message."""
    obs = _accepted(spark, tables_dir)
    keys = [F.col(k) for k in MESSAGE_KEYS]
    return obs.select(*_key_out(), designation_of(F.col("timestamp"), SEED, *keys).alias("designation"))


def replicate_with_jitter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five copies per accepted message with seeded RA/Dec jitter of at most 0.01."""
    copies = E.replicate_with_jitter(_accepted(spark, tables_dir), MESSAGE_KEYS, 5, 0.01, SEED)
    return copies.select(*_key_out(), "replica", "timestamp", "object_id", "ra_hours", "dec_degrees",
                         "diameter_m", "brightness_mag", "image_noise_level")


def _demo_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _accepted(spark, tables_dir).withColumn("object_id", canonical_object_id(F.col("object_id")))
    return E.enrich(obs, E.DEMO_PLAIN)


def _heliocentric(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = has_distance(_accepted(spark, tables_dir))
    obs = obs.withColumn("object_id", canonical_object_id(F.col("object_id")))
    return E.enrich(obs, E.HELIOCENTRIC)


def observation_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cartesian position at the assumed 1e6 km, with its length in km and AU."""
    return _demo_plain(spark, tables_dir).select(
        *_key_out(), "x_km", "y_km", "z_km", "min_distance_km", "min_distance_au")


def physical_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density, volume, area, mass and escape velocity from the diameter."""
    return _demo_plain(spark, tables_dir).select(
        *_key_out(), "density_kg_m3", "volume_m3", "surface_area_m2", "mass_kg", "escape_velocity_m_s")


def orbital_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo orbital elements (own-mass Kepler period at the assumed distance)."""
    return _demo_plain(spark, tables_dir).select(
        *_key_out(), "semi_major_axis_m", "eccentricity", "inclination_degrees", "orbital_period_days",
        "orbital_period_years", "periapsis_m", "apoapsis_m")


def orbital_elements_heliocentric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orbital elements from each observation's own distance and the Sun's gravity."""
    return _heliocentric(spark, tables_dir).select(
        *_key_out(), "min_distance_au", "semi_major_axis_m", "orbital_period_days",
        "orbital_period_years", "periapsis_m", "apoapsis_m")


def earth_orbit_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a heliocentric orbit crosses Earth's band, and the period synchrony factor."""
    return _heliocentric(spark, tables_dir).select(*_key_out(), "crosses_earth_orbit",
                                                   "temporal_sync_factor")


def impact_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deterministic heliocentric impact score and its threat level."""
    return _heliocentric(spark, tables_dir).select(*_key_out(), "impact_probability", "threat_level")


def risk_injection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo's seeded random risk per copy (five copies per message)."""
    copies = E.replicate_with_jitter(_accepted(spark, tables_dir), MESSAGE_KEYS, 5, 0.01, SEED)
    scored = E.enrich(copies, E.DEMO, MESSAGE_KEYS, SEED)
    return scored.select(*_key_out(), "replica", "impact_probability", "threat_level")


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched columns under the demo constants, one row per accepted message."""
    return _demo_plain(spark, tables_dir).select(*_key_out(), *ENRICHED_COLUMNS)


def enrich_heliocentric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched columns with real distances, solar gravity and the deterministic score."""
    return _heliocentric(spark, tables_dir).select(*_key_out(), *ENRICHED_COLUMNS)


def published_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 stored columns in stored order, then the message keys."""
    return E.published_columns(_demo_plain(spark, tables_dir).select(*ENRICHED_COLUMNS, *_key_out()),
                               ["partition", "offset"])


def lake_partition_columns(keys: list[str]):
    """The lake's directory columns for an observation: topic, bucket, UTC date."""
    return {
        "topic": F.lit(LAKE_TOPIC),
        "partition": draws.bucket(LAKE_BUCKETS, *[F.col(k) for k in keys]),
        "date": utc_date(F.col("event_time")),
    }


def partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic, stable bucket in [0, 3] and observation date of each accepted message."""
    cols = lake_partition_columns(MESSAGE_KEYS)
    return _accepted(spark, tables_dir).select(
        *_key_out(), cols["topic"].alias("lake_topic"), cols["partition"].alias("lake_partition"),
        cols["date"].alias("lake_date"))


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per day of arrival and reason, with their share of the day's messages."""
    return reductions.quarantine_trend(decode_messages(_messages(spark, tables_dir)), "msg_timestamp")
