"""Jobs over tracked objects, from the raw topic and the landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.operators import enrich as E
from asterion.operators import objects
from asterion.operators.observations import accepted, has_distance
from asterion.session import table_path
from asterion.sources import feed, kafka

_FIELDS = [*objects.OBSERVATION, "diameter_m", "brightness_mag", "distance_km"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(kafka.decode_messages(kafka.read_topic_table(spark, table_path(tables_dir, "obs_messages"))))


def object_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object that the topic or a landing file has an accepted observation of, by its real id."""
    lines = accepted(feed.judge_lines(feed.read_lines(spark, table_path(tables_dir, "obs_files"))))
    return objects.object_catalogue(_messages(spark, tables_dir).select(*_FIELDS).unionByName(lines.select(*_FIELDS)))


def orbit_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each object's orbit changes from one day with observations to the next."""
    placed = objects.with_known_ids(has_distance(_messages(spark, tables_dir)))
    return objects.orbit_evolution(E.enrich(placed, E.HELIOCENTRIC))


def close_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different objects that stand so close together on one night that an observer may confuse them."""
    return objects.close_pairs(objects.nightly_positions(_messages(spark, tables_dir)))
