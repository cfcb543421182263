"""Tracked objects by their real id: a catalogue, their orbits over time, and objects that stand close together.

The input is accepted observations with ``object_id`` as sent, ``event_time``, ``ra_hours``,
``dec_degrees`` and the payload's other fields.  Records sent again change nothing.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.functions import physics
from asterion.functions.timeparse import utc_date
from asterion.operators.observations import canonical_object_id

# One observation, however often and from whichever source it was sent.
OBSERVATION = ["object_id", "event_time", "ra_hours", "dec_degrees"]

# The largest error in right ascension that the demo model gives a copy, in degrees.
CLOSE_DEGREES = 0.15
# Cells are so many times as wide as the distance: wider ones give fewer copies, narrower ones fewer candidates.
CELL_WIDTHS = 4


def with_known_ids(observations: DataFrame) -> DataFrame:
    return observations.withColumn("object_id", canonical_object_id(F.col("object_id")))


def _finite(name: str) -> Column:
    value = F.col(name)
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def object_catalogue(observations: DataFrame) -> DataFrame:
    """One row per object: when and how often it was seen, where last, and its extreme measures.

    Observations are first reduced to one row each and to one per night, so an object with
    many of them is summed in many tasks.
    """
    distance = F.when(F.col("distance_km") > 0, _finite("distance_km"))
    single = with_known_ids(observations).groupBy(*OBSERVATION).agg(
        F.max(_finite("diameter_m")).alias("diameter_m"), F.min(_finite("brightness_mag")).alias("brightest_mag"),
        F.min(physics.km_to_au(distance)).alias("closest_au"))
    nightly = single.groupBy("object_id", utc_date(F.col("event_time")).alias("night")).agg(
        F.count(F.lit(1)).alias("observations"), F.min("event_time").alias("first_seen"),
        F.max(F.struct("event_time", "ra_hours", "dec_degrees")).alias("last"), F.max("diameter_m").alias("diameter_m"),
        F.min("brightest_mag").alias("brightest_mag"), F.min("closest_au").alias("closest_au"))
    return nightly.groupBy("object_id").agg(
        F.sum("observations").alias("observations"), F.count(F.lit(1)).alias("nights"), F.min("first_seen").alias("first_seen"),
        F.max("last").alias("last"), F.max("diameter_m").alias("diameter_m"), F.min("brightest_mag").alias("brightest_mag"),
        F.min("closest_au").alias("closest_au")).select(
        "object_id", "observations", "nights", "first_seen", F.col("last.event_time").alias("last_seen"), "last.ra_hours",
        "last.dec_degrees", "diameter_m", "brightest_mag", "closest_au")


def orbit_evolution(enriched: DataFrame) -> DataFrame:
    """Per object and UTC date its mean orbit, compared with the last earlier date on which it was seen.

    ``enriched`` holds observations with real distances and their orbital elements.  Days
    are summed first, so the comparison sorts one row per day of an object, never its
    observations; late ones count on their own day.
    """
    single = enriched.groupBy(*OBSERVATION, "distance_km").agg(*(
        F.max(name).alias(name) for name in ("semi_major_axis_m", "orbital_period_days", "crosses_earth_orbit")))
    daily = single.groupBy("object_id", utc_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("semi_major_axis_m").alias("semi_major_axis_m"),
        F.avg("orbital_period_days").alias("orbital_period_days"), F.max("crosses_earth_orbit").cast("int").alias("crosses_earth_orbit"))
    days = Window.partitionBy("object_id").orderBy("date")
    return daily.withColumns({
        "previous_date": F.lag("date").over(days),
        "axis_ratio": F.col("semi_major_axis_m") / F.lag("semi_major_axis_m").over(days),
    })


def nightly_positions(observations: DataFrame) -> DataFrame:
    """Each object's position on each UTC date: that of its latest observation, on ties the largest RA, then Dec."""
    last = F.max(F.struct("event_time", "ra_hours", "dec_degrees"))
    return with_known_ids(observations).groupBy("object_id", utc_date(F.col("event_time")).alias("date")).agg(
        last.alias("last")).select("date", "object_id", "last.ra_hours", "last.dec_degrees")


def close_pairs(positions: DataFrame, within_degrees: float = CLOSE_DEGREES) -> DataFrame:
    """Pairs of different objects at most ``within_degrees`` apart on the sphere, per date.

    Positions become points on a unit sphere in space, and space is cut into cubes.  Neither
    the wrap of right ascension nor the poles are special there.  One object of a pair stands
    in its own cube, the other in every cube that its surroundings touch, so each pair meets
    exactly once, in a join on date and cube whose crowded cubes Spark splits over tasks.
    """
    reach = 2 * math.sin(math.radians(within_degrees) / 2) * (1 + 1e-9) + 1e-15
    ra, dec = F.radians(F.col("ra_hours") * 15), F.radians("dec_degrees")
    placed = positions.select("date", "object_id", (F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"), F.sin(dec).alias("z"))

    def cell(axis: str, offset: float) -> Column:
        return F.floor((F.col(axis) + offset) / (CELL_WIDTHS * reach))

    own = F.struct(*(cell(axis, 0.0).alias(axis) for axis in "xyz"))
    touched = F.array_distinct(F.array(*(
        F.struct(*(cell(axis, offset).alias(axis) for axis, offset in zip("xyz", offsets, strict=True)))
        for offsets in itertools.product((-reach, reach), repeat=3))))
    one = placed.select("date", own.alias("cell"), F.col("object_id").alias("object_a"), F.struct("x", "y", "z").alias("a"))
    other = placed.select("date", F.explode(touched).alias("cell"), F.col("object_id").alias("object_b"), F.struct("x", "y", "z").alias("b"))
    chord = F.sqrt(sum((F.pow(F.col(f"a.{axis}") - F.col(f"b.{axis}"), F.lit(2.0)) for axis in "xyz"), F.lit(0.0)))
    apart = F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0))))
    met = one.join(other, ["date", "cell"]).filter(F.col("object_a") < F.col("object_b"))
    return met.select("date", "object_a", "object_b", apart.alias("separation_deg")).filter(F.col("separation_deg") <= within_degrees)
