"""Schemas declared at every boundary; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

COORDS = T.StructType([
    T.StructField("ra_hours", T.DoubleType()),
    T.StructField("dec_degrees", T.DoubleType()),
])

CARTESIAN = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

# Numeric payload fields of a raw observation, decoded as doubles.
RAW_NUMERIC_FIELDS = ["diameter_m", "brightness_mag", "image_noise_level", "distance_km"]

# The raw observation payload as telescopes send it.
RAW_PAYLOAD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("celestial_coords", COORDS),
    T.StructField("diameter_m", T.DoubleType()),
    T.StructField("brightness_mag", T.DoubleType()),
    T.StructField("image_noise_level", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])

# Decoded observation columns, flat, in output order.
OBSERVATION_COLUMNS = ["timestamp", "object_id", "ra_hours", "dec_degrees", "diameter_m",
                       "brightness_mag", "image_noise_level", "distance_km"]

# The 26 stored columns of an enriched record, in stored order.
ENRICHED = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("celestial_coords", COORDS),
    T.StructField("diameter_m", T.DoubleType()),
    T.StructField("brightness_mag", T.DoubleType()),
    T.StructField("image_noise_level", T.DoubleType()),
    T.StructField("cartesian_coords_km", CARTESIAN),
    T.StructField("x_km", T.DoubleType()),
    T.StructField("y_km", T.DoubleType()),
    T.StructField("z_km", T.DoubleType()),
    T.StructField("min_distance_km", T.DoubleType()),
    T.StructField("min_distance_au", T.DoubleType()),
    T.StructField("density_kg_m3", T.IntegerType()),
    T.StructField("volume_m3", T.DoubleType()),
    T.StructField("surface_area_m2", T.DoubleType()),
    T.StructField("mass_kg", T.DoubleType()),
    T.StructField("escape_velocity_m_s", T.DoubleType()),
    T.StructField("semi_major_axis_m", T.DoubleType()),
    T.StructField("eccentricity", T.DoubleType()),
    T.StructField("orbital_period_days", T.DoubleType()),
    T.StructField("inclination_degrees", T.DoubleType()),
    T.StructField("periapsis_m", T.DoubleType()),
    T.StructField("apoapsis_m", T.DoubleType()),
    T.StructField("orbital_period_years", T.DoubleType()),
    T.StructField("impact_probability", T.DoubleType()),
    T.StructField("threat_level", T.StringType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# A stored lake record: the enriched columns plus the keys a newer writer adds.
LAKE_RECORD = T.StructType(ENRICHED.fields + [
    T.StructField("observation_id", T.LongType()),
    T.StructField("replica", T.IntegerType()),
])
LAKE_RECORD_COLUMNS = [f.name for f in LAKE_RECORD.fields]

# Directory columns of the lake, in nesting order.
LAKE_PARTITIONS = ["topic", "partition", "date"]

# The five per-series measures the exporter keeps as last values.
SERIES_MEASURES = ["mass_kg", "density_kg_m3", "min_distance_au", "impact_probability",
                   "orbital_period_days"]

# What a Kafka source returns.
KAFKA_SOURCE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Lines of text files with their origin: the shape of landing files and lake files.
LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

THREAT_LEVELS = ["ALTO", "MEDIO", "BAJO"]
