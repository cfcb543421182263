"""Uses the monitoring data supports beyond the dashboard.

* A threat-level model learnt from stored records (Spark ML decision tree).
* A follow-up priority ranking of objects, and the top of it with last sky positions.
* Predicted returns of objects whose orbits cross Earth's band.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.functions import physics
from asterion.operators.ranking import global_rank, top_k
from asterion.operators.rows import hashed_sample
from asterion.schemas import THREAT_LEVELS

_LEVEL_INDEX = {lvl: float(i) for i, lvl in enumerate(THREAT_LEVELS)}
FEATURE_INPUTS = ["diameter_m", "min_distance_au", "orbital_period_days"]


def model_features(diameter_m: Column, distance_au: Column, period_days: Column) -> dict[str, Column]:
    """Features derived from size, distance and period only.

    Besides the raw values, the tree sees the quantities the risk score is
    built from: whether an orbit of that size crosses Earth's band, the
    period's distance from one year, and the logarithm of the resulting score.
    """
    a_m = distance_au * F.lit(physics.AU_M)
    crosses = physics.crosses_earth_orbit(physics.periapsis(a_m, F.lit(physics.ECCENTRICITY)),
                                          physics.apoapsis(a_m, F.lit(physics.ECCENTRICITY)))
    sync = physics.sync_factor(period_days)
    score = F.pow(diameter_m / F.lit(1000.0), F.lit(2.0)) / (F.pow(distance_au, F.lit(2.0)) + F.lit(0.1)) \
        * sync * F.lit(0.01)
    return {
        "f_log_diameter": F.log10(diameter_m),
        "f_distance": distance_au,
        "f_log_period_gap": F.log10(F.greatest(F.lit(1.0), F.abs(period_days - F.lit(physics.DAYS_PER_YEAR)))),
        "f_crosses": crosses.cast("double"),
        "f_log_score": F.when(crosses == 1, F.log10(score)).otherwise(F.lit(-30.0)),
    }


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(model_features(F.col("diameter_m"), F.col("min_distance_au"),
                                         F.col("orbital_period_days")))


#: The tree is fitted on at most this many records.  With 256 bins, Spark looks at all rows up
#: to this number when it places the bins, and at a sample that depends on partitions beyond it.
TRAINING_RECORDS = 65_536


def train_threat_model(train: DataFrame, max_depth: int = 6, seed: int = 42):
    """Fit a decision tree from the features to the stored level (ALTO, MEDIO, BAJO).

    The records it learns from are chosen by a hash of ``path`` and ``line_no``, so neither
    they nor the tree depend on how the input is partitioned.
    """
    train = hashed_sample(train.select(
        "path", "line_no", "diameter_m", "min_distance_au", "orbital_period_days", "threat_level"), ["path", "line_no"], TRAINING_RECORDS)
    label = F.create_map(*[x for kv in _LEVEL_INDEX.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    labelled = with_features(train).withColumn("label", label[F.col("threat_level")])
    names = list(model_features(F.lit(1.0), F.lit(1.0), F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                               maxBins=256, seed=seed),
    ])
    return pipeline.fit(labelled)


def predict_levels(model, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_level``; each prediction depends on the row's own features only."""
    names = F.array(*[F.lit(lvl) for lvl in THREAT_LEVELS])
    scored = model.transform(with_features(rows))
    return scored.withColumn("predicted_level", names[F.col("prediction").cast("int")])


def usable_for_model(records: DataFrame) -> DataFrame:
    """Records with real distances and all three stored inputs."""
    return records.filter((F.col("min_distance_au") >= 0.1) & F.col("diameter_m").isNotNull()
                          & F.col("min_distance_au").isNotNull() & F.col("orbital_period_days").isNotNull()
                          & ~F.isnan("diameter_m") & ~F.isnan("orbital_period_days"))


def _priority_inputs(records: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, list[Column]]:
    """One row per object with the quantities of the follow-up order, and that order."""
    per_object = records.groupBy("object_id").agg(
        F.count_distinct(F.coalesce(F.col("observation_id").cast("string"), F.col("timestamp"))).alias("observations"),
        F.max("event_time").alias("last_seen"),
        F.max(F.when(~F.isnan("diameter_m"), F.col("diameter_m"))).alias("max_diameter_m"),
        F.min(F.when(~F.isnan("min_distance_au"), F.col("min_distance_au"))).alias("min_distance_au"))
    risk = snapshot.groupBy("object_id").agg(F.max("impact_probability").alias("max_probability"))
    joined = per_object.join(risk, "object_id")
    order = [F.col("max_probability").desc(), F.col("observations").asc(),
             F.col("max_diameter_m").desc_nulls_last(), F.col("min_distance_au").asc_nulls_last(),
             F.col("object_id").asc()]
    return joined, order


PRIORITY_COLUMNS = ["priority_rank", "object_id", "max_probability", "observations", "max_diameter_m",
                    "min_distance_au", "last_seen"]


def observation_priority(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Objects ranked for follow-up telescope time.

    Order: the highest last impact probability across the object's series
    first; among equals, the object observed least (its orbit is the least
    constrained), then the largest, then the closest, then by name.
    """
    joined, order = _priority_inputs(records, snapshot)
    return global_rank(joined, order, "priority_rank").select(*PRIORITY_COLUMNS)


def follow_up_list(records: DataFrame, snapshot: DataFrame, k: int = 25) -> DataFrame:
    """The first ``k`` objects of the follow-up order with where to point the telescope.

    Each listed object carries its last known sky position: right ascension
    and declination in degrees of its latest record with coordinates (ties
    on time broken by path and line), and that record's time.  The top-k
    keeps k rows per task before the merge; only the records of the k
    chosen objects (a broadcast semi-join on k ids) are reduced to positions.
    """
    joined, order = _priority_inputs(records, snapshot)
    top = top_k(joined, k, order, "priority_rank").select(*PRIORITY_COLUMNS)
    chosen = records.join(F.broadcast(top.select("object_id")), "object_id", "left_semi")
    ra, dec = F.col("celestial_coords.ra_hours"), F.col("celestial_coords.dec_degrees")
    placed = chosen.filter(F.col("event_time").isNotNull() & ra.isNotNull() & dec.isNotNull()
                           & ~F.isnan(ra) & ~F.isnan(dec))
    last = placed.groupBy("object_id").agg(F.max_by(
        F.struct(F.col("event_time").alias("position_time"), (ra * F.lit(15.0)).alias("ra_deg"),
                 dec.alias("dec_deg")),
        F.struct("event_time", "path", "line_no")).alias("p"))
    return top.join(F.broadcast(last), "object_id", "left").select(
        *PRIORITY_COLUMNS, "p.position_time", "p.ra_deg", "p.dec_deg")


#: The end of the year 9999, in microseconds since 1970.
LAST_MICROSECOND = 253_402_300_800_000_000


def likely_returns(records: DataFrame) -> DataFrame:
    """Objects whose last real-distance orbit crosses Earth's band, and when they come back.

    The next return is the last observation time plus one orbital period.  An
    orbit so long that this lies beyond the year 9999 gives no row.
    """
    real = records.filter((F.col("min_distance_au") >= 0.1) & F.col("event_time").isNotNull()
                          & F.col("orbital_period_days").isNotNull() & ~F.isnan("orbital_period_days")
                          & F.col("periapsis_m").isNotNull() & F.col("apoapsis_m").isNotNull())
    order = F.struct("event_time", "path", "line_no")
    last = real.groupBy("object_id").agg(F.max_by(F.struct(
        "event_time", "orbital_period_days", "periapsis_m", "apoapsis_m", "min_distance_au",
        "impact_probability", "threat_level"), order).alias("r"))
    crossing = last.filter(physics.crosses_earth_orbit(F.col("r.periapsis_m"), F.col("r.apoapsis_m")) == 1)
    period_us = (F.col("r.orbital_period_days") * F.lit(86_400_000_000.0)).try_cast("long")
    next_us = F.try_add(F.unix_micros(F.col("r.event_time")), period_us)
    return crossing.withColumn("next_us", next_us).filter(F.col("next_us") < LAST_MICROSECOND).select(
        "object_id", F.col("r.event_time").alias("last_seen"),
        F.col("r.orbital_period_days").alias("orbital_period_days"),
        F.timestamp_micros("next_us").alias("next_return"),
        F.col("r.min_distance_au").alias("last_distance_au"),
        F.col("r.impact_probability").alias("impact_probability"),
        F.col("r.threat_level").alias("threat_level"))
