"""The enrichment pipeline: replicas, positions, physical and orbital columns, risk.

Every step is a native expression, so a whole chain compiles into one
projection with no shuffle: enrichment scales with the input row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.functions import draws, physics
from asterion.functions.labels import designation
from asterion.operators.observations import canonical_object_id
from asterion.schemas import ENRICHED_COLUMNS


@dataclass(frozen=True)
class Model:
    """How observations are turned into enriched records.

    ``distance_km`` None means each row's own ``distance_km`` column is used;
    ``gm`` None means G times the object's own mass (the demo's choice).
    """

    name: str
    distance_km: float | None
    gm: float | None
    inject_risk: bool
    copies: int
    jitter: float


# The demo: every object at 1e6 km, own-mass Kepler period, five
# jittered copies and seeded random risk.
DEMO = Model("demo", physics.DEMO_DISTANCE_KM, None, True, 5, 0.01)
# Real distances, the Sun's gravity and the deterministic impact score.
HELIOCENTRIC = Model("heliocentric", None, physics.SUN_GM, False, 1, 0.0)
# The demo constants without copies or random risk.
DEMO_PLAIN = Model("demo-plain", physics.DEMO_DISTANCE_KM, None, False, 1, 0.0)

DEFAULT_SEED = 42


def replicate_with_jitter(df: DataFrame, keys: list[str], n: int = 5, amplitude: float = 0.01,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace each row by ``n`` copies numbered 0..n-1 in ``replica``.

    Each copy's ``ra_hours`` and ``dec_degrees`` move by independent seeded
    uniform offsets in [-amplitude, amplitude), in their own units, without
    wrapping or clamping.  The draws depend on the seed, the row's ``keys``
    and the replica only, never on partitioning.
    """
    key_cols = [F.col(k) for k in keys]
    copies = df.withColumn("replica", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    if amplitude == 0:
        return copies
    replica = F.col("replica")

    def offset(tag: str) -> Column:
        return (F.lit(2.0) * draws.uniform(tag, seed, *key_cols, replica) - F.lit(1.0)) * F.lit(amplitude)

    return copies.withColumns({
        "ra_hours": F.col("ra_hours") + offset("jitter-ra"),
        "dec_degrees": F.col("dec_degrees") + offset("jitter-dec"),
    })


def risk_draws(keys: list[str], seed: int = DEFAULT_SEED) -> tuple[Column, Column]:
    """The two seeded uniform draws of the demo risk override, per row and replica."""
    key_cols = [F.col(k) for k in keys] + [F.col("replica")]
    return (draws.uniform("risk-1", seed, *key_cols), draws.uniform("risk-2", seed, *key_cols))


def enrich(df: DataFrame, model: Model = DEMO, keys: list[str] | None = None,
           seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the 26 stored enriched columns (and the four intermediates).

    ``df`` holds decoded observations: ``timestamp``, ``object_id``,
    ``ra_hours``, ``dec_degrees``, ``diameter_m``, ``brightness_mag``,
    ``image_noise_level`` and, for a model without a fixed distance,
    ``distance_km``.  With risk injection, ``keys`` and ``replica`` seed the
    draws.  The intermediates ``radius_m``, ``orbital_period_sec``,
    ``temporal_sync_factor`` and ``crosses_earth_orbit`` stay available until
    :func:`published_columns` drops them.
    """
    distance = (F.lit(model.distance_km) if model.distance_km is not None else F.col("distance_km"))
    ra, dec = F.col("ra_hours"), F.col("dec_degrees")

    out = df.withColumns({
        "celestial_coords": F.struct(ra.alias("ra_hours"), dec.alias("dec_degrees")),
        "cartesian_coords_km": physics.radec_to_cartesian(ra, dec, distance),
        "radius_m": physics.radius(F.col("diameter_m")),
        "density_kg_m3": F.lit(physics.DENSITY_KG_M3).cast("int"),
        "eccentricity": F.round(F.lit(physics.ECCENTRICITY), 6),
        "inclination_degrees": F.round(F.lit(physics.INCLINATION_DEG), 2),
    })
    cart = F.col("cartesian_coords_km")
    out = out.withColumns({
        "x_km": cart.getField("x"),
        "y_km": cart.getField("y"),
        "z_km": cart.getField("z"),
        "volume_m3": physics.sphere_volume(F.col("radius_m")),
        "surface_area_m2": physics.sphere_area(F.col("radius_m")),
    })
    out = out.withColumns({
        "min_distance_km": physics.vector_length(F.col("x_km"), F.col("y_km"), F.col("z_km")),
        "mass_kg": physics.mass(F.col("volume_m3"), F.col("density_kg_m3")),
    })
    gm = F.lit(physics.G) * F.col("mass_kg") if model.gm is None else F.lit(model.gm)
    out = out.withColumns({
        "min_distance_au": physics.km_to_au(F.col("min_distance_km")),
        "escape_velocity_m_s": physics.escape_velocity(F.col("mass_kg"), F.col("radius_m")),
    })
    out = out.withColumn("semi_major_axis_m", physics.semi_major_axis(F.col("min_distance_au")))
    out = out.withColumn("orbital_period_sec",
                         physics.orbital_period_seconds(F.col("semi_major_axis_m"), gm))
    out = out.withColumns({
        "orbital_period_days": physics.period_days(F.col("orbital_period_sec")),
        "periapsis_m": physics.periapsis(F.col("semi_major_axis_m"), F.col("eccentricity")),
        "apoapsis_m": physics.apoapsis(F.col("semi_major_axis_m"), F.col("eccentricity")),
    })
    out = out.withColumns({
        "orbital_period_years": physics.period_years(F.col("orbital_period_days")),
        "crosses_earth_orbit": physics.crosses_earth_orbit(F.col("periapsis_m"), F.col("apoapsis_m")),
        "temporal_sync_factor": physics.sync_factor(F.col("orbital_period_days")),
    })
    probability = physics.impact_probability(F.col("diameter_m"), F.col("min_distance_au"),
                                             F.col("temporal_sync_factor"), F.col("crosses_earth_orbit"))
    if model.inject_risk:
        first, second = risk_draws(keys or [], seed)
        probability = physics.inject_risk(probability, first, second)
    out = out.withColumn("impact_probability", probability)
    return out.withColumn("threat_level", physics.threat_level(F.col("impact_probability")))


def published_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Exactly the 26 stored columns in stored order, then the ``extra`` key columns."""
    return df.select(*ENRICHED_COLUMNS, *(extra or []))


def enrich_observations(observations: DataFrame, model: Model, keys: list[str],
                        seed: int = DEFAULT_SEED, designate: bool = True) -> DataFrame:
    """The full pipeline for accepted observations: name, copy, enrich.

    Under a model with copies the object id becomes a seeded provisional
    designation shared by the copies (the demo's behaviour); otherwise the
    payload id is kept, trimmed and lower-cased.
    """
    key_cols = [F.col(k) for k in keys]
    if model.copies > 1 and designate:
        named = observations.withColumn("object_id", designation(F.col("timestamp"), seed, *key_cols))
    else:
        named = observations.withColumn("object_id", canonical_object_id(F.col("object_id")))
    if model.copies > 1 or model.inject_risk:
        named = replicate_with_jitter(named, keys, model.copies, model.jitter, seed)
    return enrich(named, model, keys, seed)
