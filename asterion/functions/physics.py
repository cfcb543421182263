"""Position, physical, orbital and risk formulas as native Spark expressions.

Every function maps columns to a column, so the whole enrichment stays inside
one whole-stage-generated projection with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the enrichment model.
AU_KM = 149_597_870.7            # astronomical unit in km
AU_M = 149_597_870_700.0         # astronomical unit in m
G = 6.67430e-11                  # gravitational constant, m^3 kg^-1 s^-2
SUN_GM = 1.32712440018e20        # the Sun's gravitational parameter, m^3 s^-2
DEMO_DISTANCE_KM = 1e6           # distance assumed by the demo model
DENSITY_KG_M3 = 2600             # assumed bulk density
ECCENTRICITY = 0.3               # assumed eccentricity
INCLINATION_DEG = 10.0           # assumed inclination
SECONDS_PER_DAY = 86_400.0
DAYS_PER_YEAR = 365.25
EARTH_BAND_AU = (0.983, 1.017)   # Earth's orbital band: an orbit crossing it may meet Earth
HIGH_THRESHOLD = 0.05            # probability above which a record is ALTO
MEDIUM_THRESHOLD = 0.01          # probability above which a record is MEDIO


def radec_to_cartesian(ra_hours: Column, dec_deg: Column, distance_km: Column) -> Column:
    """Struct (x, y, z) in km, each rounded to 3 decimals; alpha = 15 * RA degrees, delta = Dec."""
    alpha = F.radians(ra_hours * F.lit(15.0))
    delta = F.radians(dec_deg)
    return F.struct(
        F.round(distance_km * F.cos(delta) * F.cos(alpha), 3).alias("x"),
        F.round(distance_km * F.cos(delta) * F.sin(alpha), 3).alias("y"),
        F.round(distance_km * F.sin(delta), 3).alias("z"),
    )


def vector_length(x: Column, y: Column, z: Column) -> Column:
    """Euclidean length of (x, y, z)."""
    return F.sqrt(x * x + y * y + z * z)


def km_to_au(km: Column) -> Column:
    return km / F.lit(AU_KM)


def radius(diameter_m: Column) -> Column:
    return diameter_m / F.lit(2.0)


def sphere_volume(r: Column) -> Column:
    return F.lit(4.0 / 3.0) * F.lit(math.pi) * F.pow(r, F.lit(3.0))


def sphere_area(r: Column) -> Column:
    return F.lit(4.0) * F.lit(math.pi) * F.pow(r, F.lit(2.0))


def mass(volume: Column, density: Column) -> Column:
    return volume * density


def escape_velocity(mass_kg: Column, r: Column) -> Column:
    """sqrt(2 G m / r); null when r is zero."""
    return F.sqrt(F.try_divide(F.lit(2.0) * F.lit(G) * mass_kg, r))


def semi_major_axis(distance_au: Column) -> Column:
    """The semi-major axis in m, taken as the distance."""
    return distance_au * F.lit(AU_M)


def orbital_period_seconds(a_m: Column, gm: Column) -> Column:
    """Kepler's third law: 2 pi sqrt(a^3 / GM); null when GM is zero or null."""
    return F.lit(2.0 * math.pi) * F.sqrt(F.try_divide(F.pow(a_m, F.lit(3.0)), gm))


def period_days(seconds: Column) -> Column:
    return seconds / F.lit(SECONDS_PER_DAY)


def period_years(days: Column) -> Column:
    return F.round(days / F.lit(DAYS_PER_YEAR), 2)


def periapsis(a_m: Column, e: Column) -> Column:
    return F.round(a_m * (F.lit(1.0) - e), 2)


def apoapsis(a_m: Column, e: Column) -> Column:
    return F.round(a_m * (F.lit(1.0) + e), 2)


def crosses_earth_orbit(periapsis_m: Column, apoapsis_m: Column) -> Column:
    """1 when periapsis < 1.017 AU and apoapsis > 0.983 AU (both strict), else 0, null included."""
    inner, outer = EARTH_BAND_AU
    crossing = ((periapsis_m < F.lit(outer * AU_M)) & (apoapsis_m > F.lit(inner * AU_M)))
    return F.when(crossing, F.lit(1)).otherwise(F.lit(0))


def sync_factor(days: Column) -> Column:
    """1 / max(1, |days - 365.25|); a null period gives 1 because ``greatest`` skips nulls."""
    return F.lit(1.0) / F.greatest(F.lit(1.0), F.abs(days - F.lit(DAYS_PER_YEAR)))


def impact_probability(diameter_m: Column, distance_au: Column, sync: Column,
                       crosses: Column) -> Column:
    """(d/1000)^2 / (au^2 + 0.1) * sync * 0.01 to 6 decimals when crossing, else 0; no cap."""
    score = (F.pow(diameter_m / F.lit(1000.0), F.lit(2.0))
             / (F.pow(distance_au, F.lit(2.0)) + F.lit(0.1)) * sync * F.lit(0.01))
    return F.when(crosses == 1, F.round(score, 6)).otherwise(F.lit(0.0))


def inject_risk(probability: Column, first_draw: Column, second_draw: Column) -> Column:
    """The demo override: first draw < 0.05 gives 0.06, else second draw < 0.10 gives 0.02."""
    return (F.when(first_draw < F.lit(0.05), F.lit(0.06))
            .when(second_draw < F.lit(0.10), F.lit(0.02))
            .otherwise(probability))


def threat_level(probability: Column, high: float = HIGH_THRESHOLD,
                 medium: float = MEDIUM_THRESHOLD) -> Column:
    """ALTO above ``high``, MEDIO above ``medium``, else BAJO (also for null).

    NaN sorts above every number in Spark, so a NaN probability is ALTO.
    """
    return (F.when(probability > F.lit(high), F.lit("ALTO"))
            .when(probability > F.lit(medium), F.lit("MEDIO"))
            .otherwise(F.lit("BAJO")))
