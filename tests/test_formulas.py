"""Known values and boundaries of the enrichment formulas."""

import math

import pytest
from pyspark.sql import functions as F

from asterion.functions import physics
from asterion.operators import enrich as E

DEMO_CASES = [
    # ra, dec, diameter -> x, y, z, au, volume, area, mass, escape, days, years, periapsis, apoapsis
    (0, 0, 1000, 1e6, 0, 0, 0.00668458712227, 523598775.598, 3141592.65359, 1.36135681656e12,
     0.602863294644, 241255531.105, 660521.65, 7e8, 1.3e9),
    (6, 0, 10, 0, 1e6, 0, 0.00668458712227, 523.598775598, 314.159265359, 1361356.81656,
     0.00602863294644, 2.41255531105e11, 660521645.73, 7e8, 1.3e9),
    (12, 90, 10000, 0, 0, 1e6, 0.00668458712227, 5.23598775598e11, 314159265.359, 1.36135681656e15,
     6.02863294644, 7629169.76404, 20887.53, 7e8, 1.3e9),
    (3, -30, 250, 612372.436, 612372.436, -500000, 0.00668458712476, 8181230.86872, 196349.540849,
     21271200258.7, 0.150715823661, 1930044249.91, 5284173.17, 700000000.26, 1300000000.48),
]


def close(a, b, rel=1e-9, abs_=1e-6):
    return a == pytest.approx(b, rel=rel, abs=abs_)


def _observations(spark, rows, with_distance=False):
    schema = "ra_hours double, dec_degrees double, diameter_m double"
    if with_distance:
        schema += ", distance_km double"
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({"timestamp": F.lit("2025-03-01T00:00:00"), "object_id": F.lit("x"),
                           "brightness_mag": F.lit(20.0), "image_noise_level": F.lit(0.5)})


def test_demo_known_values(spark):
    rows = [(float(c[0]), float(c[1]), float(c[2])) for c in DEMO_CASES]
    out = E.enrich(_observations(spark, rows), E.DEMO_PLAIN).orderBy("diameter_m").collect()
    by_diameter = {r["diameter_m"]: r for r in out}
    for c in DEMO_CASES:
        r = by_diameter[float(c[2])]
        assert close(r["x_km"], c[3]) and close(r["y_km"], c[4]) and close(r["z_km"], c[5])
        assert close(r["min_distance_au"], c[6], abs_=1e-13)
        for col, want in zip(["volume_m3", "surface_area_m2", "mass_kg", "escape_velocity_m_s",
                              "orbital_period_days"], c[7:12]):
            assert close(r[col], want, rel=1e-9, abs_=0), col
        assert r["orbital_period_years"] == pytest.approx(c[12], abs=0.011)
        assert r["periapsis_m"] == pytest.approx(c[13], abs=0.011)
        assert r["apoapsis_m"] == pytest.approx(c[14], abs=0.011)
        assert r["density_kg_m3"] == 2600 and r["eccentricity"] == 0.3 and r["inclination_degrees"] == 10.0
        assert r["impact_probability"] == 0 and r["threat_level"] == "BAJO"


HELIO_CASES = [
    # distance au, diameter, days, crossing, probability, level
    (1, 1000, 365.256898359, 1, 0.009091, "BAJO"),
    (1, 2000, 365.256898359, 1, 0.036364, "MEDIO"),
    (1, 10000, 365.256898359, 1, 0.909091, "ALTO"),
    (1, 20000, 365.256898359, 1, 3.636364, "ALTO"),
    (1.2, 10000, 480.142662038, 1, 0.005652, "BAJO"),
    (0.75, 10000, 237.241314665, 0, 0, "BAJO"),
    (2, 10000, 1033.10251882, 0, 0, "BAJO"),
]


def test_heliocentric_known_values(spark):
    rows = [(0.0, 0.0, float(c[1]), c[0] * physics.AU_KM) for c in HELIO_CASES]
    out = E.enrich(_observations(spark, rows, with_distance=True), E.HELIOCENTRIC).collect()
    for c, r in zip(HELIO_CASES, out):
        assert r["orbital_period_days"] == pytest.approx(c[2], rel=1e-8)
        assert r["crosses_earth_orbit"] == c[3]
        assert r["impact_probability"] == pytest.approx(c[4], abs=1e-9)
        assert r["threat_level"] == c[5]


def test_threat_level_boundaries(spark):
    rows = [(0.050001,), (0.05,), (0.010001,), (0.01,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "p double")
    got = [r[0] for r in df.select(physics.threat_level(F.col("p"))).collect()]
    assert got == ["ALTO", "MEDIO", "MEDIO", "BAJO", "BAJO", "ALTO"]


def test_sync_factor_boundaries(spark):
    rows = [(364.25,), (365.25,), (366.25,), (None,), (367.25,)]
    df = spark.createDataFrame(rows, "d double")
    got = [r[0] for r in df.select(physics.sync_factor(F.col("d"))).collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, 0.5]


def test_crossing_is_strict(spark):
    au = physics.AU_M
    rows = [(1.017 * au, 2 * au), (0.5 * au, 0.983 * au), (0.9 * au, 1.1 * au), (None, None)]
    df = spark.createDataFrame(rows, "peri double, apo double")
    got = [r[0] for r in df.select(physics.crosses_earth_orbit(F.col("peri"), F.col("apo"))).collect()]
    assert got == [0, 0, 1, 0]


def test_vector_length_matches_distance(spark):
    rows = [(ra / 10.0, dec, 100.0, 1.5e8) for ra in range(0, 240, 37) for dec in (-89.0, -12.5, 0.0, 45.0)]
    out = E.enrich(_observations(spark, rows, with_distance=True), E.HELIOCENTRIC).collect()
    for r in out:
        assert abs(r["min_distance_km"] - 1.5e8) < 1e-3
        assert math.isclose(r["mass_kg"], 2600 * 4 / 3 * math.pi * 50.0 ** 3, rel_tol=1e-12)
