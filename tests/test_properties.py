"""Property tests of the enrichment building blocks."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from asterion.operators import enrich as E

finite_ra = st.floats(min_value=0, max_value=24, allow_nan=False)
finite_dec = st.floats(min_value=-90, max_value=90, allow_nan=False)
diameters = st.floats(min_value=1, max_value=50_000, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite_ra, finite_dec, diameters), min_size=1, max_size=20),
       st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=2 ** 31))
def test_copies_are_bounded_and_reproducible(spark, rows, n, seed):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "k long, ra_hours double, dec_degrees double, diameter_m double")
    copies = E.replicate_with_jitter(df, ["k"], n, 0.01, seed)
    again = E.replicate_with_jitter(df.repartition(3), ["k"], n, 0.01, seed)
    out = sorted(copies.collect())
    assert len(out) == n * len(rows)
    assert out == sorted(again.collect())
    by_key = {i: r for i, r in enumerate(rows)}
    for r in out:
        ra, dec, _ = by_key[r["k"]]
        assert abs(r["ra_hours"] - ra) <= 0.01 + 1e-12 and abs(r["dec_degrees"] - dec) <= 0.01 + 1e-12
    assert sorted(r["replica"] for r in out if r["k"] == 0) == list(range(n))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite_ra, finite_dec, diameters,
                          st.floats(min_value=1e5, max_value=1e10, allow_nan=False)), min_size=1, max_size=20))
def test_distance_and_mass_laws(spark, rows):
    df = spark.createDataFrame(rows, "ra_hours double, dec_degrees double, diameter_m double, distance_km double")
    df = df.withColumns({"timestamp": F.lit("2025-03-01T00:00:00"), "object_id": F.lit("x"),
                         "brightness_mag": F.lit(1.0), "image_noise_level": F.lit(0.5)})
    for r in E.enrich(df, E.HELIOCENTRIC).collect():
        assert abs(r["min_distance_km"] - r["distance_km"]) <= 0.001 + 1e-9 * r["distance_km"]
        expected = 2600 * 4 / 3 * math.pi * (r["diameter_m"] / 2) ** 3
        assert math.isclose(r["mass_kg"], expected, rel_tol=1e-12)
        assert r["threat_level"] in ("ALTO", "MEDIO", "BAJO")
