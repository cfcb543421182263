"""Decoding and validation of raw payloads against plain-Python rules."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from asterion.operators.observations import inspect_payloads
from asterion.plans import observations as plans
from reference_rules import observation_reason

# Payloads made up for the test, one per rule and edge case.
EDGE_PAYLOADS = [
    None, "", "null", "[1, 2, 3]", '{"status": "heartbeat"}', "{}", '{"timestamp": "2025-03-01T00:0',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": 12345, '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "   ", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}}',
    '{"timestamp": "2025-02-30T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}}',
    '{"timestamp": "2025-03-01 00:00:00.1+02:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}, "diameter_m": "NaN"}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}, "diameter_m": NaN}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}, "brightness_mag": "1,234.5"}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 24.5, "dec_degrees": 2.0}}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", "celestial_coords": {"ra_hours": 1.0}}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}, "diameter_m": -3}',
    '{"timestamp": "2025-03-01T00:00:00", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1, "dec_degrees": -90}, "diameter_m": 7, "extra": [1]}',
    '{"timestamp": "2025-03-01T00:00:00Z", "object_id": "a", '
    '"celestial_coords": {"ra_hours": 1.0, "dec_degrees": 2.0}, "distance_km": true}',
]


def test_edge_payloads_follow_the_rules(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(EDGE_PAYLOADS)], "i int, payload string")
    got = {r["i"]: r["reason"] for r in inspect_payloads(df, "payload").collect()}
    for i, p in enumerate(EDGE_PAYLOADS):
        assert got[i] == observation_reason(p), (p, got[i])


def test_decoded_fields_are_null_when_mistyped(spark):
    df = spark.createDataFrame([(EDGE_PAYLOADS[7],), (EDGE_PAYLOADS[11],), (EDGE_PAYLOADS[12],)], "payload string")
    rows = inspect_payloads(df, "payload").collect()
    assert rows[0]["object_id"] is None
    assert rows[1]["diameter_m"] is None
    assert rows[2]["diameter_m"] != rows[2]["diameter_m"]  # a NaN token decodes as NaN


def test_messages_match_the_rules(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/obs_messages.parquet").to_pylist()
    want = {(r["partition"], r["offset"]): observation_reason(None if r["value"] is None else r["value"].decode())
            for r in table if r["topic"] == "sky-obs-raw"}
    got = {(r["partition"], r["offset"]): r["reason"]
           for r in plans.validate_observations(spark, odd_dir).collect()}
    assert got == want


def test_draws_do_not_depend_on_partitioning(spark, small_dir):
    a = plans.risk_injection(spark, small_dir)
    b = plans.risk_injection(spark, small_dir).repartition(7)
    keys = ["partition", "offset", "replica"]
    diff = a.join(b, keys).filter((a.impact_probability != b.impact_probability)
                                   | (a.threat_level != b.threat_level))
    assert diff.count() == 0
    assert a.count() == 5 * plans.designation(spark, small_dir).count()


def test_risk_shares(spark, data_root):
    risk = plans.risk_injection(spark, f"{data_root}/sf0.01")
    n = risk.count()
    assert n >= 10_000
    shares = {r["impact_probability"]: r["count"] / n for r in risk.groupBy("impact_probability").count().collect()}
    assert abs(shares[0.06] - 0.05) < 0.01 and abs(shares[0.02] - 0.095) < 0.01
    assert risk.filter(((F.col("impact_probability") == 0.06) & (F.col("threat_level") != "ALTO"))
                       | ((F.col("impact_probability") == 0.02) & (F.col("threat_level") != "MEDIO"))).count() == 0


def test_quarantine_trend_counts_every_rejection(spark, odd_dir):
    trend = plans.quarantine_trend(spark, odd_dir)
    rejected = plans.validate_observations(spark, odd_dir).filter(F.col("status") == "rejected").count()
    assert trend.agg(F.sum("rows")).first()[0] == rejected
    assert trend.filter((F.col("share_of_day") <= 0) | (F.col("share_of_day") > 1)).count() == 0
