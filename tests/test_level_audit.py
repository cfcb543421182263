"""Stored threat levels against the levels of the impact formula."""

from asterion.operators.reductions import threat_level_audit
from asterion.plans import lake


def test_levels_by_hand(spark):
    nan = float("nan")
    rows = [("ALTO", "a", 900.0, 0.0067), ("ALTO", "a", 900.0, 0.0067), ("BAJO", "b", 5000.0, 1.0), ("BAJO", "c", 5000.0, None),
            ("BAJO", "c", nan, 1.0), ("MEDIO", "d", 0.0, 1.0), ("MEDIO", "e", 10.0, float("inf"))]
    records = spark.createDataFrame(rows, "threat_level string, object_id string, diameter_m double, min_distance_au double")
    assert {tuple(row) for row in threat_level_audit(records).collect()} == {
        ("ALTO", "BAJO", 2, 1), ("BAJO", "ALTO", 1, 1), ("BAJO", "unscored", 2, 1), ("MEDIO", "unscored", 2, 2)}
    assert not threat_level_audit(records.limit(0)).count()


def test_every_accepted_record_counts_once(spark, odd_dir):
    audited = sum(row["records"] for row in lake.threat_level_audit(spark, odd_dir).collect())
    assert audited == lake.total_count(spark, odd_dir).first()["total"]
