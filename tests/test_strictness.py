"""What counts as one JSON object and as a time, how numbers are written back, and alert rules of any kind and number."""

import pytest
from pyspark.sql import functions as F

from asterion.functions import payloads
from asterion.functions.timeparse import parse_utc_timestamp
from asterion.operators.alerts import threshold_alerts
from asterion.plans import lake

LINES = {'{"a": {"b": 1}, "c": "} x"}': True, '{"a": NaN}  ': True, '{"a": 1} x': False, '{"a": 1}{"b": 2}': False,
         '{"a": 1}, {"b": 2}': False, '{"a": 1} 2': False}


def test_text_after_an_object_is_not_accepted(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "line string")
    found = rows.select("line", payloads.is_one_value(F.col("line")).alias("one")).collect()
    assert {row.line: row.one for row in found} == LINES


def test_a_time_ends_with_its_text(spark):
    rows = spark.createDataFrame([("2025-03-01T00:00:00",), ("2025-03-01T00:00:00\n",)], "t string")
    assert [row[0] is None for row in rows.select(parse_utc_timestamp(F.col("t"))).collect()] == [False, True]


def test_non_finite_numbers_stay_numbers(spark, odd_dir):
    texts = [row[0] for row in lake.record_json(spark, odd_dir).select("json_raw").collect()]
    assert any(":NaN" in text for text in texts) and not any(':"NaN"' in text for text in texts)


@pytest.mark.parametrize("count", [0, 8, 300])
def test_rules(spark, count):
    records = spark.createDataFrame([(1, "a", 5.0, "text"), (2, "b", float("nan"), "text"), (3, "c", None, "text")],
                                    "line_no long, object_id string, mass_kg double, threat_level string")
    kinds = [("mass_kg", ">", True), ("mass_kg", "<", False), ("mass_kg", "!", False), ("threat_level", ">", False)]
    rules = spark.createDataFrame([(i, "r", *kinds[i % 4][:2], 1.0, "high", True) for i in range(count)],
                                  "rule_id long, rule_name string, measure string, comparison string, threshold double, "
                                  "severity string, enabled boolean")
    fired = {(row.line_no, row.rule_id) for row in threshold_alerts(records, rules, ["line_no"]).collect()}
    assert fired == {(1, i) for i in range(count) if kinds[i % 4][2]}
