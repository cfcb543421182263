"""Lake reading and the exporter's reductions, on a small lake built here and on the odd tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from asterion.operators import gauges, insights, lake, reductions
from asterion.plans import lake as plans
from asterion.schemas import LINES
from reference_rules import committed_paths, lake_reason, parse_json_object, parse_time

DATA = "lake/topic=asteroid-events/partition=0/date=2025-03-01/part-00000-a.c000.json"
ORPHAN = "lake/topic=asteroid-events/partition=1/date=2025-03-01/part-00001-b.c000.json"


def _record(oid, level, p, mass, minute):
    rec = {"timestamp": f"2025-03-01T00:{minute:02d}:00", "object_id": oid}
    if level is not None:
        rec["threat_level"] = level
    if p is not None:
        rec["impact_probability"] = p
    if mass is not None:
        rec["mass_kg"] = mass
    return json.dumps(rec)


def small_lake(spark):
    """Seven lines in event-time order (the sixth repeats the fifth, the seventh is not JSON),
    a commit log that lists the file, and an uncommitted file that must stay invisible."""
    data = [
        _record("A", "ALTO", 0.06, 10, 1),
        _record("A", "BAJO", 0, 30, 2),
        _record("A", "BAJO", 0, 20, 3),
        json.dumps({"timestamp": "2025-03-01T00:04:00", "object_id": "B"}),
        _record("C", "ALTO", 0.06, 5, 5),
        _record("C", "ALTO", 0.06, 5, 5),
        '{"timestamp": "2025-03-01T00:07:00", "object_id": "D", "thr',
    ]
    rows = [(DATA, i + 1, line) for i, line in enumerate(data)]
    rows += [(ORPHAN, 1, _record("Z", "ALTO", 0.9, 1e9, 9)), (ORPHAN, 2, '{"cut')]
    rows += [("lake/_spark_metadata/0", 1, "v1"),
             ("lake/_spark_metadata/0", 2, json.dumps({"path": f"hdfs://nn:9000/{DATA}", "action": "add"}))]
    return spark.createDataFrame(rows, LINES)


def test_small_lake_reductions(spark):
    recs = lake.accepted_records(small_lake(spark))
    assert reductions.total_count(recs).first()["total"] == 6
    counts = {r["threat_level"]: r["rows"] for r in reductions.threat_counts(recs).collect()}
    assert counts == {"ALTO": 3, "MEDIO": 0, "BAJO": 3}
    assert reductions.distinct_records(recs).count() == 5
    assert {r[0] for r in reductions.distinct_levels(recs).collect()} == {"ALTO", "BAJO"}
    snap = reductions.latest_series(recs)
    masses = {(r["object_id"], r["threat_level"]): r["mass_kg"] for r in snap.collect()}
    assert masses == {("A", "ALTO"): 10, ("A", "BAJO"): 20, ("B", "BAJO"): 0, ("C", "ALTO"): 5}
    by_object = {r["object_id"]: r["value"] for r in reductions.max_by_object(snap, "mass_kg").collect()}
    assert by_object["A"] == 20
    only_high = {r["object_id"]: r["value"] for r in reductions.max_by_object(snap, "mass_kg", ["ALTO"]).collect()}
    assert only_high["A"] == 10
    top = gauges.top_risk(snap, 3).orderBy("rank").collect()
    assert [(r["object_id"], r["threat_level"]) for r in top] == [("A", "ALTO"), ("C", "ALTO"), ("A", "BAJO")]


def test_small_lake_rejections_and_orphans(spark):
    judged = {r["line_no"]: r["reason"] for r in lake.judged_lines(small_lake(spark)).collect()}
    assert judged == {1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: "malformed_json"}
    assert [r["path"] for r in lake.committed_files(small_lake(spark)).collect()] == [DATA]


def test_threat_distribution_without_records(spark):
    empty = lake.accepted_records(spark.createDataFrame([], LINES))
    rows = {r["threat_level"]: (r["rows"], r["share"]) for r in reductions.threat_distribution(empty).collect()}
    assert rows == {"ALTO": (0, None), "MEDIO": (0, None), "BAJO": (0, None)}
    assert reductions.total_count(empty).first()["total"] == 0


def _brute_force(odd_dir):
    rows = [(r["path"], r["line_no"], r["line"]) for r in pq.read_table(f"{odd_dir}/lake_lines.parquet").to_pylist()]
    committed = committed_paths(rows)
    data = [(p, n, line) for p, n, line in rows if p in committed]
    return data


def test_odd_lake_acceptance_matches_rules(spark, odd_dir):
    data = _brute_force(odd_dir)
    want = {(p, n): lake_reason(line) for p, n, line in data}
    got = {(r["path"], r["line_no"]): r["reason"] for r in plans.split_corrupt(spark, odd_dir).collect()}
    assert got == want


def test_odd_latest_series_matches_rules(spark, odd_dir):
    last = {}
    for p, n, line in _brute_force(odd_dir):
        if lake_reason(line) is not None:
            continue
        rec = parse_json_object(line)
        level = rec.get("threat_level") or "BAJO"
        t = parse_time(rec.get("timestamp"))
        order = (t is not None, t.timestamp() if t else 0, p, n)

        def measure(name):
            v = rec.get(name)
            return 0.0 if v is None or not isinstance(v, (int, float)) or v != v else float(v)

        values = tuple(measure(m) for m in ("mass_kg", "density_kg_m3", "min_distance_au",
                                            "impact_probability", "orbital_period_days"))
        key = (rec["object_id"], level)
        if key not in last or order > last[key][0]:
            last[key] = (order, values)
    measures = ["mass_kg", "density_kg_m3", "min_distance_au", "impact_probability", "orbital_period_days"]
    got = {(r["object_id"], r["threat_level"]): tuple(r[m] for m in measures)
           for r in plans.latest_series(spark, odd_dir).collect()}
    assert set(got) == set(last)
    for key, (_, values) in last.items():
        assert got[key] == pytest.approx(values, rel=1e-12), key


def test_odd_counts_and_alerts(spark, odd_dir):
    accepted = [parse_json_object(line) for _, _, line in _brute_force(odd_dir) if lake_reason(line) is None]
    levels = Counter(r.get("threat_level") or "BAJO" for r in accepted)
    got = {r["threat_level"]: r["rows"] for r in plans.threat_counts(spark, odd_dir).collect()}
    assert got == {lvl: levels.get(lvl, 0) for lvl in ("ALTO", "MEDIO", "BAJO")}
    rules = [r for r in pq.read_table(f"{odd_dir}/alert_rules.parquet").to_pylist() if r["enabled"]]
    ops = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    want = 0
    for rec in accepted:
        for rule in rules:
            v = rec.get(rule["measure"])
            if isinstance(v, (int, float)) and not isinstance(v, bool) and v == v and ops[rule["comparison"]](v, rule["threshold"]):
                want += 1
    assert plans.threshold_alerts(spark, odd_dir).count() == want


def test_sort_report_ranks(spark, small_dir):
    report = plans.sort_report(spark, small_dir).collect()
    by_value = sorted(report, key=lambda r: (-r["value"], r["object_id"]))
    by_name = sorted(report, key=lambda r: r["object_id"])
    assert [r["rank_by_value"] for r in by_value] == list(range(1, len(report) + 1))
    assert [r["rank_by_name"] for r in by_name] == list(range(1, len(report) + 1))


def test_distinct_records_round_trip(spark, odd_dir):
    info = plans.distinct_records(spark, odd_dir)
    parsed = info.select("object_id", F.from_json("json_raw", "object_id string").alias("j"))
    assert parsed.filter(F.col("j.object_id") != F.col("object_id")).count() == 0
    per_object = defaultdict(set)
    for p, n, line in _brute_force(odd_dir):
        if lake_reason(line) is None:
            rec = parse_json_object(line)
            per_object[rec["object_id"]].add(json.dumps({k: v for k, v in rec.items() if v is not None},
                                                        sort_keys=True))
    assert info.count() == sum(len(v) for v in per_object.values())


def test_lake_freshness_covers_every_timed_record(spark, odd_dir):
    fresh = plans.lake_freshness(spark, odd_dir)
    timed = plans.records(spark, odd_dir).filter(F.col("event_time").isNotNull()).count()
    assert fresh.agg(F.sum("records")).first()[0] == timed
    assert fresh.filter(F.col("late_records") > F.col("records")).count() == 0


def test_generic_helpers(spark):
    from asterion.operators.gauges import stack
    from asterion.operators.rows import flatten_struct
    df = spark.createDataFrame([((1.0, 2.0),)], "c struct<ra_hours:double,dec_degrees:double>")
    assert flatten_struct(df, "c").select("ra_hours", "dec_degrees").first() == (1.0, 2.0)
    snap = spark.createDataFrame([("(2025 AB12)", "ALTO"), ("(2025 AB1)", "BAJO")], "object_id string, threat_level string")
    assert reductions.filter_objects(snap, ["(2025 AB12)"]).count() == 1
    assert reductions.filter_objects(snap, pattern=r"\(2025 AB1\)").count() == 1
    assert reductions.filter_levels(snap, pattern="M.*|A.*").count() == 1
    assert reductions.filter_levels(snap, ["todos"]).count() == 0
    one = spark.createDataFrame([(3,)], "value int")
    assert sorted(stack({"a": one, "b": one}).collect()) == [("a", 3.0), ("b", 3.0)]


def test_approximate_statistics_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    recs = plans.records(spark, tables)
    exact = {r["threat_level"]: r["objects"] for r in reductions.risk_summary(recs).collect()}
    for r in plans.approx_risk_summary(spark, tables).collect():
        assert abs(r["approx_objects"] - exact[r["threat_level"]]) <= 0.05 * exact[r["threat_level"]]
    import math
    values = defaultdict(list)
    for r in recs.select("threat_level", "diameter_m", "impact_probability").collect():
        for m in ("diameter_m", "impact_probability"):
            v = r[m]
            if v is not None and v == v:
                values[(r["threat_level"], m)].append(v)
    for r in plans.approx_property_quantiles(spark, tables).collect():
        data = sorted(values[(r["threat_level"], r["measure"])])
        n = len(data)
        assert r["values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert data[lo - 1] <= r[col] <= data[hi - 1], (r["threat_level"], r["measure"], col)


def test_priority_and_returns(spark, small_dir):
    prio = plans.observation_priority(spark, small_dir).collect()
    assert sorted(r["priority_rank"] for r in prio) == list(range(1, len(prio) + 1))
    ordered = sorted(prio, key=lambda r: r["priority_rank"])
    probs = [r["max_probability"] for r in ordered]
    assert probs == sorted(probs, reverse=True)
    for r in plans.likely_returns(spark, small_dir).collect():
        assert r["next_return"] > r["last_seen"]
        assert 0.7562 * 0.99 < r["last_distance_au"] < 1.4529 * 1.01


def test_follow_up_list_is_the_top_of_the_priority_with_last_positions(spark, odd_dir):
    listed = plans.follow_up_list(spark, odd_dir).collect()
    ranked = plans.observation_priority(spark, odd_dir).filter(F.col("priority_rank") <= 25).collect()
    head = ["priority_rank", "object_id", "max_probability", "observations", "last_seen"]
    assert sorted(tuple(r[c] for c in head) for r in listed) == sorted(tuple(r[c] for c in head) for r in ranked)
    wanted = {r["object_id"] for r in listed}
    last = {}
    for path, n, line in _brute_force(odd_dir):
        if lake_reason(line) is not None:
            continue
        rec = parse_json_object(line)
        coords = rec.get("celestial_coords")
        t = parse_time(rec.get("timestamp"))
        if rec["object_id"] not in wanted or t is None or not isinstance(coords, dict):
            continue
        ra, dec = coords.get("ra_hours"), coords.get("dec_degrees")
        if not all(isinstance(v, (int, float)) and not isinstance(v, bool) and v == v for v in (ra, dec)):
            continue
        key = (t, path, n)
        if rec["object_id"] not in last or key > last[rec["object_id"]][0]:
            last[rec["object_id"]] = (key, ra * 15.0, float(dec))
    for r in listed:
        if r["object_id"] not in last:
            assert r["ra_deg"] is None and r["dec_deg"] is None
            continue
        (t, _, _), ra_deg, dec_deg = last[r["object_id"]]
        assert r["position_time"].replace(tzinfo=None) == t.replace(tzinfo=None)
        assert r["ra_deg"] == pytest.approx(ra_deg, rel=1e-12) and r["dec_deg"] == dec_deg


def test_busiest_object_ignores_lines_without_designation(spark):
    rows = [(DATA, 1, _record("A", "ALTO", 0.1, 1, 1)),
            (DATA, 2, _record("B", "BAJO", 0.2, 2, 2)),
            (DATA, 3, _record("B", "BAJO", 0.2, 2, 3))]
    rows += [(DATA, 4 + i, json.dumps({"timestamp": "2025-03-01T00:10:00", "mass_kg": i})) for i in range(5)]
    rows += [("lake/_spark_metadata/0", 1, json.dumps({"path": f"file:///{DATA}", "action": "add"}))]
    objs = lake.object_lines(spark.createDataFrame(rows, LINES))
    assert [r["object_id"] for r in plans.busiest_object(objs).collect()] == ["B"]


def test_long_periods_give_no_return(spark):
    """Made-up records of three orbits that cross Earth's band; two come back only after the year 9999, or never."""
    rows = [(name, "2025-03-01T00:00:00", 1.0, period, 1.2e11, 1.7e11) for name, period in (("near", 365.0), ("far", 1e18), ("never", float("inf")))]
    recs = spark.createDataFrame(rows, "object_id string, timestamp string, min_distance_au double, orbital_period_days double, "
                                 "periapsis_m double, apoapsis_m double")
    recs = recs.selectExpr("*", "timestamp(timestamp) event_time", "'p' path", "1L line_no", "0D impact_probability", "'BAJO' threat_level")
    assert [r.object_id for r in insights.likely_returns(recs).collect()] == ["near"]


def test_patterns_match_the_whole_name(spark):
    named = spark.createDataFrame([("A\n", "BAJO\n"), ("A", "BAJO")], "object_id string, threat_level string")
    assert reductions.filter_objects(named, pattern="A").count() == 1
    assert reductions.filter_levels(named, pattern="BAJO").count() == 1
