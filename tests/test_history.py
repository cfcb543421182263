"""Event-time history, scraped gauges and global ranking against brute-force versions."""

import bisect
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from asterion.operators import scrape
from asterion.operators.ranking import global_rank
from asterion.plans import history as plans
from asterion.plans import lake as lake_plans
from reference_rules import committed_paths, lake_reason, parse_json_object, parse_time

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _accepted(odd_dir):
    rows = [(r["path"], r["line_no"], r["line"]) for r in pq.read_table(f"{odd_dir}/lake_lines.parquet").to_pylist()]
    committed = committed_paths(rows)
    out = []
    for p, n, line in rows:
        if p in committed and lake_reason(line) is None:
            rec = parse_json_object(line)
            out.append((p, n, rec, parse_time(rec.get("timestamp"))))
    return out


def test_running_counts_at_sample_steps(spark, odd_dir):
    accepted = _accepted(odd_dir)
    times = sorted(t for _, _, _, t in accepted if t is not None)
    counts = {r["step_ts"].replace(tzinfo=timezone.utc) if r["step_ts"].tzinfo is None else r["step_ts"]: r["value"]
              for r in plans.running_counts(spark, odd_dir).filter(F.col("metric") == "asteroid_total")
              .filter(F.minute("step_ts") == 7).filter(F.second("step_ts") == 30).collect()}
    assert len(counts) == 30 * 24
    for step, value in counts.items():
        assert value == bisect.bisect_right(times, step), step


def test_running_counts_shape(spark, odd_dir):
    counts = plans.running_counts(spark, odd_dir)
    assert counts.count() == (30 * 86_400 // 15 + 1) * 4
    decreasing = counts.groupBy("metric").agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    assert decreasing.filter(F.col("hi") < F.col("lo")).count() == 0
    window = plans.filter_time_range(spark, odd_dir)
    assert window.count() == 241 * 4


def test_series_history_matches_brute_force(spark, odd_dir):
    accepted = [a for a in _accepted(odd_dir) if a[3] is not None]
    steps = [START + timedelta(days=i) for i in range(31)]
    want = {}
    for step in steps:
        last = {}
        for p, n, rec, t in accepted:
            if t <= step:
                key = (rec["object_id"], rec.get("threat_level") or "BAJO")
                if key not in last or (t, p, n) > last[key][0]:
                    v = rec.get("impact_probability")
                    last[key] = ((t, p, n), 0.0 if v is None or v != v else float(v))
        for key, (_, p) in last.items():
            want[(step, key)] = p
    got = {}
    for r in plans.series_history(spark, odd_dir).collect():
        ts = r["step_ts"] if r["step_ts"].tzinfo else r["step_ts"].replace(tzinfo=timezone.utc)
        got[(ts.astimezone(timezone.utc), (r["object_id"], r["threat_level"]))] = r["impact_probability"]
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_objects_detected_total(spark, odd_dir):
    end = datetime(2025, 3, 15, 12, tzinfo=timezone.utc)
    want = sum(1 for *_, t in _accepted(odd_dir) if t is not None and t <= end)
    row = plans.objects_detected_over_time(spark, odd_dir).first()
    assert row["total"] == want


def test_global_rank_matches_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "rank", partitions=5).collect()
    expected = sorted(((r["v"], r["id"]) for r in ranked), key=lambda x: (-x[0], x[1]))
    by_key = {(r["v"], r["id"]): r["rank"] for r in ranked}
    assert [by_key[k] for k in expected] == list(range(1, 5001))


def test_scrape_reductions(spark, odd_dir):
    samples = pq.read_table(f"{odd_dir}/scrape_samples.parquet").to_pylist()
    latest = {}
    for s in samples:
        v = s["value"]
        if v is None or v != v:
            continue
        key = (s["metric"], tuple(sorted(dict(s["labels"]).items())))
        if key not in latest or (s["step_ts"], v) > latest[key]:
            latest[key] = (s["step_ts"], v)
    got = plans.last_not_null(spark, odd_dir)
    assert got.count() == len(latest)
    fleet = {r["metric"]: r for r in plans.fleet_detected_total(spark, odd_dir).collect()}
    per_instance = {}
    for s in samples:
        v = s["value"]
        if s["metric"] not in scrape.COUNT_METRICS or v is None or v != v:
            continue
        key = (s["metric"], dict(s["labels"]).get("instance"))
        if key not in per_instance or (s["step_ts"], v) > per_instance[key]:
            per_instance[key] = (s["step_ts"], v)
    for metric in scrape.COUNT_METRICS:
        vals = [v for (m, _), (_, v) in per_instance.items() if m == metric]
        if vals:
            assert fleet[metric]["value"] == pytest.approx(sum(vals))
            assert fleet[metric]["instances"] == len(vals)
    top = plans.top_risk_per_step(spark, odd_dir)
    assert top.groupBy("step_ts").agg(F.max("rank").alias("k")).filter(F.col("k") > 50).count() == 0


def test_threat_history_sums_to_timed_records(spark, odd_dir):
    timed = sum(1 for *_, t in _accepted(odd_dir) if t is not None)
    assert lake_plans.threat_history(spark, odd_dir).agg(F.sum("rows")).first()[0] == timed




def test_ranks_of_the_large_lake_follow_the_sort(spark, data_root):
    # Range boundaries come from a sample of the input; on a large parsed lake two
    # evaluations sample differently, which must not shift any rank.
    tables = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.1 tables")
    rows = lake_plans.sort_report(spark, tables).collect()
    by_value = sorted(rows, key=lambda r: (-r["value"], r["object_id"]))
    assert [r["rank_by_value"] for r in by_value] == list(range(1, len(rows) + 1))
    by_name = sorted(rows, key=lambda r: r["object_id"].encode())
    assert [r["rank_by_name"] for r in by_name] == list(range(1, len(rows) + 1))


def test_detection_rate_across_restarts_and_hours(spark):
    steps = [("10:00", 5.0), ("10:01", 9.0), ("10:01", 9.0), ("10:02", 2.0), ("10:03", float("nan")), ("10:59", 4.0),
             ("12:00", 7.0), ("13:00", 1.0)]
    samples = spark.createDataFrame(
        [(f"2025-03-01 {at}:00", "asteroid_total", {"instance": "a"}, value) for at, value in steps],
        "at string, metric string, labels map<string,string>, value double").selectExpr(
        "timestamp(at) AS step_ts", "metric", "labels", "value")
    got = {r["hour"].hour: (r["detected"], r["restarts"], r["instances"]) for r in scrape.detection_rate(samples).collect()}
    assert got == {10: (13.0, 1, 1), 12: (3.0, 0, 1), 13: (1.0, 1, 1)}
    assert not scrape.detection_rate(samples.limit(0)).count()
