"""The catalogue, orbits over time and close pairs against plain Python over the same tables."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from asterion.operators import objects
from asterion.plans import objects as jobs
from reference_rules import clean_line, observation_reason, parse_json_object, parse_time

AU_KM = 149_597_870.7


def _observations(folder, with_files):
    texts = [row["value"].decode() for row in pq.read_table(f"{folder}/obs_messages.parquet").to_pylist()
             if row["topic"] == "sky-obs-raw" and row["value"] is not None]
    if with_files:
        texts += [clean_line(row["line"]) for row in pq.read_table(f"{folder}/obs_files.parquet").to_pylist()]
    for text in texts:
        if observation_reason(text) is None:
            record = parse_json_object(text)
            yield record["object_id"].strip().lower(), parse_time(record["timestamp"]), record["celestial_coords"], record


def _finite(values):
    return [v for v in values if v is not None and math.isfinite(v)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalogue(spark, folder, request):
    folder = request.getfixturevalue(folder)
    seen = defaultdict(list)
    for name, at, where, record in _observations(folder, True):
        seen[name].append((at, where["ra_hours"], where["dec_degrees"], record))
    found = jobs.object_catalogue(spark, folder).collect()
    assert len(found) == len(seen) > 10
    for row in found:
        own = seen[row.object_id]
        last = max(o[:3] for o in own)
        distances = [d / AU_KM for d in _finite(o[3].get("distance_km") for o in own) if d > 0]
        assert (row.observations, row.nights) == (len({o[:3] for o in own}), len({o[0].date() for o in own}))
        assert (row.ra_hours, row.dec_degrees) == last[1:]
        assert row.last_seen.timestamp() == last[0].timestamp() and row.first_seen.timestamp() == min(o[0] for o in own).timestamp()
        assert row.diameter_m == max(_finite(o[3].get("diameter_m") for o in own), default=None)
        assert row.brightest_mag == min(_finite(o[3].get("brightness_mag") for o in own), default=None)
        assert row.closest_au == pytest.approx(min(distances, default=None))


def test_orbits_over_time(spark, odd_dir):
    seen = defaultdict(dict)
    for name, at, where, record in _observations(odd_dir, False):
        far = record.get("distance_km")
        if far is not None and math.isfinite(far) and far > 0:
            seen[name, at.date()][at, where["ra_hours"], where["dec_degrees"], far] = far * 1000
    found = {(row.object_id, row.date): row for row in jobs.orbit_evolution(spark, odd_dir).collect()}
    assert found.keys() == seen.keys() and found
    means = {key: sum(own.values()) / len(own) for key, own in seen.items()}
    for (name, day), row in found.items():
        earlier = max((d for n, d in seen if n == name and d < day), default=None)
        assert (row.observations, row.previous_date) == (len(seen[name, day]), earlier)
        assert row.semi_major_axis_m == pytest.approx(means[name, day], rel=1e-6)
        assert row.axis_ratio == (earlier and pytest.approx(means[name, day] / means[name, earlier], rel=1e-6))


def _separation(one, other):
    (a, d), (b, e) = ((math.radians(15 * ra), math.radians(dec)) for ra, dec in (one, other))
    half = math.sin((d - e) / 2) ** 2 + math.cos(d) * math.cos(e) * math.sin((a - b) / 2) ** 2
    return math.degrees(2 * math.asin(min(1, math.sqrt(half))))


def _pairs(positions, within):
    return {(day, a, b): _separation(p, q) for day, a, *p in positions for other, b, *q in positions
            if day == other and a < b and _separation(p, q) <= within}


def test_close_pairs_everywhere_on_the_sphere(spark):
    """Made-up positions at the poles, across 24 h, in a crowd, and on another night."""
    day = date(2025, 3, 1)
    spots = [(0, 89.99), (12, 89.99), (6, 90), (3, -89.95), (15, -89.97), (0, 10), (23.999, 10), (24, 10.1), (0.02, 10), (5, 0), (5, 0.149), (5, 0.151)]
    spots += [(8 + i % 7 / 500, 40 + i // 7 / 41) for i in range(60)]
    positions = [(day, f"o{i:03}", float(ra), float(dec)) for i, (ra, dec) in enumerate(spots)]
    positions += [(day + timedelta(days=1), name, ra, dec) for _, name, ra, dec in positions[:3]]
    frame = spark.createDataFrame(positions, "date date, object_id string, ra_hours double, dec_degrees double")
    found = {tuple(row)[:3]: row.separation_deg for row in objects.close_pairs(frame).collect()}
    assert found == pytest.approx(_pairs(positions, objects.CLOSE_DEGREES), abs=1e-6) and len(found) > 500
    assert objects.close_pairs(frame).count() == len(found)
    assert not objects.close_pairs(frame.limit(0)).count()


def test_close_pairs_of_a_table(spark, odd_dir):
    last = {}
    for name, at, where, _ in _observations(odd_dir, False):
        key = at.date(), name
        last[key] = max(last.get(key, (datetime.min.replace(tzinfo=at.tzinfo), 0, 0)), (at, where["ra_hours"], where["dec_degrees"]))
    wanted = _pairs([(day, name, ra, dec) for (day, name), (_, ra, dec) in last.items()], 0.15)
    found = {tuple(row)[:3]: row.separation_deg for row in jobs.close_pairs(spark, odd_dir).collect()}
    assert found == pytest.approx(wanted, abs=1e-6)
