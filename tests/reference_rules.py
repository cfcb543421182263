"""Plain-Python statements of the validation and acceptance rules.

Tests run these over small inputs and compare with the Spark jobs row by
row.  They favour clarity over speed and use only the standard library.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

TIMESTAMP_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
LEVELS = ("ALTO", "MEDIO", "BAJO")


def parse_json_object(text):
    """The dict a JSON text holds, or None if the text is not one JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_time(text):
    if not isinstance(text, str) or not TIMESTAMP_TEXT.fullmatch(text):
        return None
    zone = re.search(r"(Z|[+-]\d{2}:\d{2})$", text)
    value = text.replace(" ", "T", 1)
    if zone is None:
        value += "+00:00"
    value = value.replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    except ValueError:
        return None


def observation_reason(text):
    """The first rejection reason of a raw observation payload, or None when accepted."""
    obj = parse_json_object(text)
    if obj is None:
        return "malformed_json"
    oid = obj.get("object_id")
    if not isinstance(oid, str) or oid.strip() == "":
        return "missing_id"
    if parse_time(obj.get("timestamp")) is None:
        return "bad_timestamp"
    coords = obj.get("celestial_coords")
    coords = coords if isinstance(coords, dict) else {}
    values = {"ra_hours": coords.get("ra_hours"), "dec_degrees": coords.get("dec_degrees")}
    present = {k: k in coords for k in values}
    for name in ("diameter_m", "brightness_mag", "image_noise_level", "distance_km"):
        values[name] = obj.get(name)
        present[name] = name in obj
    for name, v in values.items():
        if present[name] and v is not None and not is_number(v):
            return "wrong_type"
    ra, dec = values["ra_hours"], values["dec_degrees"]
    if (ra is None or dec is None or not math.isfinite(ra) or not math.isfinite(dec)
            or not 0 <= ra <= 24 or not -90 <= dec <= 90):
        return "bad_coordinates"
    d = values["diameter_m"]
    if d is not None and (not math.isfinite(d) or d <= 0):
        return "bad_diameter"
    return None


def clean_line(line):
    if line.startswith("﻿"):
        line = line[1:]
    return line.strip()


def lake_reason(text):
    """Why a committed lake line is not an accepted record, or None."""
    obj = parse_json_object(text)
    if obj is None:
        return "malformed_json"
    if obj.get("object_id") is None:
        return "missing_id"
    level = obj.get("threat_level")
    if level is not None and level not in LEVELS:
        return "bad_level"
    return None


def committed_paths(rows):
    """Data-file paths listed by some commit-log line, from (path, line_no, line) rows."""
    uris = []
    for path, _, line in rows:
        if path.startswith("lake/_spark_metadata/"):
            entry = parse_json_object(line)
            if entry is not None and isinstance(entry.get("path"), str):
                uris.append(entry["path"])
    data = {p for p, _, _ in rows if p.startswith("lake/topic=") and p.endswith(".json")}
    return {p for p in data if any(u.endswith("/" + p) for u in uris)}
