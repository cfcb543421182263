"""Decoding and validating raw observation payloads.

One ``from_json`` with the declared payload schema reads every field; the
exact JSON kind of each field (needed to tell ``"708.24"`` from ``708.24``)
comes from a VARIANT parse that only runs for the rare rows the typed parse
cannot settle on its own (a type clash, a non-finite number, or text that may
have been a number).  Clean rows are therefore parsed once.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asterion.functions import payloads
from asterion.functions.timeparse import parse_utc_timestamp
from asterion.operators.rows import keep_where
from asterion.schemas import OBSERVATION_COLUMNS, RAW_PAYLOAD

_TYPED = T.StructType(RAW_PAYLOAD.fields + [T.StructField("_corrupt_record", T.StringType())])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

# Where each decoded field sits in the payload, and the JSON kind it must have.
_FIELDS = {
    "timestamp": ("$.timestamp", "string"),
    "object_id": ("$.object_id", "string"),
    "ra_hours": ("$.celestial_coords.ra_hours", "number"),
    "dec_degrees": ("$.celestial_coords.dec_degrees", "number"),
    "diameter_m": ("$.diameter_m", "number"),
    "brightness_mag": ("$.brightness_mag", "number"),
    "image_noise_level": ("$.image_noise_level", "number"),
    "distance_km": ("$.distance_km", "number"),
}
_NUMERIC = [name for name, (_, k) in _FIELDS.items() if k == "number"]

# Rejection reasons, in the order they are tried.
REASONS = ["malformed_json", "missing_id", "bad_timestamp", "wrong_type", "bad_coordinates",
           "bad_diameter"]


def _typed_value(name: str) -> Column:
    if name in ("ra_hours", "dec_degrees"):
        return F.col("_p").getField("celestial_coords").getField(name)
    return F.col("_p").getField(name)


def inspect_payloads(df: DataFrame, text: str) -> DataFrame:
    """Decode the JSON payload in column ``text`` and judge it.

    Adds the decoded fields (``timestamp`` ... ``distance_km``; a field that is
    absent, null or of the wrong JSON kind is null; NaN tokens stay NaN),
    ``event_time`` (the parsed UTC instant) and ``reason`` (null when the
    payload is an acceptable observation, else the first rejection reason).
    Existing columns of those names are replaced.

    The work is staged in small projections that each reference the previous
    one's columns, so the parse is evaluated once per row and the optimizer
    does not inline it into every field.
    """
    keep = [c for c in df.columns if c not in OBSERVATION_COLUMNS + ["event_time", "reason"]]
    parsed = df.select(*keep, F.col(text).alias("_text"),
                       F.from_json(F.col(text), _TYPED, _JSON_OPTIONS).alias("_p"))
    fast = parsed.select(*keep, "_text", (F.col("_p").isNotNull() & payloads.is_one_value(F.col("_text"))).alias("_parsed"),
                         F.col("_p").getField("_corrupt_record").isNotNull().alias("_clash"),
                         *[_typed_value(n).alias(f"_f_{n}") for n in _FIELDS])
    uncertain = (F.col("_clash")
                 | functools.reduce(operator.or_, [F.coalesce(payloads.non_finite(F.col(f"_f_{n}")),
                                                              F.lit(False)) for n in _NUMERIC])
                 | F.coalesce(payloads.looks_non_textual(F.col("_f_timestamp")), F.lit(False))
                 | F.coalesce(payloads.looks_non_textual(F.col("_f_object_id")), F.lit(False)))
    flagged = fast.withColumn("_exact", F.col("_parsed") & uncertain)
    shaped = flagged.withColumn("_shape", F.when(F.col("_exact"), payloads.shape(F.col("_text"))))
    typed = shaped.select(
        *keep, "_parsed", "_exact", "_shape", *[f"_f_{n}" for n in _FIELDS],
        payloads.json_type(F.col("_shape")).alias("_t_root"),
        *[payloads.json_type(F.col("_shape"), path).alias(f"_t_{n}") for n, (path, _) in _FIELDS.items()])

    exact = F.col("_exact")
    values = []
    wrong = []
    for name, (path, expected) in _FIELDS.items():
        t = F.col(f"_t_{name}")
        right_kind = payloads.is_number_type(t) if expected == "number" else (t == "STRING")
        fallback = F.variant_get(F.col("_shape"), path, "double" if expected == "number" else "string")
        values.append(F.when(~exact, F.col(f"_f_{name}"))
                      .when(right_kind, F.coalesce(F.col(f"_f_{name}"), fallback)).alias(name))
        if expected == "number":
            wrong.append(exact & ~payloads.is_null_type(t) & ~right_kind)
    is_object = (F.when(~F.col("_parsed"), F.lit(False))
                 .when(exact, F.coalesce(F.col("_t_root").startswith("OBJECT"), F.lit(False)))
                 .otherwise(F.lit(True)))
    decoded = typed.select(*keep, *values, is_object.alias("_is_object"),
                           functools.reduce(operator.or_, wrong).alias("_wrong_type"))
    return decoded.withColumn("event_time", parse_utc_timestamp(F.col("timestamp"))) \
        .withColumn("reason", _reason()).drop("_is_object", "_wrong_type")


def _reason() -> Column:
    ra, dec, diameter = F.col("ra_hours"), F.col("dec_degrees"), F.col("diameter_m")
    bad_coordinates = (ra.isNull() | dec.isNull() | payloads.non_finite(ra) | payloads.non_finite(dec)
                       | (ra < 0) | (ra > 24) | (dec < -90) | (dec > 90))
    bad_diameter = diameter.isNotNull() & ((diameter <= 0) | payloads.non_finite(diameter))
    return (F.when(~F.col("_is_object"), F.lit("malformed_json"))
            .when(F.col("object_id").isNull() | F.col("object_id").rlike(r"^\s*$"), F.lit("missing_id"))
            .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
            .when(F.col("_wrong_type"), F.lit("wrong_type"))
            .when(bad_coordinates, F.lit("bad_coordinates"))
            .when(bad_diameter, F.lit("bad_diameter")))


def accepted(inspected: DataFrame) -> DataFrame:
    """Rows whose payload is an acceptable observation."""
    return keep_where(inspected, F.col("reason").isNull())


def rejected(inspected: DataFrame) -> DataFrame:
    """Rows whose payload was rejected, with their reason."""
    return keep_where(inspected, F.col("reason").isNotNull())


def canonical_object_id(object_id: Column) -> Column:
    """The payload's object id trimmed and lower-cased, so case and padding do not split objects."""
    return F.lower(F.regexp_replace(object_id, r"^\s+|\s+$", ""))


def has_distance(df: DataFrame) -> DataFrame:
    """Observations with a positive finite heliocentric distance."""
    d = F.col("distance_km")
    return df.filter(d.isNotNull() & (d > 0) & ~payloads.non_finite(d))
