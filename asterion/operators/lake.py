"""Reading the enriched lake from its file lines.

The lake is a folder of JSON-lines data files under
``topic=/partition=/date=`` plus a streaming sink's commit log in
``_spark_metadata``.  Only files the log lists are part of the lake: a failed
task attempt or an uncommitted batch leaves orphan files that readers must
not see.  The functions here take the lake's lines as a DataFrame
``(path, line_no, line)`` with paths relative to the lake's parent folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asterion.functions import payloads
from asterion.functions.timeparse import parse_utc_timestamp
from asterion.operators.rows import keep_where
from asterion.schemas import LAKE_RECORD, LAKE_RECORD_COLUMNS, SERIES_MEASURES, THREAT_LEVELS

DATA_PREFIX = "lake/topic="
LOG_PREFIX = "lake/_spark_metadata/"

_TYPED = T.StructType(LAKE_RECORD.fields + [T.StructField("_corrupt_record", T.StringType())])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of data files (committed or not)."""
    path = F.col("path")
    return lines.filter(path.startswith(DATA_PREFIX) & path.endswith(".json"))


def committed_files(lines: DataFrame) -> DataFrame:
    """Distinct data-file paths that some commit-log entry lists.

    A log entry's ``path`` is a full URI; it lists a file when it ends with
    ``/`` plus the file's relative path.  Every suffix of the URI that starts
    after a ``/`` and looks like a data path is a candidate, which turns the
    suffix match into an equi-join key.
    """
    uri = F.get_json_object(F.col("line"), "$.path")
    parts = F.split(uri, "/")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                           lambda i: F.array_join(F.slice(parts, i, n - i + 1), "/"))
    candidates = F.filter(suffixes, lambda s: s.startswith(DATA_PREFIX))
    log = lines.filter(F.col("path").startswith(LOG_PREFIX))
    return (log.select(F.explode(candidates).alias("path"))
            .filter(F.col("path").endswith(".json")).distinct())


def commit_order(lines: DataFrame) -> DataFrame:
    """Each committed data file with the position of its first listing: ``(path, batch, entry)``.

    ``batch`` is the commit-log file's number and ``entry`` the line within
    it, so ordering by both replays the files in the order they were committed.
    """
    log = lines.filter(F.col("path").startswith(LOG_PREFIX))
    uri = F.get_json_object(F.col("line"), "$.path")
    parts = F.split(uri, "/")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                           lambda i: F.array_join(F.slice(parts, i, n - i + 1), "/"))
    candidates = F.filter(suffixes, lambda s: s.startswith(DATA_PREFIX) & s.endswith(".json"))
    listed = log.select(F.regexp_extract("path", r"(\d+)$", 1).try_cast("long").alias("batch"),
                        F.col("line_no").alias("entry"), F.explode(candidates).alias("file"))
    first = listed.groupBy("file").agg(F.min(F.struct("batch", "entry")).alias("at"))
    return first.select(F.col("file").alias("path"), "at.batch", "at.entry")


def commit_times(lines: DataFrame) -> DataFrame:
    """Each committed data file with the time its first commit-log entry records.

    Spark's file sink notes each file's ``modificationTime`` (epoch ms) in the
    log; that is when the file became visible to readers.
    """
    log = lines.filter(F.col("path").startswith(LOG_PREFIX))
    uri = F.get_json_object(F.col("line"), "$.path")
    parts = F.split(uri, "/")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                           lambda i: F.array_join(F.slice(parts, i, n - i + 1), "/"))
    candidates = F.filter(suffixes, lambda s: s.startswith(DATA_PREFIX) & s.endswith(".json"))
    listed = log.select(F.get_json_object(F.col("line"), "$.modificationTime").try_cast("long").alias("ms"),
                        F.explode(candidates).alias("path"))
    first = listed.groupBy("path").agg(F.min("ms").alias("ms"))
    return first.select("path", F.timestamp_millis(F.col("ms")).alias("committed_at"))


def committed_data_lines(lines: DataFrame) -> DataFrame:
    """Lines of committed data files only (a semi-join on the file path)."""
    return data_lines(lines).join(committed_files(lines), "path", "left_semi")


def parse_records(data: DataFrame) -> DataFrame:
    """Parse each data line into the stored record's fields, by name.

    Adds the record fields (null when absent; NaN stays NaN), ``is_object``
    (the line is one JSON object) and the directory columns ``topic``,
    ``partition`` and ``date`` taken from the path.
    """
    parsed = data.withColumn("_r", F.from_json(F.col("line"), _TYPED, _JSON_OPTIONS))
    # A clean parse proves an object; only lines with a parse problem get the exact check.
    is_object = (F.when(F.col("_r").isNull() | ~payloads.is_one_value(F.col("line")), F.lit(False))
                 .when(F.col("_r").getField("_corrupt_record").isNull(), F.lit(True))
                 .otherwise(F.coalesce(payloads.json_type(payloads.shape(F.col("line"))).startswith("OBJECT"),
                                        F.lit(False))))
    path = F.col("path")
    return parsed.select(
        *[c for c in data.columns],
        *[F.col("_r").getField(c).alias(c) for c in LAKE_RECORD_COLUMNS],
        is_object.alias("is_object"),
        F.regexp_extract(path, r"(?:^|/)topic=([^/]*)", 1).alias("topic"),
        F.regexp_extract(path, r"(?:^|/)partition=([^/]*)", 1).try_cast("int").alias("partition"),
        F.regexp_extract(path, r"(?:^|/)date=([^/]*)", 1).try_cast("date").alias("date"),
    )


def rejection_reason() -> Column:
    """Why a parsed lake line is not an accepted record (null when it is)."""
    level = F.col("threat_level")
    return (F.when(~F.col("is_object"), F.lit("malformed_json"))
            .when(F.col("object_id").isNull(), F.lit("missing_id"))
            .when(level.isNotNull() & ~level.isin(*THREAT_LEVELS), F.lit("bad_level")))


def object_lines(lines: DataFrame) -> DataFrame:
    """Committed data lines that parse as one JSON object, with their record fields."""
    parsed = parse_records(committed_data_lines(lines))
    return keep_where(parsed, F.col("is_object"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every committed data line, parsed, with ``reason`` (null when accepted)."""
    return parse_records(committed_data_lines(lines)).withColumn("reason", rejection_reason())


def accept(parsed: DataFrame) -> DataFrame:
    """Accepted records among parsed lines (batch or stream).

    ``threat_level`` gets the exporter's default (absent or null is BAJO), the
    stored level stays in ``stored_level``, and ``event_time`` is the record's
    timestamp parsed as UTC (null when unparseable).
    """
    level = F.col("threat_level")
    good = keep_where(parsed, F.col("is_object") & F.col("object_id").isNotNull()
                      & (level.isNull() | level.isin(*THREAT_LEVELS)))
    return good.withColumns({
        "stored_level": level,
        "threat_level": F.coalesce(level, F.lit("BAJO")),
        "event_time": parse_utc_timestamp(F.col("timestamp")),
    })


def accepted_records(lines: DataFrame) -> DataFrame:
    """Accepted lake records: committed, one JSON object, an object id, a known or absent level."""
    return accept(parse_records(committed_data_lines(lines)))


def zero_if_missing(value: Column) -> Column:
    """The exporter's default: absent, null or NaN measures read as 0."""
    v = value.cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def fill_defaults(records: DataFrame) -> DataFrame:
    """The five series measures with the exporter's defaults filled in."""
    return records.withColumns({m: zero_if_missing(F.col(m)) for m in SERIES_MEASURES})


def stored_record(records: DataFrame) -> Column:
    """The stored record as a struct of the lake record fields, before any default."""
    return F.struct(*[(F.col("stored_level") if c == "threat_level" and "stored_level" in records.columns
                       else F.col(c)).alias(c) for c in LAKE_RECORD_COLUMNS])
