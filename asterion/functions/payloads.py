"""JSON text helpers: cleaning lines and telling JSON value kinds apart.

Values are decoded with ``from_json`` and a declared schema, which reads NaN
tokens and keeps the other fields when one field has the wrong type.  That
parser cannot say whether a value was a string or a number, so the exact JSON
kind of a field comes from a VARIANT parse of the same text.  The VARIANT
parser rejects NaN tokens; they are replaced by 0 first, which keeps every
value's kind.  Callers parse the VARIANT only for rows the fast parse cannot
settle, so clean rows are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-finite number token used as a JSON value: after ':', ',' or '[', before ',', '}' or ']'.
_NON_FINITE_TOKEN = r"([:\[,]\s*)[-+]?(?:NaN|Infinity|INF)(?=\s*[,}\]])"

# The full text of a JSON number, as ``from_json`` renders a number read into a string field.
JSON_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"

_NUMBER_TYPE_NAMES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark, then surrounding white space (a trailing CR included)."""
    no_bom = F.regexp_replace(line, r"^\uFEFF", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def is_one_value(text: Column) -> Column:
    """Nothing follows the JSON object that ``text`` begins with; ``from_json`` ignores what does.

    Only text that may have something after its object is read again, as the content of an array.
    """
    may_go_on = text.rlike(r"\}\s*[^\s,\}\]]|\}\s*,\s*[^\s\"]|[^\}\s]\s*\z")
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.when(may_go_on, F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))


def shape(text: Column) -> Column:
    """VARIANT of the JSON text with non-finite number tokens read as 0; null if not JSON."""
    # "$1" followed by the digit 0: keep the separator, write 0 for the token.
    return F.try_parse_json(F.regexp_replace(text, _NON_FINITE_TOKEN, "$10"))


def json_type(variant: Column, path: str = "$") -> Column:
    """Spark's type name of the JSON value at ``path`` (``STRING``, ``DECIMAL(6,2)``, ``VOID`` for
    a JSON null, ``OBJECT<...>`` ...); null when the path is absent."""
    node = variant if path == "$" else F.variant_get(variant, path, "variant")
    return F.schema_of_variant(node)


def is_number_type(type_name: Column) -> Column:
    """The JSON type name denotes a number."""
    return type_name.rlike(_NUMBER_TYPE_NAMES)


def is_null_type(type_name: Column) -> Column:
    """Absent (null type name) or a JSON null."""
    return type_name.isNull() | (type_name == "VOID")


def looks_non_textual(text: Column) -> Column:
    """True when a string decoded by ``from_json`` may have been a number, boolean or container."""
    return (text.rlike(JSON_NUMBER_TEXT) | text.isin("true", "false")
            | text.startswith("{") | text.startswith("["))


def non_finite(value: Column) -> Column:
    """NaN or an infinity (null stays null)."""
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
