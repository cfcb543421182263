"""Row selection that keeps an expensive computation evaluated once.

Spark pushes a filter below the projections it depends on and inlines their
definitions into the predicate.  When those projections parse JSON, the
pushed predicate repeats the parse for every reference, which multiplies the
cost of the scan.  :func:`keep_where` selects rows with a generator instead:
the condition is evaluated on the projection's output, exactly once per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns named ``prefix + field``.

    The struct itself is kept; values are copied, not recomputed.
    """
    fields = df.schema[column].dataType.fieldNames()
    return df.withColumns({f"{prefix}{f}": F.col(column).getField(f) for f in fields})


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is true (null counts as false)."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def hashed_sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The ``rows`` rows whose ``keys`` hash lowest, or all if there are fewer.

    The choice does not depend on partitioning.  Only hashes below the share that
    surely holds enough rows are sorted, so what moves stays near ``rows`` however
    many tasks there are.
    """
    place = F.xxhash64(*keys)
    share = (rows + 8 * math.sqrt(rows) + 32) / max(df.count(), 1)
    if share < 1:
        df = df.filter(place < int((2 * share - 1) * 2.0**63))
    return df.orderBy(place, *keys).limit(rows)
