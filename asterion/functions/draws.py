"""Seeded pseudo-random draws keyed on row content.

``rand(seed)`` depends on how rows are spread over partitions, so a replay or
a different cluster would give other values.  A draw here is a hash of a tag,
the seed and the row's key columns, so the same seed and row always give the
same value, in batch or in any micro-batch.  ``xxhash64`` is native to Spark
and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(tag: str, seed: int, *keys: Column) -> Column:
    """A uniform double in [0, 1) determined by ``tag``, ``seed`` and ``keys``."""
    h = F.xxhash64(F.lit(tag), F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bounded_int(tag: str, seed: int, n: int, *keys: Column) -> Column:
    """A uniform integer in [0, n) from the same kind of draw."""
    return F.floor(uniform(tag, seed, *keys) * F.lit(n)).cast("int")


def bucket(n: int, *keys: Column) -> Column:
    """A stable bucket in [0, n) for the given key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")
