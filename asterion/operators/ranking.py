"""Top-k and ranking.

A top-k keeps only k rows per task before the final merge, so it never
moves a whole table.  A rank over a whole table is computed without a
single-partition window: rows are range-partitioned on the order, numbered
inside each partition, and offset by the sizes of the partitions before
(a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.session import materialize


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), with ``rank`` 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group inside every task first."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by ``order`` (a total order) without gathering the table.

    The table is range-partitioned on the order and sorted within partitions;
    each row's position inside its partition plus the number of rows in all
    earlier partitions gives its rank.  Only the per-partition counts (one
    row per partition) are combined in one place.

    Range partitioning samples its input to pick boundaries, and a second
    evaluation may pick others, so the numbered rows are written once under
    the work root; the counts and the ranks are both read from that copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Inside one partition, monotonically_increasing_id counts rows from (partition << 33).
    numbered = ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id(),
    }).withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    numbered = materialize(numbered, "rank")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int")) \
        .drop("_part", "_pos", "_offset")
