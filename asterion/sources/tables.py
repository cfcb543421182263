"""Reading Parquet input tables with enough parallelism for the parse that follows.

The jobs parse JSON text right after the scan, so the scan's split count sets
how many cores do the expensive work.  A large table arrives in many splits
and is left as it is; a table that arrives in fewer splits than the cluster
has cores (one big row group, say) is spread round-robin first, which costs
one cheap shuffle of raw rows and lets every core parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least as many partitions as the cluster's default parallelism."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # A remote (Spark Connect) session exposes no split count; leave the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table, spread over the cluster's cores when it arrives in too few splits."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return spread(reader.parquet(path))
