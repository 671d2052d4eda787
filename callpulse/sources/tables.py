"""Materialized tables: partitioned Parquet written with overwrite semantics, read back with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_col``; a rerun replaces the table instead of appending.

    The rows are shuffled once, by partition value; adaptive execution splits a busy value over several tasks by
    size and merges quiet ones, so files stay large and no task is left with most of the work.
    """
    (df.hint("rebalance", partition_col)
       .write.mode(mode)
       .partitionBy(partition_col)
       .parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as exc:  # a table that was never written has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this library with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the marker of a completed write in a table that is kept current partition by partition."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()
