"""Keyed upsert into a partitioned Parquet table (copy-on-write per partition).

New rows replace stored rows with the same key when their version column (``ingested_at``) is at least
as new; a repeated record changes nothing. Only the partitions that hold new rows, or stored rows those
keys replace, are rewritten. The new content of those partitions (their stored rows plus the new rows,
latest per key) is first written to a staging table in the job's state folder, then copied over the
live partitions with dynamic partition overwrite; a partition whose last row moved elsewhere is
rewritten empty.

The staging table works as a write-ahead log: if a run stops while partitions are being replaced, the
next run re-applies the same staged content before doing anything else, so no partition is lost and
no row is doubled. Applying staged content twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.operators.joins import bounded_broadcast
from callpulse.session import materialize
from callpulse.sources.tables import read_if_exists

KEY_FILES = 8  # a merge adds at most so many files to the key table


def latest(df: DataFrame, key: list[str], *version: str) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*[F.col(v).desc() for v in version])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _in_partitions(rows: DataFrame, touched: list, partition_cols: list[str]) -> DataFrame:
    """The rows of some partitions, by literal values, so that no other partition is opened."""
    for c in partition_cols:
        rows = rows.filter(F.col(c).isin(sorted({values[c] for values in touched})))
    return rows


def merged_content(spark: SparkSession, new_rows: DataFrame, path: str, key: list[str], version: str,
                   partition_cols: list[str], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(content of the touched partitions after the merge, the touched partition values).

    The new rows are computed once. Which partitions hold rows that they replace is looked up in the key table,
    which has the keys and partitions of all rows ever merged and nothing else. An entry that no longer holds only
    has a partition rewritten as it is."""
    columns, key_path = [f.name for f in schema.fields], f"{path}_keys"
    key_schema = T.StructType([schema[c] for c in (*key, *partition_cols)])
    fresh = materialize(spark, latest(new_rows.select(*columns), key, version))
    stored, known = read_if_exists(spark, path, schema), read_if_exists(spark, key_path, key_schema)
    places = fresh.select(*partition_cols)
    if stored is not None:
        known = stored.select(*key_schema.names) if known is None else known
        places = places.unionByName(known.join(bounded_broadcast(fresh.select(*key)), key, "left_semi").select(*partition_cols))
    touched = places.distinct().collect()
    fresh.select(*key_schema.names).coalesce(KEY_FILES).write.mode("append").parquet(key_path)
    values = spark.createDataFrame(touched, T.StructType([schema[c] for c in partition_cols]))
    if stored is None or not touched:
        return fresh, values
    both = (_in_partitions(stored, touched, partition_cols).withColumn("_is_new", F.lit(False))
            .unionByName(fresh.withColumn("_is_new", F.lit(True))))
    return latest(both, key, version, "_is_new").drop("_is_new"), values


def stage(content: DataFrame, touched: DataFrame, staging_path: str, partition_cols: list[str]) -> None:
    """Write the merge result, then the list of touched partitions; the list marks the stage complete."""
    (content.sortWithinPartitions(*partition_cols)
            .write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{staging_path}/content"))
    touched.coalesce(1).write.mode("overwrite").parquet(f"{staging_path}/touched")


def staged(spark: SparkSession, staging_path: str, schema: T.StructType,
           partition_cols: list[str]) -> tuple[DataFrame, DataFrame] | None:
    part_schema = T.StructType([f for f in schema.fields if f.name in partition_cols])
    touched = read_if_exists(spark, f"{staging_path}/touched", part_schema)
    if touched is None:
        return None
    content = read_if_exists(spark, f"{staging_path}/content", schema)
    if content is None:
        content = spark.createDataFrame([], schema)
    return content, touched


def _partition_path(path: str, partition_cols: list[str], values) -> str:
    parts = [f"{c}={values[c].isoformat() if hasattr(values[c], 'isoformat') else values[c]}" for c in partition_cols]
    return "/".join([path.rstrip("/"), *parts])


def apply(content: DataFrame, touched: DataFrame, path: str, partition_cols: list[str]) -> int:
    """Replace the touched partitions of the live table by the staged content."""
    partitions = touched.collect()
    if not partitions:
        return 0
    (content.sortWithinPartitions(*partition_cols)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols).parquet(path))
    with_rows = {tuple(r[c] for c in partition_cols) for r in content.select(*partition_cols).distinct().collect()}
    for values in partitions:
        if tuple(values[c] for c in partition_cols) not in with_rows:
            content.limit(0).drop(*partition_cols).write.mode("overwrite").parquet(
                _partition_path(path, partition_cols, values))
    return len(partitions)


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, key: list[str], version: str,
           partition_cols: list[str], schema: T.StructType, staging_path: str) -> list:
    """Merge ``new_rows`` into the table at ``path`` through ``staging_path`` (a fresh folder per run or
    batch); if that staging folder is already complete, its content is re-applied instead.

    Returns the touched partition values (rows)."""
    ready = staged(spark, staging_path, schema, partition_cols)
    if ready is None:
        first = read_if_exists(spark, path, schema) is None
        content, touched = merged_content(spark, new_rows, path, key, version, partition_cols, schema)
        content = content.hint("rebalance", *partition_cols)
        if first:  # there is nothing yet that a stop could damage
            content.write.mode("append").partitionBy(*partition_cols).parquet(path)
            return touched.collect()
        stage(content, touched, staging_path, partition_cols)
        ready = staged(spark, staging_path, schema, partition_cols)
    content, touched = ready
    apply(content, touched, path, partition_cols)
    return touched.collect()
