"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callpulse.session import work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it from there.

    Used where a table is read more than once or where losing an executor must not repeat the work before it.
    Every call takes a new folder, so a repeated run never meets old files.
    """
    path = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The documents table of a data folder, with the given columns only."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def per_process(key: object, make: Callable[[], object]) -> object:
    """The object that ``make`` returned when this worker process first asked for ``key``.

    Functions reach the workers by value, so their module's variables are new for every task; this keeps what is
    costly to build, such as a vocabulary, across the tasks of a process.
    """
    kept = sys.modules.setdefault("callpulse_worker_objects", types.ModuleType("callpulse_worker_objects")).__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
