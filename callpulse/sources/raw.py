"""Raw inputs, read with their declared schema so a drifting file fails loudly instead of being guessed.

``path`` is a Parquet file or folder. A folder of many files is how the raw tables land on a cluster;
Spark splits it by ``spark.sql.files.maxPartitionBytes`` and prunes columns and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callpulse import schemas


def read_call_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CALL_RECORDS).parquet(path)


def read_wa_conversations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WA_CONVERSATIONS).parquet(path)


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PRICE_LIST).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Glob of a raw table's files for a file stream (a file source needs a folder or a glob, not a
    single file path): ``<name>.parquet`` and any later files landing next to it as ``<name>*.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"
