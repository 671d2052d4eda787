"""Session helpers: a configured SparkSession, the UTC rule and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


# Initial shuffle partitions of a cluster session. AQE can only merge partitions, never split them, so a
# cluster starts high and AQE coalesces towards the advisory size: at 100 TB of call records the narrow
# de-duplication shuffle is a few TB, i.e. thousands of 256 MB partitions; small inputs end up in a few.
CLUSTER_INITIAL_PARTITIONS = 16384
ADVISORY_PARTITION_SIZE = "256m"


def build_session(app_name: str = "callpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A SparkSession with the settings every job of this library expects.

    On a cluster pass no master (the launcher decides): shuffles start at ``CLUSTER_INITIAL_PARTITIONS``
    and AQE coalesces them. A local session keeps Spark's default unless ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # checkpoints cut by this session are deleted by Spark once no longer referenced
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", ADVISORY_PARTITION_SIZE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    elif not master:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(CLUSTER_INITIAL_PARTITIONS))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All timestamps of the data are UTC; dates and hours must be taken in UTC too."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    temporary folder; a cluster without it is a configuration error, since a machine-local folder
    would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running callpulse jobs")
    folder = tempfile.mkdtemp(prefix="callpulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(spark: SparkSession, df):
    """Write a small intermediate table to the shared work folder and read it from there.

    Used where several outputs fan out from one aggregated table (e.g. five metrics from the daily
    table): the source is scanned once, and the lineage is cut, so a lost executor recomputes from the
    checkpoint instead of from the raw calls.
    """
    work_dir(spark)
    return df.checkpoint(eager=True)
