"""Session helpers: the UTC clock, shared scratch space and default parameters."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Default evaluation instant and day used by the report functions when the
# caller passes none.  The feeds cover May to August 2025, so this instant
# lies after every send, interaction and late ingestion.
DEFAULT_AS_OF = dt.datetime(2025, 9, 1, 0, 0, 0)
DEFAULT_DAY = dt.date(2025, 6, 16)


def use_utc(spark: SparkSession) -> SparkSession:
    """Put the session clock on UTC.

    Every day boundary in this library is a UTC calendar day; Spark derives
    dates and hours from timestamps in the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def tune_for_skew(spark: SparkSession) -> SparkSession:
    """Switch on adaptive execution with skew-join splitting.

    Interactions cluster on one mass send and on a few recipients; the
    adaptive planner splits those hot partitions at run time instead of
    leaving one task with a tenth of the table.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """UTC clock plus adaptive execution; called by every report function."""
    return tune_for_skew(use_utc(spark))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Where that is unset (a laptop
    or a test session) the context's checkpoint folder serves, and where that
    is unset too it becomes ``_checkpoints`` under the warehouse directory.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Model fitting passes over its input several times (scaling statistics,
    optimiser iterations, scoring); reading a checkpoint instead of the
    feature plan keeps the feeds from being scanned and joined again each
    time, and the files outlive a lost executor, unlike cached blocks.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start of the UTC day and start of the next one."""
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def end_of_day(day: dt.date) -> dt.datetime:
    """The last microsecond of a UTC day."""
    return day_bounds(day)[1] - dt.timedelta(microseconds=1)
