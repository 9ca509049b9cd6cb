"""SparkSession builder and config helpers. The recommended settings are optional; jobs run on any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Service accounts and switchboards are hot keys; splitting their skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Headroom for columns that a job adds to a wide table, and for map columns, which count as two fields.
_CODEGEN_FIELD_MARGIN = 8
# Each open Parquet writer buffers its dictionaries and unflushed pages in memory.
_MAX_OPEN_FILES_PER_TASK = 24


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("deskline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def wide_table_codegen(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the whole-stage codegen field limit to cover Parquet tables about as wide as ``df``.

    Above the default limit of 100 columns, Spark copies every field of every row before filtering or projecting.
    """
    spark = df.sparkSession
    setting = "spark.sql.codegen.maxFields"
    return overridden(
        spark,
        setting,
        max(int(spark.conf.get(setting)), len(df.columns) + _CODEGEN_FIELD_MARGIN),
    )


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one writer open per output partition, sorting only if it exceeds the limit.

    By default a task first sorts all its rows by partition, which spills wide rows at several times their stored size.
    """
    return overridden(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES_PER_TASK
    )
