"""SparkSession setup and helpers for running jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hot-key rows compress well, so the 256 MB default allows tens of millions of rows per task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cardflow",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; cluster settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike `createDataFrame([])`, this starts no Python task."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to `rows` and return the DataFrame and its observation.

    The metrics become available once the returned DataFrame has been written.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Returns their results in order. A failure is raised only after every job has finished.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
