"""Spark session configuration for jobs started from the command line."""

from pyspark.sql import SparkSession

JOB_SPARK_CONF = {
    # A run generates more classes than the 100 that Spark caches by default, so each wave or
    # micro-batch would otherwise recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, so it does not need an isolated class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def job_session_builder(name: str) -> SparkSession.Builder:
    """Return a builder with `JOB_SPARK_CONF`, which only reduces overhead between stages."""
    return SparkSession.builder.appName(f"perivox {name}").config(map=JOB_SPARK_CONF)
