"""Recommended Spark session settings. They affect performance only, not results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # AQE splits skewed join keys and oversized output partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    # A run repeats the same few plans for each table, batch or pass, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. Callers add their own cluster settings."""
    return SparkSession.builder.appName("tableferry").config(map=SETTINGS)
