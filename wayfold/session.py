"""SparkSession setup for the CLI. Library users supply their own; no job depends on this module."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "wayfold",
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts, and their class loader slows down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs share most of their generated code, which exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(conf_overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``conf_overrides`` applied to the defaults."""
    builder = SparkSession.builder.config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
