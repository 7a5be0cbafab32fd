"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of a column operation costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds; every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep partitions small: one megabyte of zipped feed files takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `master`, defaulting to the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("feedmill").config(
        map=_DEFAULTS | (spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
