"""SparkSession factory for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs and loop iterations with identical stages reuse the cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Skip the sort in bucketed joins when each bucket is a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def create_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, deferring to spark-submit for the master and resources unless specified."""
    builder = SparkSession.builder.appName("farehouse").config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
