"""SparkSession setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Speculative execution of a delivery task would send duplicate requests to the service.
    "spark.speculation": "false",
    # Recording the Python call site of each column expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same steps per day, split and batch, so generated code is worth caching and sharing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("sparkbi").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
