"""SparkSession setup for the command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; a session built any other way works too.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": False,
    # One micro-batch can generate more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # The jobs add no JARs of their own, so their streams can share compiled classes.
    "spark.sql.artifact.isolation.enabled": False,
    # Recording the call site of every column operation takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    app_name: str = "mastlake",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session, overriding the cluster config with `DEFAULT_SETTINGS`, then `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
