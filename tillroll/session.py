"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression costs more than planning a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _tuning_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default tuning settings. Cluster and spark-submit settings take precedence."""
    defaults = {"spark.sql.autoBroadcastJoinThreshold": "64m"}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding this module's defaults.

    The defaults do not affect results, so the library also works with an externally created session.
    """
    builder = SparkSession.builder.appName("tillroll").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _tuning_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
