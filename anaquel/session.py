"""SparkSession setup for the CLI and tests. The jobs themselves run on any classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, overridden by `settings`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("anaquel").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, get_local_mode_settings(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, or an empty dict on a cluster.

    Spark's default of 200 shuffle partitions is mostly overhead on a single machine.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        {"spark.sql.shuffle.partitions": str(num_cores)} if is_local_mode(spark) else {}
    )


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
