"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that Spark reads only at startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A nightly run generates far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration and spark-submit can override.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster size come from spark-submit."""
    config = {**STARTUP_CONFIG, **(overrides or {})}
    spark = SparkSession.builder.appName("repolink").config(map=config).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if key not in config and not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
