"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Let AQE split partitions that remain skewed after salting, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 shuffle partitions, Spark records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Numeric overflow must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default of 100 entries, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tablewarden")
    builder = builder.config(map={**SPARK_CONF, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        _tune_local_shuffle(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _tune_local_shuffle(spark: SparkSession) -> None:
    """Use one shuffle partition per core, even for small shuffles, unless already configured."""
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
