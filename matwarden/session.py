"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listings compress so well that a 1 MB minimum shuffle partition size would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no session artifacts, and artifact isolation slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Enlarge the codegen cache, since iterative jobs and micro-batches reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended defaults."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("matwarden").config(map=conf).getOrCreate()
