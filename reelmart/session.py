"""Spark session setup for command-line jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # The hottest join keys are salted; adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(job_name: str) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit."""
    return SparkSession.builder.appName(job_name).config(map=SPARK_CONF).getOrCreate()
