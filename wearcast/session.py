"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen for 60 to 100 nullable columns produces code that takes the JVM minutes to compile.
    "spark.sql.codegen.maxFields": "60",
    # Capturing a call site for each column expression would cost more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def builder() -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS``. Master, memory and the shared folder are left to the deployment."""
    return SparkSession.builder.appName("wearcast").config(map=SETTINGS)
