"""Create a SparkSession tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python stack trace for every expression takes longer than planning the job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same query plans. These two settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    name: str = "ratemill",
    local_cores: int | None = None,
    extra_conf: Mapping | None = None,
) -> SparkSession:
    """Get or create a session on the cluster set by `spark-submit`, or in local mode with `local_cores` cores."""
    conf = dict(RECOMMENDED_SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": local_cores,
        }
    return (
        SparkSession.builder.appName(name)
        .config(map={**conf, **(extra_conf or {})})
        .getOrCreate()
    )
