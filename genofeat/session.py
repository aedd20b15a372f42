"""Spark session settings tuned for variant data. The CLI applies them; the library does not require them."""

from pyspark.sql import SparkSession

# Variant tables compress about 30x, so each input byte takes far more work than Spark's defaults assume.
DEFAULT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
}

# Every training step on a large model checkpoints its gradient. Spark deletes unreferenced
# checkpoints only if cleanup is enabled at startup, and only after a garbage collection.
CHECKPOINT_CLEANUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "1min",
}


def get_or_create_session() -> SparkSession:
    """Get the active session or create one with checkpoint cleanup enabled, then apply the default config."""
    return apply_default_config(
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=CHECKPOINT_CLEANUP_CONFIG).getOrCreate()
    )


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULT_CONFIG` to the session without overriding explicitly set values."""
    for name, value in DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
