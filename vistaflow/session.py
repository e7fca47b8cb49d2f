"""Session settings the jobs are designed for.

``SESSION_DEFAULTS`` are starting points for a cluster session: adaptive execution (runtime
coalescing and skew-join splitting), Arrow batches capped in bytes as well as rows (image
and archive rows can be megabytes), and UTC timestamps.  Size
``spark.sql.shuffle.partitions`` and ``spark.sql.files.maxPartitionBytes`` for the data.
"""

from __future__ import annotations

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
    "spark.python.worker.faulthandler.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply :data:`SESSION_DEFAULTS` to a ``SparkSession.Builder``."""
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder
