"""Shared job defaults, and size limits that can be overridden in the Spark configuration."""

from datetime import datetime

from pyspark.sql import SparkSession

# Jobs never read the system clock, so runs are reproducible. These defaults are the timestamp of the
# December 2025 extract and the time of the last warehouse ledger load before it.
AS_OF = datetime(2025, 12, 18, 18, 30)
LEDGER_WATERMARK = datetime(2025, 12, 1)

# The run ID logged when no scheduler supplies one.
MANUAL_RUN = "manual_run"

MEGABYTE = 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``: the most that is sent to every executor."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_bloom_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum serialized size of a key Bloom filter, or 0 if broadcasting is disabled."""
    max_bytes = int(
        spark.conf.get("spark.tablewatch.bloomFilterBytes", str(10 * MEGABYTE))
    )
    return max_bytes if get_broadcast_threshold(spark) >= 0 else 0


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task, used as the join key salting threshold and to size key ranges."""
    return int(spark.conf.get("spark.tablewatch.taskRows", "250000"))
