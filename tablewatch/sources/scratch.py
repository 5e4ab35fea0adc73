"""Scratch directories on shared cluster storage, used to materialize intermediate results."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewatch.sources.filesystem import child_path


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return child_path(root, "tablewatch", f"{purpose}-{uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, so they are computed only once.

    The result survives executor loss, has truncated lineage, and gives the optimizer size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, purpose)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)
