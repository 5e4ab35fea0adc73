"""The warehouse directory, where jobs persist target tables, fact tables, logs and the load registry between runs."""

from pyspark.sql import SparkSession

from tablewatch.sources.filesystem import child_path
from tablewatch.sources.scratch import new_scratch_path
from tablewatch.sources.stored import StoredTable


class Warehouse:
    """Resolves stored tables by name. ``root`` defaults to a new, empty directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def path(self, *parts: str) -> str:
        return child_path(self.root, *parts)

    def table(self, *parts: str, **options) -> StoredTable:
        """Return the table at the given path, passing ``options`` to ``StoredTable``."""
        return StoredTable(self.spark, self.path(*parts), **options)
