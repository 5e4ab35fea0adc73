"""Archive log rows that are past their retention period."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewatch.functions.clock import within_days
from tablewatch.functions.numbers import is_true
from tablewatch.operators.joins import anti_join
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources.filesystem import FileSystem
from tablewatch.sources.stored import StoredTable
from tablewatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RetainedLog:
    """An active log and its archive, which has one directory for each month in which rows were archived."""

    warehouse: Warehouse
    name: str
    active: StoredTable
    id_column: str
    time_column: str

    def archives(self) -> dict[str, DataFrame]:
        months = FileSystem(
            self.warehouse.spark, self.warehouse.path("archive", self.name)
        ).names("[0-9]*")
        tables = {
            month: self.warehouse.table("archive", self.name, month) for month in months
        }
        return {
            month: table.read() for month, table in tables.items() if table.exists()
        }

    def retain(self, as_of: datetime, retention_days: int) -> None:
        """Archive rows older than ``retention_days``, then delete them from the active log.

        A run interrupted between the two steps leaves rows in both places. A rerun does not archive them again.
        """
        is_expired = ~within_days(self.time_column, as_of, retention_days)

        def archive_expired(df: DataFrame) -> DataFrame:
            expired_df = df.filter(is_expired)
            if archives := self.archives():
                expired_df = anti_join(
                    expired_df, union_by_name(archives.values()), [self.id_column]
                )
            self.warehouse.table("archive", self.name, f"{as_of:%Y%m}").append(
                expired_df
            )
            return df.filter(~is_true(is_expired))

        # Archive inside the rewrite so that a concurrently appended row cannot be deleted without being archived.
        self.active.rewrite(archive_expired, self.active.read().filter(is_expired))

    def whereabouts(self) -> DataFrame:
        """Return every log row with its storage location: the active log or an archive directory."""
        dfs_by_month = {None: self.active.read()} | self.archives()
        return union_by_name(
            df.select(
                lit(self.name).alias("log_name"),
                col(self.id_column).alias("entry_id"),
                "table_name",
                col(self.time_column).alias("logged_at"),
                lit("archive" if month else "active").alias("stored_in"),
                lit(month).cast("string").alias("archive_folder"),
            )
            for month, df in dfs_by_month.items()
        )
