"""Shared streaming utilities: the file source, checkpointing and idempotent appends."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewatch.functions import ColumnOrName
from tablewatch.functions.clock import hour_number
from tablewatch.sources.schemas import TABLE_SCHEMAS
from tablewatch.sources.stored import StoredTable, Transform
from tablewatch.sources.warehouse import Warehouse

_LAST_BATCH_KEY = "last_batch"
_HOUR_COLUMN = "stored_hour"
_PERIOD_HOURS = 28 * 24


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Spark replays the last batch if it stopped before checkpointing."""
    return table.version().notes.get(_LAST_BATCH_KEY, -1) >= batch_id


def append_batch(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch and record its ID in one atomic commit."""
    table.append(df, notes={_LAST_BATCH_KEY: batch_id})


def rewrite_batch(
    table: StoredTable, transform: Transform, changes_df: DataFrame, batch_id: int
) -> None:
    """Rewrite the partitions affected by a micro-batch and record its ID in one atomic commit."""
    table.rewrite(transform, changes_df, notes={_LAST_BATCH_KEY: batch_id})


class HourlyLog:
    """An append-only table that lets a batch read only the hours it needs, given as ``hour_number`` values.

    Each partition spans several weeks. Files are sorted by hour, so Parquet statistics can be used to skip other hours.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        template_df: DataFrame,
        timestamp_col: ColumnOrName,
    ):
        self._hour = hour_number(timestamp_col)
        self.table = warehouse.table(
            "streams",
            name,
            partition_by=f"{_HOUR_COLUMN} div {_PERIOD_HOURS}",
            order=[_HOUR_COLUMN],
        )
        self.table.create_if_missing(
            template_df.withColumn(_HOUR_COLUMN, self._hour).schema
        )

    def hours_of(self, df: DataFrame) -> list[int]:
        return [hour for (hour,) in df.select(self._hour).distinct().collect()]

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        if hours is None:
            return self.table.read().drop(_HOUR_COLUMN)
        files = self.table.version().files.only(
            {str(hour // _PERIOD_HOURS) for hour in hours}
        )
        hour_literals = ", ".join(f"{hour}L" for hour in hours) or "NULL"
        return (
            files.read(self.table.spark)
            .filter(f"{_HOUR_COLUMN} IN ({hour_literals})")
            .drop(_HOUR_COLUMN)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        append_batch(self.table, df.withColumn(_HOUR_COLUMN, self._hour), batch_id)


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to a stored table.

    The table and the checkpoint both track batch IDs, so they must be kept or deleted together.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent when the latest batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"1 minute"``. If unset, process available files and stop."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.warehouse.path("checkpoints", self.name)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
