"""The four control tables: append-only logs of copies, row counts, checksums and medallion layer comparisons."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, uuid
from pyspark.sql.types import StructField, StructType

from tablewatch.concurrency import run_in_parallel
from tablewatch.logs.statuses import CHECKSUM, MEDALLION, ROWCOUNT
from tablewatch.operators.joins import anti_join
from tablewatch.operators.profiling import profile_columns
from tablewatch.sources import require_columns
from tablewatch.sources.schemas import TABLE_SCHEMAS
from tablewatch.sources.warehouse import Warehouse

COPY_ACTIVITY = "copy_activity"

REQUIRED_COLUMNS = (
    "log_id",
    "check_id",
    "run_id",
    "table_name",
    "created_at",
    "checked_at",
)

_COMMON_CHECK_COLUMNS = ("check_id", "run_id", "table_name", "checked_at")
_CHECK_COLUMNS = {
    ROWCOUNT: (
        *_COMMON_CHECK_COLUMNS,
        "source_rows",
        "bronze_rows",
        "is_match",
        "mismatch_count",
        "status",
    ),
    CHECKSUM: (
        *_COMMON_CHECK_COLUMNS,
        "column_name",
        "source_sum",
        "bronze_sum",
        "difference",
        "is_match",
    ),
    MEDALLION: (
        *_COMMON_CHECK_COLUMNS,
        "bronze_rows",
        "silver_rows",
        "gold_rows",
        "bronze_silver_match",
        "silver_gold_match",
    ),
}
CONTROL_TABLES = (COPY_ACTIVITY, *_CHECK_COLUMNS)


class MissingValueError(ValueError):
    """Raised when rows being appended to a log have nulls in a required column."""


def control_schema(name: str) -> StructType:
    """Return the fixed schema of a control table."""
    if name == COPY_ACTIVITY:
        fields = [
            field
            for field in StructType.fromDDL(TABLE_SCHEMAS["copy_log"])
            if field.name != "load_type"
        ]
    else:
        validation_schema = StructType.fromDDL(TABLE_SCHEMAS["validation_log"])
        fields = [validation_schema[column] for column in _CHECK_COLUMNS[name]]
    return StructType(
        [
            StructField(field.name, field.dataType, field.name not in REQUIRED_COLUMNS)
            for field in fields
        ]
    )


class ControlLog:
    """A control table, created empty the first time it is opened."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.schema = control_schema(name)
        self.table = warehouse.table("control", name)
        self.table.create_if_missing(self.schema)

    def clear(self) -> None:
        self.table.create(self.schema)

    def read(self) -> DataFrame:
        """Read all batches with a merged schema. A column is null in batches written before it was added."""
        return self.table.read()

    def append(self, df: DataFrame, *, add_columns: bool = False) -> DataFrame:
        """Cast rows to the table's schema, then append and return them. A null in a required column fails the batch.

        Extra columns are dropped unless ``add_columns`` enables schema evolution. Parquet does not
        enforce NOT NULL constraints, so nulls are counted during the write.
        """
        require_columns(df, self.schema.names)
        extra_columns = (
            [name for name in df.columns if name not in self.schema.names]
            if add_columns
            else []
        )
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema],
            *extra_columns,
        )
        required_columns = [field.name for field in self.schema if not field.nullable]
        null_counts = Observation()

        def validate_not_null() -> None:
            if violations := {
                name: count for name, count in null_counts.get.items() if count
            }:
                raise MissingValueError(
                    f"{self.name} requires values that are null: {violations}"
                )

        observed_df = typed_df.observe(
            null_counts,
            *[count_if(col(name).isNull()).alias(name) for name in required_columns],
        )
        return self.table.append(observed_df, verify=validate_not_null)

    def append_unseen(self, df: DataFrame) -> DataFrame:
        """Append and return the rows whose id is not already in the log."""
        return self.append(anti_join(df, self.read(), self.schema.names[:1]))

    def append_checks(
        self, results_df: DataFrame, *, add_columns: bool = False
    ) -> DataFrame:
        """Append and return check results, generating a new ``check_id`` for each."""
        return self.append(
            results_df.withColumn("check_id", uuid()), add_columns=add_columns
        )


def create_control_tables(
    warehouse: Warehouse, copy_log_df: DataFrame, validation_log_df: DataFrame
) -> DataFrame:
    """Create or replace the control tables, backfill them from the log history, and profile their columns."""
    history_by_table = {COPY_ACTIVITY: copy_log_df} | {
        check_type: validation_log_df.filter(col("check_type") == check_type)
        for check_type in _CHECK_COLUMNS
    }

    def backfill(name: str) -> DataFrame:
        control_log = ControlLog(warehouse, name)
        control_log.clear()
        control_log.append(history_by_table[name])
        return control_log.read()

    control_dfs = dict(
        zip(
            history_by_table,
            run_in_parallel(warehouse.spark, backfill, history_by_table),
        )
    )
    return profile_columns(control_dfs).select(
        col("table_name").alias("control_table"),
        "column_name",
        col("column_name").isin(*REQUIRED_COLUMNS).alias("is_required"),
        "row_count",
        "null_count",
    )
