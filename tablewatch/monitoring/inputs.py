"""Read the logs and the registry from a data folder, or from the warehouse control tables that the jobs write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewatch.loads.registry import Registry
from tablewatch.logs.control import COPY_ACTIVITY
from tablewatch.logs.statuses import CHECKSUM, MEDALLION, ROWCOUNT
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources.filesystem import FileSystem
from tablewatch.sources.folder import create_empty_df, read_table
from tablewatch.sources.warehouse import Warehouse

_CONTROL_TABLES = {
    "copy_log": [COPY_ACTIVITY],
    "validation_log": [ROWCOUNT, CHECKSUM, MEDALLION],
}


def read_monitored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a monitoring input table. If ``folder`` is a warehouse, conform its control tables to the log schemas."""
    is_warehouse = FileSystem(spark, folder).exists("control")
    if not is_warehouse or name not in ("table_config", *_CONTROL_TABLES):
        return read_table(spark, folder, name)
    warehouse = Warehouse(spark, folder)
    if name == "table_config":
        return Registry(warehouse).rows()
    empty_df = create_empty_df(spark, name)
    control_tables = {
        log_type: warehouse.table("control", log_type)
        for log_type in _CONTROL_TABLES[name]
    }
    log_dfs = [
        table.read().withColumn("check_type", lit(log_type))
        for log_type, table in control_tables.items()
        if table.exists()
    ]
    return union_by_name([empty_df, *log_dfs]).select(*empty_df.columns)
