"""Apply CDC inserts, updates and deletes to the ledger as they arrive, including out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewatch.functions.keys import has_non_null_key
from tablewatch.functions.numbers import is_true
from tablewatch.operators.joins import semi_join, anti_join
from tablewatch.operators.merge import latest_per_key
from tablewatch.sources.partitioning import partition_by_key_range
from tablewatch.sources.warehouse import Warehouse
from tablewatch.streaming.base import StreamJob, append_batch, is_batch_committed

_KEYS = ["rec_id"]
_VERSION = "row_version"
_DELETED = "is_deleted"


class LedgerChanges(StreamJob):
    """Merge changes into the ledger, keeping the highest ``row_version`` per key regardless of arrival order.

    Deleted keys are retained as versioned tombstones, hidden from the result, so a late-arriving older change
    cannot reinsert them. Changes with a null key cannot be applied and are written to ``rejects``.
    """

    name = "ledger_changes"

    def __init__(self, warehouse: Warehouse, ledger_df: DataFrame):
        super().__init__(warehouse)
        unversioned_df = ledger_df.withColumns(
            {_VERSION: lit(None).cast("bigint"), _DELETED: lit(False)}
        )
        self.table = warehouse.table(
            "streams",
            self.name,
            initial=unversioned_df,
            partition_by=partition_by_key_range(*_KEYS),
        )
        self.rejects = warehouse.table("rejects", self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.rejects, batch_id):
            append_batch(
                self.rejects, batch_df.filter(~has_non_null_key(_KEYS)), batch_id
            )
        changes_df = batch_df.filter(has_non_null_key(_KEYS))

        def merge_changes(target_df: DataFrame) -> DataFrame:
            matched_df = semi_join(
                target_df.filter(col(_VERSION).isNotNull()), changes_df, _KEYS
            )
            latest_df = latest_per_key(
                matched_df.unionByName(changes_df), _KEYS, _VERSION
            )
            return anti_join(target_df, changes_df, _KEYS).unionByName(latest_df)

        self.table.rewrite(merge_changes, changes_df)

    def result(self) -> DataFrame:
        return self.table.read().filter(~is_true(_DELETED)).drop(_DELETED)
