"""A reporting dataset of partitioned fact tables and their per-partition totals, with partition-level refresh.

Refresh types:
    full         overwrite a partition's rows from the source and recompute its totals
    dataOnly     overwrite its rows without recomputing its totals
    calculate    recompute its totals from its stored rows
    clearValues  clear its rows and totals
    automatic    like full, but only for partitions with stale rows or totals

Commit modes:
    transactional  commit the request atomically across all tables
    partialBatch   commit the partitions that succeed and report errors for the rest
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from tablewatch.concurrency import run_in_parallel
from tablewatch.errors import format_error
from tablewatch.functions import ColumnOrName
from tablewatch.operators.stacking import union_by_name
from tablewatch.refresh import status
from tablewatch.sources.stored import FileSet, VersionLog
from tablewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARTITION_COLUMN = "partition_name"

FULL = "full"
DATA_ONLY = "dataOnly"
CALCULATE = "calculate"
CLEAR_VALUES = "clearValues"
AUTOMATIC = "automatic"
TRANSACTIONAL = "transactional"
PARTIAL_BATCH = "partialBatch"

_FINGERPRINT_COLUMN = "fingerprint"


@dataclass(frozen=True)
class PartitionedFact:
    """A fact table definition: source ``values`` with a ``partition_name``, aggregates and a partition name pattern.

    ``around`` returns a predicate on stored columns that matches every row of the given partition. Unlike a filter
    on the derived partition name, it can be pushed down to the scan. ``columns`` is an optional projection of
    ``values``. It is applied at write time so that wide columns, such as hashed keys, are never shuffled.
    """

    values: DataFrame
    totals: Sequence[Column]
    name_pattern: str
    around: Callable[[str], Column]
    columns: Sequence[ColumnOrName] = ()

    @property
    def rows(self) -> DataFrame:
        return self.rows_of(None)

    def rows_of(self, names: Collection[str] | None) -> DataFrame:
        source_df = self.values_of(names)
        return source_df.select(*self.columns) if self.columns else source_df

    def values_of(self, names: Collection[str] | None) -> DataFrame:
        if names is None:
            return self.values
        return self.values.filter(
            reduce(or_, map(self.around, sorted(names)))
            & col(PARTITION_COLUMN).isin(*names)
        )

    def totals_of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(PARTITION_COLUMN).agg(*self.totals, _fingerprint(df.columns))


@dataclass(frozen=True)
class RefreshRequest:
    """The partitions to refresh, keyed by table. An empty collection refreshes the entire table."""

    partitions: Mapping[str, Collection[str]]
    refresh_type: str = FULL
    commit_mode: str = TRANSACTIONAL

    def __post_init__(self):
        if not self.partitions:
            raise ValueError("a refresh request must name at least one table")
        if self.refresh_type not in (
            FULL,
            DATA_ONLY,
            CALCULATE,
            CLEAR_VALUES,
            AUTOMATIC,
        ):
            raise ValueError(f"unknown refresh type {self.refresh_type!r}")
        if self.commit_mode not in (TRANSACTIONAL, PARTIAL_BATCH):
            raise ValueError(f"unknown commit mode {self.commit_mode!r}")


@dataclass
class Result:
    """The outcome of a refresh request: the refreshed partitions by table, and any errors."""

    refreshed: dict[str, set[str]] = field(default_factory=dict)
    errors: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return not self.errors


class Dataset:
    """A versioned dataset. Rows and totals are stored separately and committed atomically through one version file."""

    def __init__(
        self, warehouse: Warehouse, name: str, facts: Mapping[str, PartitionedFact]
    ):
        self.name = name
        self._spark = warehouse.spark
        self._root = warehouse.path("datasets", name)
        self._facts = facts
        self._versions = VersionLog(self._spark, self._root)

    def files(self, table: str) -> FileSet:
        return self._stored(self._versions.latest()[1], table)[0]

    def rows(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self.files(table).only(partitions).read(self._spark)

    def all_rows(self, results: Sequence[Result] = ()) -> DataFrame:
        """Union all stored tables, adding ``fact_name`` and a ``refreshed`` flag for the partitions in ``results``."""

        def read_with_metadata(table: str) -> DataFrame:
            refreshed = [
                name for result in results for name in result.refreshed.get(table, ())
            ]
            metadata_columns = {
                "fact_name": lit(table),
                "refreshed": col(PARTITION_COLUMN).isin(refreshed),
            }
            return self.rows(table).withColumns(metadata_columns)

        return union_by_name(map(read_with_metadata, self._facts))

    def totals(self, table: str) -> DataFrame:
        return (
            self._stored(self._versions.latest()[1], table)[1]
            .read(self._spark)
            .drop(_FINGERPRINT_COLUMN)
        )

    def recount(self, table: str) -> DataFrame:
        """Recompute totals from the stored rows. The stored totals may be stale after a ``dataOnly`` refresh."""
        return self._facts[table].totals_of(self.rows(table)).drop(_FINGERPRINT_COLUMN)

    def refresh_if_idle(
        self, request: RefreshRequest, activity_events: DataFrame
    ) -> Result:
        """Refresh the dataset unless the activity events show that a refresh is running or refreshes are disabled."""
        decision = status.get_dataset_decision(activity_events, self.name)
        if decision == status.GO:
            return self.refresh(request)
        log.warning("%s: %s was not started: %s", self.name, request, decision)
        return Result(errors=[f"{self.name}: {decision}"])

    def refresh(self, request: RefreshRequest) -> Result:
        """Apply a refresh request without rewriting the files of unaffected partitions.

        If a transactional request fails during the rebuild, nothing is committed and the exception propagates.
        """
        valid_partitions, errors = self._valid_part(request)
        result = Result(errors=errors)
        if valid_partitions and request.commit_mode == PARTIAL_BATCH:
            self._commit_what_works(valid_partitions, request.refresh_type, result)
        elif not errors:
            self._commit(valid_partitions, request.refresh_type, result)
        log.log(
            logging.INFO if result.succeeded else logging.WARNING,
            "%s: %s gave %s",
            self.name,
            request,
            result,
        )
        return result

    def _valid_part(
        self, request: RefreshRequest
    ) -> tuple[dict[str, list[str]], list[str]]:
        valid_partitions, errors = {}, []
        for table, names in request.partitions.items():
            if table not in self._facts:
                errors.append(f"{self.name} has no table {table!r}")
                continue
            valid_names = [
                name
                for name in names
                if re.fullmatch(self._facts[table].name_pattern, name)
            ]
            errors += [
                f"{table} cannot have a partition {name!r}"
                for name in names
                if name not in valid_names
            ]
            if valid_names or not names:
                valid_partitions[table] = valid_names
        return valid_partitions, errors

    def _commit_what_works(
        self, partitions: Mapping[str, list[str]], refresh_type: str, result: Result
    ) -> None:
        """Commit all partitions in one batch. If that fails, retry each one individually and record any errors."""
        retry_batches = [
            {table: [name]} for table, names in partitions.items() for name in names
        ]
        retry_batches += [
            {table: []} for table, names in partitions.items() if not names
        ]
        try:
            self._commit(partitions, refresh_type, result)
        except Exception as error:
            if len(retry_batches) == 1:
                result.errors.append(f"{partitions}: {format_error(error)}")
                return
            for batch in retry_batches:
                self._commit_what_works(batch, refresh_type, result)

    def _commit(
        self, partitions: Mapping[str, list[str]], refresh_type: str, result: Result
    ) -> None:
        """Rebuild the partitions, commit them atomically, and record the refreshed partitions in ``result``."""
        version, state = self._versions.latest()

        def rebuild_table(table: str) -> tuple[set[str], dict]:
            return self._rebuild(
                state, table, set(partitions[table]) or None, refresh_type
            )

        rebuilt = dict(
            zip(partitions, run_in_parallel(self._spark, rebuild_table, partitions))
        )
        self._versions.publish(
            version + 1,
            state | {table: metadata for table, (_, metadata) in rebuilt.items()},
        )
        for table, (names, _) in rebuilt.items():
            result.refreshed.setdefault(table, set()).update(names)

    def _rebuild(
        self, state: dict, table: str, names: set[str] | None, refresh_type: str
    ) -> tuple[set[str], dict]:
        """Write new files for the given partitions of a table, or for all partitions if ``names`` is ``None``."""
        fact = self._facts[table]
        data_files, totals_files = self._stored(state, table)
        # Partitions whose rows were overwritten after their totals and fingerprint were last stored.
        stale_totals = set(state.get(table, {}).get("uncounted", ()))
        if refresh_type == AUTOMATIC and table in state:
            names = self._out_of_date(fact, totals_files, names) | (
                stale_totals & names if names else stale_totals
            )
            if not names:
                return names, state[table]
        partition_filter = (
            lit(True) if names is None else col(PARTITION_COLUMN).isin(*names)
        )
        previous_partitions = data_files.partitions

        if refresh_type != CALCULATE:
            retained_files = data_files.minus(data_files.only(names))
            data_files = (
                retained_files
                if retained_files.paths
                else FileSet(data_files.root, fact.rows.schema)
            )
        if refresh_type not in (CALCULATE, CLEAR_VALUES):
            data_files = data_files.plus(
                FileSet.write(
                    fact.values_of(names),
                    data_files.root,
                    PARTITION_COLUMN,
                    columns=fact.columns,
                )
            )
        if refresh_type != DATA_ONLY:
            new_totals_df = fact.totals_of(data_files.only(names).read(self._spark))
            totals_files = FileSet.write(
                union_by_name(
                    [
                        new_totals_df,
                        totals_files.read(self._spark).filter(~partition_filter),
                    ]
                ),
                totals_files.root,
            )
        refreshed = names or previous_partitions | data_files.partitions
        stale_totals = (
            stale_totals | refreshed
            if refresh_type == DATA_ONLY
            else stale_totals - (names or stale_totals)
        )
        return refreshed, {
            "rows": data_files.to_json(),
            "totals": totals_files.to_json(),
            "uncounted": sorted(stale_totals),
        }

    def _out_of_date(
        self, fact: PartitionedFact, totals_files: FileSet, names: set[str] | None
    ) -> set[str]:
        """Return the partitions whose source and stored fingerprints differ, without scanning the stored rows."""
        totals_dfs = [
            fact.totals_of(fact.rows_of(names)),
            totals_files.read(self._spark),
        ]
        fingerprints_df = union_by_name(
            df.select(PARTITION_COLUMN, _FINGERPRINT_COLUMN) for df in totals_dfs
        )
        if names is not None:
            fingerprints_df = fingerprints_df.filter(col(PARTITION_COLUMN).isin(*names))
        mismatched_df = (
            fingerprints_df.groupBy(PARTITION_COLUMN, _FINGERPRINT_COLUMN)
            .count()
            .filter(col("count") < len(totals_dfs))
        )
        return {name for (name,) in mismatched_df.select(PARTITION_COLUMN).collect()}

    def _stored(self, state: dict, table: str) -> tuple[FileSet, FileSet]:
        rows_root = f"{self._root}/{table}/rows"
        totals_root = f"{self._root}/{table}/totals"
        if metadata := state.get(table):
            return FileSet.from_json(rows_root, metadata["rows"]), FileSet.from_json(
                totals_root, metadata["totals"]
            )
        fact = self._facts[table]
        return FileSet(rows_root, fact.rows.schema), FileSet(
            totals_root, fact.totals_of(fact.rows).schema
        )


def _fingerprint(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate from the row count and two sums of 64-bit row hashes.

    A row-level comparison would shuffle the entire fact table twice and cost more than rebuilding it.
    Spark's hash functions skip nulls, so each value is followed by a null indicator.
    """
    hash_inputs = [
        expr for name in sorted(columns) for expr in (col(name), col(name).isNull())
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return concat_ws(":", count("*"), *hash_sums).alias(_FINGERPRINT_COLUMN)
