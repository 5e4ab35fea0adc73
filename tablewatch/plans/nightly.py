"""End-to-end nightly pipeline that resumes from the failed stage when restarted.

    history   merge the source ledger export into the SCD Type 2 ledger table
    load      incrementally load registered tables up to their new watermarks
    snapshot  copy the history tables to the bronze folder for the run date
    gate      validate the copies' row counts and checksums against their sources
    facts     build the posting and hours facts from the validated copies and write the changed partitions

Stages exchange data only through persisted tables, and each is safe to rerun.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from tablewatch.bronze.copying import copy_tables
from tablewatch.bronze.store import BronzeStore
from tablewatch.errors import JobFailed, format_error
from tablewatch.loads import incremental
from tablewatch.loads.registry import Registry
from tablewatch.loads.versioning import merge_scd2_snapshot, open_ledger_history
from tablewatch.logs.statuses import FAILED, SUCCESS
from tablewatch.operators.merge import get_latest_active_records
from tablewatch.refresh import finance
from tablewatch.refresh.dataset import AUTOMATIC, Dataset, RefreshRequest
from tablewatch.sources import Source
from tablewatch.sources.frames import create_local_df
from tablewatch.sources.schemas import AMOUNT_COLUMNS, HISTORY_TABLES
from tablewatch.sources.stored import VersionLog
from tablewatch.sources.warehouse import Warehouse
from tablewatch.validation.gates import check_row_counts, check_sums

log = logging.getLogger(__name__)

STOPPED = "Stopped"

_REPORT_SCHEMA = "run_id string, step int, stage string, table_name string, status string, row_count bigint, detail string"


class RunStoppedError(JobFailed):
    """Raised when a stage detects a failure that must stop the nightly run."""


def _make_report_row(
    table_name: str | None,
    status: str,
    row_count: int | None = None,
    detail: str | None = None,
) -> dict:
    return {
        "table_name": table_name,
        "status": status,
        "row_count": row_count,
        "detail": detail,
    }


class NightlyRun:
    """A nightly pipeline run that checkpoints completed stage results in a journal keyed by ``run_id``.

    A resumed run reuses its original ``as_of``, and therefore its bronze folder, even on a later day.
    """

    def __init__(
        self, warehouse: Warehouse, source: Source, run_id: str, as_of: datetime
    ):
        self._warehouse = warehouse
        self._source = source
        self._run_id = run_id
        self._journal = VersionLog(warehouse.spark, warehouse.path("runs", run_id))
        _, state = self._journal.latest()
        self._as_of = datetime.fromisoformat(state["as_of"]) if state else as_of
        self._bronze = BronzeStore(warehouse)
        self._copies = self._bronze.source(self._as_of.date())
        self._ledger = open_ledger_history(warehouse, source("ledger_lines"))

    def run(self) -> None:
        """Run all pending stages. If a stage fails, record the error in the journal and re-raise it."""
        stages: dict[str, Callable[[], list[dict]]] = {
            "history": self._history,
            "load": self._load,
            "snapshot": self._snapshot,
            "gate": self._gate,
            "facts": self._facts,
        }
        for name, stage in stages.items():
            version, state = self._journal.latest()
            finished = state.get("finished", {})
            if name in finished:
                log.info("%s: %s has finished already", self._run_id, name)
                continue
            try:
                stage_results = stage()
            except Exception as error:
                if name == "gate" and isinstance(error, RunStoppedError):
                    # The same snapshot would fail validation again, so force a new one on retry.
                    del finished["snapshot"]
                self._record(
                    version + 1,
                    finished,
                    stopped={
                        name: [
                            _make_report_row(None, STOPPED, detail=format_error(error))
                        ]
                    },
                )
                raise
            self._record(version + 1, finished | {name: stage_results}, stopped={})

    def require_loads(self) -> None:
        """Raise if any table failed to load in this run. Its watermark is unchanged, so the next run retries it."""
        loads = self._journal.latest()[1].get("finished", {}).get("load", [])
        if failed_tables := [
            str(load["table_name"])
            for load in loads
            if load["status"] == incremental.FAILED
        ]:
            raise RunStoppedError(f"could not load {', '.join(failed_tables)}")

    def report(self) -> DataFrame:
        """Return one row per completed stage and table, plus one for the failed stage, if any."""
        _, state = self._journal.latest()
        stages = state.get("finished", {}) | state.get("stopped", {})
        rows = [
            {"run_id": self._run_id, "step": step, "stage": name, **result}
            for step, (name, stage_results) in enumerate(stages.items(), start=1)
            for result in stage_results
        ]
        return create_local_df(self._warehouse.spark, rows, _REPORT_SCHEMA)

    def _record(self, version: int, finished: dict, stopped: dict) -> None:
        self._journal.publish(
            version,
            {
                "as_of": self._as_of.isoformat(),
                "finished": finished,
                "stopped": stopped,
            },
        )

    def _history_table(self, name: str) -> DataFrame:
        return self._ledger.read() if name == "ledger_lines" else self._source(name)

    def _history(self) -> list[dict]:
        active_df = get_latest_active_records(
            self._source("ledger_export"),
            ["rec_id"],
            "row_version",
            "is_deleted",
            wide=True,
        )
        merge_scd2_snapshot(self._ledger, active_df, self._as_of)
        return [_make_report_row("ledger_lines", SUCCESS, self._ledger.read().count())]

    def _load(self) -> list[dict]:
        """Load registered tables. Failures do not block the facts, which need deleted and late rows the targets lack."""
        registry = Registry(self._warehouse, self._source("table_config"))
        loads = incremental.load_registered(
            self._warehouse,
            registry,
            self._history_table,
            "erp",
            self._as_of,
            run_id=self._run_id,
        ).collect()
        return [
            _make_report_row(
                load.source_table, load.outcome, load.target_rows, load.error_message
            )
            for load in loads
        ]

    def _snapshot(self) -> list[dict]:
        tables = list(HISTORY_TABLES)
        snapshot_date = self._as_of.date()
        copy_results = copy_tables(
            self._history_table,
            self._bronze,
            tables,
            snapshot_date,
            self._run_id,
            self._as_of,
        ).collect()
        if failed_tables := [
            result.table_name for result in copy_results if result.status == FAILED
        ]:
            raise RunStoppedError(f"could not copy {', '.join(failed_tables)}")
        return [
            _make_report_row(result.table_name, result.status, result.rows_copied)
            for result in copy_results
        ]

    def _gate(self) -> list[dict]:
        check_args = self._warehouse, self._history_table, self._copies
        count_result = check_row_counts(
            *check_args, list(HISTORY_TABLES), self._run_id, self._as_of
        )
        sum_result = check_sums(*check_args, AMOUNT_COLUMNS, self._run_id, self._as_of)
        if failures := count_result.failures + sum_result.failures:
            raise RunStoppedError(
                f"the copies differ from their sources: {', '.join(failures)}"
            )
        return [
            _make_report_row(check.table_name, check.status, check.bronze_rows)
            for check in count_result.report.collect()
        ]

    def _facts(self) -> list[dict]:
        facts = {
            name: finance.build_fact(cache(self._copies), name)
            for name in finance.FACTS
        }
        dataset = Dataset(self._warehouse, finance.DATASET, facts)
        result = dataset.refresh_if_idle(
            RefreshRequest(dict.fromkeys(facts, ()), AUTOMATIC),
            self._source("activity_events"),
        )
        if not result.succeeded:
            raise RunStoppedError("; ".join(result.errors))
        return [
            _make_report_row(
                table,
                SUCCESS,
                dataset.rows(table, partitions).count(),
                " ".join(sorted(partitions)),
            )
            for table, partitions in result.refreshed.items()
        ]
