"""Reference DuckDB SQL for each job's output with default arguments. The tests verify the jobs against it."""

from collections.abc import Callable
from importlib import resources


def read_job_sql(job: Callable, *, partial: bool = False) -> str | None:
    """Return the contents of ``sql/<job>.sql`` in the job's package, or ``None`` if it does not exist.

    A job with columns that SQL cannot reproduce, such as durations, instead has a ``<job>.partial.sql`` covering
    its remaining columns. That file is returned only if ``partial`` is true.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_dir = resources.files(package) / "sql"
    for suffix in (".sql", ".partial.sql") if partial else (".sql",):
        path = sql_dir / f"{job.__name__}{suffix}"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None
