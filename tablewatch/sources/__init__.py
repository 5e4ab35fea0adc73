"""Table sources and storage: Parquet directories, SQL databases and the warehouse."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

# A callable that resolves a table name to a DataFrame and raises if the table does not exist.
Source = Callable[[str], DataFrame]


class UnknownTableError(LookupError):
    """Raised when a table does not exist in the source."""


class UnknownColumnError(LookupError):
    """Raised when a column does not exist in the table."""


def override_tables(source: Source, **tables: DataFrame) -> Source:
    """Return a source that looks up names in ``tables`` first and falls back to ``source``."""
    return lambda name: tables[name] if name in tables else source(name)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``UnknownColumnError`` if any of ``columns`` is missing from ``df``. Names must match exactly."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise UnknownColumnError(
            f"unknown columns {missing}; the table has {df.columns}"
        )
