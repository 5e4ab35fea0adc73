"""Text spans: arrays of (kind, start, end) with zero-based code point offsets and an exclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    concat,
    concat_ws,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tablewatch.functions import ColumnOrName
from tablewatch.llm.columns import text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def span(kind: Column, start: Column, end: Column) -> Column:
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds``. Unlisted kinds sort after listed ones."""

    def with_sort_key(s: Column) -> Column:
        rank = array_position(array(*map(lit, kinds), s["kind"]), s["kind"])
        return struct(s["start"].alias("start"), rank.alias("rank"), s.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def filter_by_kind(spans: ColumnOrName, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span in the text with ``[kind]``. Spans must be sorted; overlapping spans are merged."""
    text = text_or_empty(text)

    def redact_span(acc: Column, s: Column) -> Column:
        prefix = substring(text, acc["end"] + 1, s["start"] - acc["end"])
        segment = when(
            s["start"] >= acc["end"], concat(prefix, lit("["), s["kind"], lit("]"))
        )
        return struct(
            concat_ws("", acc["text"], segment).alias("text"),
            greatest(acc["end"], s["end"]).alias("end"),
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )
