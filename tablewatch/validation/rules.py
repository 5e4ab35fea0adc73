"""User-defined data quality rules loaded from JSON; ``finance_rules.json`` is both the default and an example.

A rule specifies a ``table``, a Spark SQL ``condition`` that is true for violating rows, and the ``expected``
number of violations. Conditions can reference the table's columns and the run timestamp ``as_of``. An optional
``lookup`` adds a flag indicating whether another table has a matching row on the given join keys.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from tablewatch.functions.clock import timestamp_ntz_lit
from tablewatch.operators.joins import flag_matches
from tablewatch.operators.stacking import union_by_name
from tablewatch.sources import Source


@dataclass(frozen=True)
class Lookup:
    flag: str
    table: str
    on: Mapping[str, str]


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    condition: str
    expected: int = 0
    lookup: Lookup | None = None


def read_rules(path: str | None = None) -> list[Rule]:
    """Read rules from a JSON file, defaulting to the bundled finance rules."""
    rules_file = (
        Path(path) if path else resources.files(__package__) / "finance_rules.json"
    )
    return [
        Rule(
            **rule | {"lookup": Lookup(**rule["lookup"]) if "lookup" in rule else None}
        )
        for rule in json.loads(rules_file.read_text(encoding="utf-8"))
    ]


def evaluate_rules(source: Source, rules: Sequence[Rule], as_of: datetime) -> DataFrame:
    """Return one row per rule with its violation count. All rules for a table are evaluated in a single scan."""
    tables = dict.fromkeys(rule.table for rule in rules)
    return union_by_name(
        _evaluate_table(
            source, table, [rule for rule in rules if rule.table == table], as_of
        )
        for table in tables
    )


def _evaluate_table(
    source: Source, table: str, rules: Sequence[Rule], as_of: datetime
) -> DataFrame:
    df = source(table).withColumn("as_of", timestamp_ntz_lit(as_of))
    applied_lookups = []
    for lookup in (rule.lookup for rule in rules if rule.lookup):
        if lookup in applied_lookups:
            continue
        if lookup.flag in df.columns:
            raise ValueError(
                f"the lookup flag {lookup.flag!r} is already a column or another flag of {table}"
            )
        lookup_df = source(lookup.table).select(
            *[col(right).alias(left) for left, right in lookup.on.items()]
        )
        df = flag_matches(df, lookup_df, list(lookup.on), lookup.flag)
        applied_lookups.append(lookup)
    return df.agg(array(*map(_rule_result_agg, rules)).alias("results")).select(
        inline("results")
    )


def _rule_result_agg(rule: Rule) -> Column:
    violations = count_if(expr(rule.condition))
    return struct(
        lit(rule.name).alias("rule_name"),
        lit(rule.table).alias("table_name"),
        count("*").alias("rows_checked"),
        violations.alias("violations"),
        lit(rule.expected).cast("bigint").alias("expected"),
        (violations == rule.expected).alias("passed"),
    )
