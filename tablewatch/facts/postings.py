"""The ledger posting fact table.

Posting lines are by far the largest table, so vendor vouchers are resolved on the entries and tax is pre-aggregated,
and the lines are shuffled only for those two joins. For the same reason, surrogate keys that depend only on an entry
or a dimension are hashed before the join rather than per line. The hashes dominate the row size, so if another
shuffle is needed, shuffle the output of ``join_posting_sources`` and select ``posting_fact_columns`` afterwards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tablewatch.facts import codes
from tablewatch.facts.tax import aggregate_tax_by_line
from tablewatch.facts.vendors import with_vendor_voucher
from tablewatch.functions import ColumnOrName
from tablewatch.functions.keys import (
    surrogate_key_columns,
    coalesce_unknown,
    surrogate_key,
)
from tablewatch.operators.history import (
    filter_current,
    drop_retired,
    join_versions,
    get_current_with_tombstones,
    filter_record_type,
)
from tablewatch.operators.joins import JoinOrigins, flag_matches, lookup
from tablewatch.sources import Source

_NO_TAG = -1
_TAX_CODES = ("tax_code", "tax_direction", "tax_group", "item_group")
_TAX_VALUES = ("tax_amount", "tax_in_cost", "tax_value", "tax_currency")


def join_current_entries(lines: DataFrame, journal_entries: DataFrame) -> DataFrame:
    """Add the company and accounting date from each line's current journal entry, dropping unmatched lines."""
    entries = filter_current(journal_entries).select(
        col("rec_id").alias("entry_id"), "company", "accounting_date"
    )
    return lookup(lines, entries, ["entry_id"], "inner")


def get_entry_versions(journal_entries: DataFrame) -> DataFrame:
    """Prepare journal entries for ``join_versions``, using the column names expected on posting lines."""
    return get_current_with_tombstones(
        journal_entries.withColumnRenamed("rec_id", "entry_id"),
        ["entry_id"],
        "company",
        "voucher",
        "journal_number",
        "journal_category",
        "period_type",
        "accounting_date",
        "document_date",
        "created_by",
        to_date("created_at").alias("posting_date"),
    )


def get_dimension_versions(master_data: DataFrame) -> DataFrame:
    """Prepare each dimension's department, cost center and project for ``join_versions``."""
    dimensions = filter_record_type(master_data, "dimension").withColumn(
        "dimension_id", col("rec_id")
    )
    return get_current_with_tombstones(
        dimensions, ["dimension_id"], "department", "cost_center", "project_id"
    )


def with_entry_and_dimension(
    lines: DataFrame,
    entries: DataFrame,
    dimensions: DataFrame,
    base_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the columns from ``get_entry_versions`` and ``get_dimension_versions``, with defaults for missing codes.

    Lines with no matching entry or dimension are kept; lines whose entry or dimension was deleted are dropped.
    If the three inputs have upstream joins, pass the corresponding pre-join DataFrames as ``base_dfs``.
    """
    base_lines, base_entries, base_dimensions = base_dfs or (lines, entries, dimensions)
    lines = join_versions(
        lines,
        entries,
        ["entry_id"],
        JoinOrigins(["entry_id"], base_lines, base_entries),
    )
    lines = join_versions(
        lines,
        dimensions,
        ["dimension_id"],
        JoinOrigins(["dimension_id"], base_lines, base_dimensions),
    )
    return drop_retired(lines).withColumns(
        {
            "fin_tag": when(col("fin_tag").isin(*codes.UNTAGGED), _NO_TAG).otherwise(
                col("fin_tag")
            ),
            "department": coalesce_unknown("department"),
            "cost_center": coalesce_unknown("cost_center"),
        }
    )


def posting_fact(source: Source) -> DataFrame:
    """Enrich current lines with entry, dimension, original vendor voucher, tax totals and surrogate keys."""
    # Lines with no matching entry or dimension have no precomputed keys, so derive them from the null attributes.
    keys = {
        name: coalesce(name, key)
        for name, key in (_entry_keys() | _dimension_keys()).items()
    }
    return join_posting_sources(source).select(*_fact_columns(keys))


def join_posting_sources(source: Source) -> DataFrame:
    """Join the source tables of the posting fact to produce the input for its output columns."""
    master_data = source("master_data")
    base_dfs = (
        filter_current(source("ledger_lines")),
        get_entry_versions(source("journal_entries")),
        get_dimension_versions(master_data),
    )
    lines, entries, dimensions = base_dfs
    entries = with_vendor_voucher(entries, source("vendor_vouchers"))
    dimensions = flag_matches(
        dimensions, filter_current(master_data, "project"), ["project_id"], "is_project"
    )
    base_tax = (
        aggregate_tax_by_line(source("tax_records"))
        .filter(col("relationship") == codes.TAX_BASE_RELATIONSHIP)
        .select(col("line_id").alias("rec_id"), *_TAX_CODES, *_TAX_VALUES)
    )

    entries = entries.withColumns(_entry_keys())
    dimensions = dimensions.withColumns(_dimension_keys())
    return with_entry_and_dimension(
        lookup(lines, base_tax, ["rec_id"]), entries, dimensions, base_dfs
    )


def posting_fact_columns() -> list[ColumnOrName]:
    """Return the fact columns for ``join_posting_sources``. All keys are recomputed, so none need to be shuffled."""
    return _fact_columns(_entry_keys() | _dimension_keys())


def _entry_keys() -> dict[str, Column]:
    return {
        "journal_category_key": surrogate_key("journal_category"),
        "period_type_key": surrogate_key("period_type"),
        "company_key": surrogate_key("company"),
        "vendor_key": surrogate_key(
            coalesce_unknown("vendor_voucher"), "vendor_company"
        ),
    }


def _dimension_keys() -> dict[str, Column]:
    return {
        "department_key": surrogate_key(coalesce_unknown("department")),
        "cost_center_key": surrogate_key(coalesce_unknown("cost_center")),
        "project_key": surrogate_key(when(col("is_project"), col("project_id"))),
    }


def _fact_columns(keys: Mapping[str, Column]) -> list[ColumnOrName]:
    aliased_keys = {name: key.alias(name) for name, key in keys.items()}
    untagged_key = when(
        col("fin_tag") == _NO_TAG, surrogate_key(lit(_NO_TAG), lit(None))
    )
    return [
        untagged_key.otherwise(surrogate_key("fin_tag", "company")).alias(
            "fin_tag_key"
        ),
        *surrogate_key_columns("main_account", "currency", "posting_type"),
        aliased_keys["journal_category_key"],
        aliased_keys["period_type_key"],
        aliased_keys["department_key"],
        aliased_keys["cost_center_key"],
        aliased_keys["project_key"],
        aliased_keys["company_key"],
        *surrogate_key_columns(*_TAX_CODES),
        codes.hierarchy_key(keys["department_key"]),
        surrogate_key("main_account").alias("sum_account_key"),
        aliased_keys["vendor_key"],
        "accounting_date",
        "rec_id",
        "ledger_account",
        "amount",
        "currency_amount",
        "line_text",
        "is_credit",
        codes.flag_label("is_credit", "Kredit", "Debet").alias("credit_text"),
        "is_correction",
        codes.flag_label("is_correction").alias("correction_text"),
        "created_by",
        "journal_number",
        "voucher",
        "company",
        "deep_link",
        "source_entry",
        *_TAX_VALUES,
        "posting_date",
        "document_date",
    ]
