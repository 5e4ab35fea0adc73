"""Invoice status classification for sales of hours."""

from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, bool_or, col, explode, when

from tablewatch.facts import codes
from tablewatch.operators.history import filter_current
from tablewatch.operators.joins import flag_matches, lookup, semi_join

_SALE_KEYS = ("rec_id", "trans_id", "company")


class _SaleState(IntFlag):
    """State flags for a sale row. One id can have multiple current rows in different states."""

    INVOICED = 1
    ON_HOLD = 2
    BILLABLE = 4
    ADJUSTED = 8


def classify_invoice_statuses(
    hour_details: DataFrame, hour_trans: DataFrame, master_data: DataFrame
) -> DataFrame:
    """Return one row per sale and status: partially or fully invoiced (each possibly on hold), billable or adjusted.

    States are aggregated per sale and per record id, so duplicate ids never cause fan-out.
    """
    sales = _sale_states(
        hour_details, _invoiceable_transactions(hour_trans, master_data)
    )
    record_states = sales.groupBy("rec_id").agg(bit_or("own").alias("record"))
    is_on_hold = _has_state("record", _SaleState.ON_HOLD)
    is_partial = _has_state("record", _SaleState.BILLABLE)
    invoiced_label = (
        when(is_partial & is_on_hold, codes.PARTLY_INVOICED_ON_HOLD)
        .when(is_partial, codes.PARTLY_INVOICED)
        .when(is_on_hold, codes.FULLY_INVOICED_ON_HOLD)
        .otherwise(codes.FULLY_INVOICED)
    )
    labels = array(
        when(_has_state("own", _SaleState.INVOICED), invoiced_label),
        when(
            _has_state("own", _SaleState.BILLABLE)
            & ~_has_state("record", _SaleState.INVOICED),
            codes.BILLABLE,
        ),
        when(_has_state("own", _SaleState.ADJUSTED), codes.ADJUSTED),
    )
    return (
        lookup(sales, record_states, ["rec_id"])
        .select(*_SALE_KEYS, explode(labels).alias("invoice_status"))
        .filter(col("invoice_status").isNotNull())
    )


def _has_state(bitmask_col: str, state: _SaleState) -> Column:
    return col(bitmask_col).bitwiseAND(state.value) != 0


def _invoiceable_transactions(
    hour_trans: DataFrame, master_data: DataFrame
) -> DataFrame:
    """Return each ``trans_id`` that is invoiceable in any company, flagging those invoiceable in their own."""
    properties = filter_current(master_data, "line_property").filter(
        col("to_be_invoiced") == 1
    )
    hours = semi_join(filter_current(hour_trans), properties, ["line_property"])
    hours = flag_matches(
        hours, properties, ["line_property", "company"], "in_own_company"
    )
    return hours.groupBy("trans_id").agg(
        bool_or("in_own_company").alias("in_own_company")
    )


def _sale_states(hour_details: DataFrame, invoiceable_trans: DataFrame) -> DataFrame:
    status = col("trans_status")
    funding = col("funding_type")
    in_own_company = col("in_own_company")
    is_invoiced = status.isin(*codes.INVOICED_STATUSES)
    conditions = {
        _SaleState.INVOICED: is_invoiced & in_own_company,
        _SaleState.ON_HOLD: is_invoiced
        & in_own_company.isNotNull()
        & (funding == codes.ON_HOLD_FUNDING),
        _SaleState.BILLABLE: status.isin(*codes.OPEN_STATUSES)
        & funding.isin(*codes.BILLABLE_FUNDING),
        _SaleState.ADJUSTED: status == codes.ADJUSTED_STATUS,
    }
    bitmask = sum(
        when(condition, state.value).otherwise(0)
        for state, condition in conditions.items()
    )
    sales = filter_current(hour_details, "sale").filter(
        status.isin(
            *codes.OPEN_STATUSES, *codes.INVOICED_STATUSES, codes.ADJUSTED_STATUS
        )
    )
    return (
        lookup(sales, invoiceable_trans, ["trans_id"])
        .groupBy(*_SALE_KEYS)
        .agg(bit_or(bitmask).alias("own"))
    )
