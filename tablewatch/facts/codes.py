"""Source system codes and their report labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tablewatch.functions.keys import unknown_member_key

# Only this company's departments are part of the reporting hierarchy.
HIERARCHY_COMPANY = "1000"

# Vouchers and tax.
VENDOR_VOUCHER_PREFIX = "K-"
ORIGINAL_VOUCHER_VERSION = 1
UNTAXED_CODE = "Ingen moms"
TAX_BASE_RELATIONSHIP = 2
UNTAGGED = (0, -1)

# Hour bookings and workers.
ABSENCE_PROJECTS = ("P000001", "P999998")
CHARGEABLE = "FAK"
PERSON_RESOURCE_TABLE = 11989
EMPLOYMENT_ZONE = "Europe/Warsaw"

# Ledger postings of hours: cost, work in progress and never-ledger; eliminations and their reversals.
HOUR_TRANS_TYPE = 2
COST_POSTING_TYPES = (121, 123, 134)
ELIMINATION_ORIGINS = (57, 58)

# Sale statuses and funding types.
OPEN_STATUSES = (2, 3)
INVOICED_STATUSES = (4, 5, 6)
ADJUSTED_STATUS = 9
BILLABLE_FUNDING = (0, 2)
ON_HOLD_FUNDING = 3

# Invoice status labels.
PARTLY_INVOICED = "PartiallyInvoiced"
PARTLY_INVOICED_ON_HOLD = "PartiallyInvoicedWithOnhold"
FULLY_INVOICED = "Fuldt ud faktureret"
FULLY_INVOICED_ON_HOLD = "FullyInvoicedWithOnhold"
BILLABLE = "Fakturerbar"
ADJUSTED = "Reguleret"
NOT_BILLABLE = "Kan ikke faktureres"


def flag_label(
    flag_col: str, true_label: str = "Ja", false_label: str = "Nej"
) -> Column:
    """Map a 0/1 flag to its report label, treating null as false."""
    return when(col(flag_col) == 1, true_label).otherwise(false_label)


def hierarchy_key(department_key: Column) -> Column:
    """Return ``department_key``, or the unknown member key for companies outside the reporting hierarchy."""
    unknown_if_other_company = when(
        col("company") != HIERARCHY_COMPANY, unknown_member_key()
    )
    return unknown_if_other_company.otherwise(department_key).alias("hierarchy_key")


def is_project_work() -> Column:
    """True for hours booked on a project that is not an absence project."""
    return ~col("project_id").isin(*ABSENCE_PROJECTS)


def is_chargeable() -> Column:
    """True for hours that are chargeable to a customer."""
    return col("line_property") == CHARGEABLE
