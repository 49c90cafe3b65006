"""Timesheet business rules, defined as eight checks and as a suite of ten expectations.

The two layers treat nulls differently, so their failure counts differ. A check reports only definite violations,
so rows with missing operands pass. An expectation requires a row to be confirmed valid, so those rows fail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from tallyproof.functions.dates import parse_iso_date
from tallyproof.operators.checks import (
    AtLeast,
    Check,
    ForeignKey,
    InRange,
    InSequence,
    NoDuplicates,
    OneOf,
    Reconciles,
    Required,
)
from tallyproof.operators.expectations import Between, InSet, NotNull, Suite, Unique
from tallyproof.operators.lookup import Lookup
from tallyproof.timesheets.tables import MEASURES

# Payroll limits: the minimum wage, the weekly cap on hours, and the rounding tolerance for pay.
MINIMUM_WAGE = 7.25
MAX_HOURS = 40.0
PAY_TOLERANCE = 0.02
# The states of the approval workflow.
PAY_STATUSES = ("Approved", "Pending", "Rejected", "Processing")
# Minimum pass rate for threshold-based expectations. Hard blockers require every row to pass.
QUALITY_THRESHOLD = 0.95
# Timesheets are due within this many days after the pay period ends.
SUBMISSION_WINDOW_DAYS = 3
# The fields read by the row-level checks.
CHECKED_FIELDS = ("campus", *MEASURES, "pay_status", "submitted_date", "approved_date")

DUPLICATES_CHECK = NoDuplicates(
    "duplicate_record_id", ["record_id"], title="Record ids that occur more than once"
)
REQUIRED_FIELDS_CHECK = Required(
    "missing_required_field",
    not_null=["hourly_rate"],
    not_blank=["campus"],
    title="Missing rate or campus",
)
HOURS_RANGE_CHECK = InRange(
    "hours_worked_out_of_range",
    "hours_worked",
    low=0.0,
    high=MAX_HOURS,
    labels=("negative_or_zero", "exceeds_realistic_cap"),
    title="Zero, negative or implausibly high hours",
)
RATE_FLOOR = AtLeast(
    "hourly_rate_below_minimum_wage",
    "hourly_rate",
    MINIMUM_WAGE,
    title="Rate under the minimum wage",
)
PAY_RECONCILIATION_CHECK = Reconciles(
    "pay_reconciliation_mismatch",
    actual="calculated_pay",
    factors=["hours_worked", "hourly_rate"],
    tolerance=PAY_TOLERANCE,
    expected_name="expected_pay",
    title="Pay that differs from hours times rate",
)
APPROVAL_SEQUENCE_CHECK = InSequence(
    "approved_before_submitted",
    "submitted_date",
    "approved_date",
    title="Approved before it was submitted",
)
PAY_STATUS_CHECK = OneOf(
    "invalid_pay_status", "pay_status", PAY_STATUSES, title="Unknown pay status"
)


def campus_check(campuses: Lookup) -> ForeignKey:
    """Return the foreign key check of ``campus`` against the allowed campuses."""
    return ForeignKey("invalid_campus_code", "campus", campuses, title="Unknown campus")


def row_checks(campuses: Lookup) -> list[Check]:
    """Return the seven row-level checks."""
    return [
        REQUIRED_FIELDS_CHECK,
        HOURS_RANGE_CHECK,
        RATE_FLOOR,
        PAY_RECONCILIATION_CHECK,
        APPROVAL_SEQUENCE_CHECK,
        campus_check(campuses),
        PAY_STATUS_CHECK,
    ]


def all_checks(campuses: Lookup) -> list[Check]:
    """Return all eight checks, in the order of the findings report."""
    return [DUPLICATES_CHECK, *row_checks(campuses)]


def with_rule_flags(timesheets: DataFrame) -> DataFrame:
    """Add the two Boolean columns that the suite uses to evaluate cross-field rules."""
    return timesheets.withColumns(
        {
            "pay_reconciles": PAY_RECONCILIATION_CHECK.confirmed(),
            "approval_sequence_valid": APPROVAL_SEQUENCE_CHECK.confirmed(timesheets),
        }
    )


NOT_NULL_RULES = {
    1: NotNull("record_id"),
    3: NotNull("hourly_rate"),
    5: NotNull("campus", mostly=QUALITY_THRESHOLD),
}
UNIQUE_RULES = {2: Unique("record_id")}
RANGE_RULES = {
    4: Between("hourly_rate", min_value=MINIMUM_WAGE, mostly=QUALITY_THRESHOLD),
    7: Between(
        "hours_worked", 0.0, MAX_HOURS, strict_min=True, mostly=QUALITY_THRESHOLD
    ),
}
FLAG_RULES = {
    9: InSet("pay_reconciles", [True]),
    10: InSet("approval_sequence_valid", [True], mostly=QUALITY_THRESHOLD),
}


def category_rules(campuses: Lookup) -> Suite:
    """Return the allowed-value expectations for the two categorical fields."""
    return {
        6: InSet("campus", campuses, mostly=QUALITY_THRESHOLD),
        8: InSet("pay_status", PAY_STATUSES, mostly=QUALITY_THRESHOLD),
    }


def row_suite(campuses: Lookup) -> Suite:
    """Return the nine row-level expectations. They require the columns from :func:`with_rule_flags`."""
    return dict(
        sorted(
            {
                **NOT_NULL_RULES,
                **RANGE_RULES,
                **category_rules(campuses),
                **FLAG_RULES,
            }.items()
        )
    )


def full_suite(campuses: Lookup) -> Suite:
    """Return all ten expectations in rule order. They require the columns from :func:`with_rule_flags`."""
    return dict(sorted({**row_suite(campuses), **UNIQUE_RULES}.items()))


def pay_day() -> Column:
    """Parse ``pay_period_end`` as a date, returning null if it is invalid."""
    return parse_iso_date(col("pay_period_end"))


def submission_lag() -> Column:
    """Return the days from the end of the pay period to submission, or null unless both dates are valid."""
    return datediff(parse_iso_date(col("submitted_date")), pay_day())
