"""Defects injected into timesheets to test the validation rules. Each fails exactly one check."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyproof.functions.dates import parse_iso_date
from tallyproof.functions.logic import all_of
from tallyproof.functions.numbers import is_finite
from tallyproof.operators.injection import Backdate, Defect, Recompute, SetRandom, SetTo
from tallyproof.timesheets.tables import MEASURES

_PAY_FACTORS = ("hours_worked", "hourly_rate")
_CORRECT_PAY = Recompute("calculated_pay", _PAY_FACTORS)

# Each defect's frequency per 2,500 rows and the values it injects.
DEFECTS = (
    Defect(
        "missing_rate",
        Fraction(38, 2500),
        [SetTo("hourly_rate", None), SetTo("calculated_pay", None)],
    ),
    Defect("missing_campus", Fraction(15, 2500), [SetTo("campus", None)]),
    Defect(
        "hours_negative",
        Fraction(17, 2500),
        [SetRandom("hours_worked", -10.0, -0.5), _CORRECT_PAY],
    ),
    Defect(
        "hours_excessive",
        Fraction(17, 2500),
        [SetRandom("hours_worked", 41.0, 115.0), _CORRECT_PAY],
    ),
    Defect(
        "below_min_wage",
        Fraction(25, 2500),
        [SetRandom("hourly_rate", 4.25, 7.24), _CORRECT_PAY],
    ),
    Defect(
        "pay_mismatch",
        Fraction(106, 2500),
        [Recompute("calculated_pay", _PAY_FACTORS, 0.05, 0.5)],
    ),
    Defect(
        "approval_broken",
        Fraction(18, 2500),
        [Backdate("approved_date", "submitted_date", 1, 9)],
    ),
    Defect("invalid_campus", Fraction(10, 2500), [SetTo("campus", "Campus Z")]),
    Defect("invalid_status", Fraction(8, 2500), [SetTo("pay_status", "Unknown")]),
)
DUPLICATE_FRACTION = Fraction(12, 2500)

CONSTANT_DEFECTS = tuple(
    defect for defect in DEFECTS if isinstance(defect.changes[0], SetTo)
)
PERTURBATIONS = tuple(defect for defect in DEFECTS if defect not in CONSTANT_DEFECTS)


def can_be_perturbed() -> Column:
    """Return whether a timesheet has the inputs that perturbations need: finite measures and a valid submission date."""
    has_finite_measures = all_of(is_finite(col(measure)) for measure in MEASURES)
    return has_finite_measures & parse_iso_date(col("submitted_date")).isNotNull()
