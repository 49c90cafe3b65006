"""Data quality checks: rules that return the failing records.

A check is declared once and reused for listings, summaries, previews and streams. Unless a check documents
otherwise, NaN is treated as null, and a null operand does not cause a failure.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, extract, isnan, isnull, lit, when

from tallyproof.functions.dates import parse_iso_date
from tallyproof.functions.logic import any_of, holds
from tallyproof.functions.numbers import exceeds, product, round_to_cents
from tallyproof.functions.text import is_blank
from tallyproof.operators.duplicates import repeated_keys
from tallyproof.operators.frames import is_floating, is_text, replace_nan_with_null
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.skew import size_aware_join


@dataclass(frozen=True)
class Check(ABC):
    """A named rule. The name is also used as a column name; the title is the rule's section heading in reports."""

    name: str
    title: str = field(default="", kw_only=True)

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"A check name must be an identifier, not {self.name!r}")

    @abstractmethod
    def checked_fields(self) -> Sequence[str]:
        """Return the columns to report for a failing row."""

    @abstractmethod
    def evaluate(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the input rows with any helper columns joined in, and the failure condition."""

    def details(self, df: DataFrame) -> dict[str, Column]:
        """Return derived columns that explain a failure."""
        return {}

    def magnitude(self) -> Column | None:
        """Return the severity of a failure, for checks that list the most severe failures first."""
        return None

    def offenders(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the failing rows with the ``keep`` columns, the checked fields and the detail columns."""
        prepared_df, condition = self.evaluate(df)
        failed_df = replace_nan_with_null(
            prepared_df.filter(condition).select(
                *dict.fromkeys([*keep, *self.checked_fields()])
            )
        )
        magnitude = self.magnitude()
        if magnitude is not None:
            failed_df = failed_df.orderBy(magnitude.desc(), *keep[:1])
        return failed_df.withColumns(self.details(df))


@dataclass(frozen=True)
class Required(Check):
    """Fails a row with a null in ``not_null``, or with null, empty or only spaces in ``not_blank``."""

    not_null: Sequence[str] = ()
    not_blank: Sequence[str] = ()

    def checked_fields(self):
        return [*self.not_blank, *self.not_null]

    def evaluate(self, df):
        null_conditions = [isnull(name) for name in self.checked_fields()]
        nan_conditions = [
            isnan(name) for name in self.not_null if is_floating(df, name)
        ]
        blank_conditions = [is_blank(col(name)) for name in self.not_blank]
        return df, any_of([*null_conditions, *nan_conditions, *blank_conditions])


@dataclass(frozen=True)
class InRange(Check):
    """Fails a value outside (low, high]. ``labels`` gives the ``issue_type`` for values below and above the range."""

    column: str
    low: float
    high: float
    labels: tuple[str, str] = ("too_low", "too_high")

    def checked_fields(self):
        return [self.column]

    def evaluate(self, df):
        value = col(self.column)
        # With the NaN test outside the OR, Spark can push the comparisons down to the file scan.
        return df, ((value <= self.low) | (value > self.high)) & ~isnan(value)

    def details(self, df):
        low_label, high_label = self.labels
        return {
            "issue_type": when(col(self.column) <= self.low, low_label).otherwise(
                high_label
            )
        }


@dataclass(frozen=True)
class AtLeast(Check):
    """Fails a value below ``floor``."""

    column: str
    floor: float

    def checked_fields(self):
        return [self.column]

    def evaluate(self, df):
        return df, col(self.column) < self.floor


@dataclass(frozen=True)
class Reconciles(Check):
    """Fails an amount that differs from the unrounded product of the factors by more than the tolerance."""

    actual: str
    factors: Sequence[str]
    tolerance: float
    expected_name: str = "expected"

    def expected(self) -> Column:
        """Return the expected amount, the product of the factors."""
        return product(col(factor) for factor in self.factors)

    def gap(self) -> Column:
        """Return the actual amount minus the expected amount."""
        return col(self.actual) - self.expected()

    def confirmed(self) -> Column:
        """Return true only where the amount reconciles. Missing operands yield false, although they pass the check."""
        return holds(self.magnitude() <= self.tolerance)

    def checked_fields(self):
        return [*self.factors, self.actual]

    def evaluate(self, df):
        return df, exceeds(self.magnitude(), self.tolerance)

    def details(self, df):
        return {
            self.expected_name: round_to_cents(self.expected()),
            "variance": round_to_cents(self.gap()),
        }

    def magnitude(self):
        return F.abs(self.gap())


@dataclass(frozen=True)
class InSequence(Check):
    """Fails a row whose end sorts before its start. Strings are compared lexicographically, even if malformed."""

    start: str
    end: str

    def confirmed(self, df: DataFrame) -> Column:
        """Return true only for valid dates in order. Missing dates yield false, although they pass the check."""
        start, end = self._moments(df)
        return holds(end >= start)

    def checked_fields(self):
        return [self.start, self.end]

    def evaluate(self, df):
        return df, col(self.end) < col(self.start)

    def details(self, df):
        start, end = self._moments(df)
        return {"days_variance": extract(lit("DAY"), end - start).cast("bigint")}

    def _moments(self, df: DataFrame) -> list[Column]:
        return [
            parse_iso_date(col(name)) if is_text(df, name) else col(name)
            for name in self.checked_fields()
        ]


@dataclass(frozen=True)
class ForeignKey(Check):
    """Fails a non-null value that has no match in the parent table."""

    column: str
    parent: Lookup

    def checked_fields(self):
        return [self.column]

    def evaluate(self, df):
        return self.parent.lacks(df, self.column)


@dataclass(frozen=True)
class OneOf(Check):
    """Fails a non-null value that is not among the allowed values."""

    column: str
    values: Sequence

    def __post_init__(self):
        super().__post_init__()
        if None in self.values:
            raise ValueError(
                f"{self.name}: a null among the allowed values would let every row pass"
            )

    def checked_fields(self):
        return [self.column]

    def evaluate(self, df):
        value = col(self.column)
        return df, value.isNotNull() & ~value.isin(list(self.values))


@dataclass(frozen=True)
class RowRule(Check):
    """A custom row-level rule: fails rows that match a condition, given as a Column or a SQL expression."""

    fails: Column | str
    fields: Sequence[str] = ()

    def checked_fields(self):
        return self.fields

    def evaluate(self, df):
        return df, expr(self.fails) if isinstance(self.fails, str) else self.fails


@dataclass(frozen=True)
class KeyCheck(Check):
    """A table-level rule that flags all rows of each failing key. Keys are matched with null-safe equality."""

    keys: Sequence[str]

    @abstractmethod
    def offending_keys(self, df: DataFrame) -> DataFrame:
        """Return one row per failing key."""

    def checked_fields(self):
        return self.keys

    def evaluate(self, df):
        flag_col = f"_offends_{self.name}"
        failed_keys_df = self.offending_keys(df).select(
            *self.keys, lit(True).alias(flag_col)
        )
        return (
            size_aware_join(df, failed_keys_df, self.keys, nulls_match=True),
            col(flag_col).isNotNull(),
        )


@dataclass(frozen=True)
class TableRule(KeyCheck):
    """A custom table-level rule: ``find`` takes the table and returns rows containing the failing keys."""

    find: Callable[[DataFrame], DataFrame]

    def offending_keys(self, df):
        return self.find(df).select(*self.keys).distinct()


@dataclass(frozen=True)
class NoDuplicates(KeyCheck):
    """Fails duplicate keys. Listings and summaries count the keys, not their rows."""

    def offending_keys(self, df):
        return repeated_keys(df, self.keys)

    def offenders(self, df, keep=()):
        """Return one row per duplicate key with its ``occurrence_count``, in descending order of count and key."""
        return self.offending_keys(df).orderBy(
            *(desc(name) for name in ["occurrence_count", *self.keys])
        )
