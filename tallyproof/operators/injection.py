"""Inject known defects into any table so that rules can be tested against a ground truth.

Injection is deterministic given the seed and the unique integer row ids. The table is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_sub, expr, lit, when

from tallyproof.functions.draws import seeded_uniform
from tallyproof.functions.numbers import product
from tallyproof.operators.lottery import assign_cohorts, assign_cohorts_by_purpose


class Change(Protocol):
    """An update to a single column."""

    column: str

    def new_value(
        self, get_column: Callable[[str], Column], random_value: Column
    ) -> Column:
        """Return the updated value, given a getter for current column values and a uniform random value in [0, 1)."""


@dataclass(frozen=True)
class SetTo:
    """Overwrite a column with a constant, or with null."""

    column: str
    value: Any

    def new_value(self, get_column, random_value):
        return lit(self.value)


@dataclass(frozen=True)
class SetRandom:
    """Set a column to a uniform random value between two bounds, rounded to two decimals."""

    column: str
    low: float
    high: float

    def new_value(self, get_column, random_value):
        return F.round(random_value * (self.high - self.low) + self.low, 2)


@dataclass(frozen=True)
class Recompute:
    """Set a column to the product of other columns and a bounded uniform random factor, rounded to two decimals."""

    column: str
    factors: Sequence[str]
    low: float = 1.0
    high: float = 1.0

    def new_value(self, get_column, random_value):
        return F.round(
            product(map(get_column, self.factors))
            * (random_value * (self.high - self.low) + self.low),
            2,
        )


@dataclass(frozen=True)
class Backdate:
    """Set a date to a uniformly random number of days before the date in another column."""

    column: str
    before: str
    min_days: int
    max_days: int

    def new_value(self, get_column, random_value):
        days = (random_value * (self.max_days - self.min_days + 1)).cast(
            "int"
        ) + self.min_days
        return date_sub(get_column(self.before).try_cast("date"), days)


@dataclass(frozen=True)
class Defect:
    """A cohort of rows and the changes to apply to it. Each change sees the results of the previous ones."""

    cohort: str
    size: int | Fraction
    changes: Sequence[Change]


def mark_cohorts(
    df: DataFrame,
    defects: Sequence[Defect],
    row_id: str,
    seed: int,
    among: Column | None = None,
) -> DataFrame:
    """Add a ``cohort`` column with the defect cohort assigned to each row, or null."""
    return df.withColumn(
        "cohort", assign_cohorts(df, _cohort_sizes(defects), row_id, seed, among=among)
    )


def inject_defects(
    df: DataFrame,
    defects: Sequence[Defect],
    row_id: str,
    seed: int,
    among: Column | None = None,
) -> DataFrame:
    """Sample cohorts from the eligible rows, apply their changes and add a ``cohort`` column."""
    return mark_cohorts(df, defects, row_id, seed, among).withColumns(
        _build_column_updates(df, defects, row_id, seed)
    )


def inject_defects_and_mark_duplicates(
    df: DataFrame,
    defects: Sequence[Defect],
    duplicate_size: int | Fraction,
    row_id: str,
    seed: int,
) -> tuple[DataFrame, int, int]:
    """Combine :func:`inject_defects` and :func:`mark_for_duplication` so that they share the same scans.

    Return the resulting DataFrame, its row count and the number of rows marked for duplication.
    """
    assignments = assign_cohorts_by_purpose(
        df,
        {"cohort": _cohort_sizes(defects), "copy": {"copied": duplicate_size}},
        row_id,
        seed,
    )
    marked_df = df.withColumns(
        {
            "cohort": assignments.cohorts["cohort"],
            "occurrences": _occurrences(assignments.cohorts["copy"]),
        }
    )
    return (
        marked_df.withColumns(_build_column_updates(df, defects, row_id, seed)),
        assignments.row_count,
        assignments.sizes["copy"]["copied"],
    )


def mark_for_duplication(
    df: DataFrame,
    size: int | Fraction,
    row_id: str,
    seed: int,
    among: Column | None = None,
) -> DataFrame:
    """Add an ``occurrences`` column: 2 for exactly ``size`` random rows and 1 for the rest."""
    duplicate_cohort = assign_cohorts(
        df, {"copied": size}, row_id, seed, among=among, purpose="copy"
    )
    return df.withColumn("occurrences", _occurrences(duplicate_cohort))


def expand_duplicates(marked_df: DataFrame, row_id: str) -> DataFrame:
    """Explode the rows marked by :func:`mark_for_duplication` into duplicates.

    The id column is renamed to ``source_row_id``, and ``copy_no`` is 0 for original rows. ``copy_id`` concatenates
    the two into a unique string key. An integer key would not work for every table, as ids may use their full range.
    """
    exploded_df = marked_df.withColumn(
        "copy_no", expr("explode(sequence(0, occurrences - 1))")
    )
    return exploded_df.withColumn(
        "copy_id", concat_ws("/", row_id, "copy_no")
    ).withColumnRenamed(row_id, "source_row_id")


def _cohort_sizes(defects: Sequence[Defect]) -> dict[str, int | Fraction]:
    sizes = {defect.cohort: defect.size for defect in defects}
    if len(sizes) < len(defects):
        raise ValueError("Cohort names must differ")
    return sizes


def _occurrences(duplicate_cohort: Column) -> Column:
    return duplicate_cohort.isNotNull().cast("bigint") + 1


def _build_column_updates(
    df: DataFrame, defects: Sequence[Defect], row_id: str, seed: int
) -> dict[str, Column]:
    updates: dict[str, Column] = {}
    for defect in defects:
        in_cohort = col("cohort") == defect.cohort
        for column, value in _changed_values(df, defect, row_id, seed).items():
            updates[column] = when(in_cohort, value).otherwise(
                updates.get(column, col(column))
            )
    return updates


def _changed_values(
    df: DataFrame, defect: Defect, row_id: str, seed: int
) -> dict[str, Column]:
    updates: dict[str, Column] = {}

    def get_column(column: str) -> Column:
        return updates[column] if column in updates else col(column)

    for change in defect.changes:
        random_value = seeded_uniform(
            col(row_id), seed, f"{defect.cohort}.{change.column}"
        )
        updates[change.column] = change.new_value(get_column, random_value).cast(
            df.schema[change.column].dataType
        )
    return updates
