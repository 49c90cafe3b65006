"""Expectations: single-column rules that pass or fail against a threshold.

An expectation passes when the fraction of valid values reaches ``mostly``. Null and NaN are *missing* and are
skipped, except by :class:`NotNull`. For a multi-column rule, derive a Boolean column and expect it to be true.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallyproof.functions.logic import any_of
from tallyproof.operators.duplicates import repeated_keys
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.skew import size_aware_join


@dataclass(frozen=True)
class Expectation(ABC):
    """A constraint on a column's values, and the fraction of them that must satisfy it."""

    kind: ClassVar[str]
    skips_missing: ClassVar[bool] = True

    column: str
    mostly: float = field(default=1.0, kw_only=True)

    def __post_init__(self):
        if not 0 <= self.mostly <= 1:
            raise ValueError(f"mostly must lie between 0 and 1, not {self.mostly}")

    @property
    def is_blocker(self) -> bool:
        """Whether a single unexpected value fails the expectation."""
        return self.mostly == 1

    @abstractmethod
    def evaluate(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the input rows with any helper columns joined in, and the condition for an unexpected value."""

    def parameters(self) -> dict[str, Any]:
        """Return the settings other than ``column`` and ``mostly``, for reports."""
        return {}


# A suite maps rule numbers to expectations.
Suite = Mapping[int, Expectation]


@dataclass(frozen=True)
class NotNull(Expectation):
    """Null and NaN are unexpected. Empty strings are allowed."""

    kind = "expect_column_values_to_not_be_null"
    skips_missing = False

    def evaluate(self, df):
        return df, isnull(self.column)


@dataclass(frozen=True)
class Unique(Expectation):
    """Every occurrence of a duplicate value is unexpected, including the first."""

    kind = "expect_column_values_to_be_unique"

    def repeats(
        self, df: DataFrame, by: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Return one row per duplicate value in each group, with ``occurrence_count`` and any extra aggregates."""
        keys = list(dict.fromkeys([*by, self.column]))
        return repeated_keys(
            df.filter(col(self.column).isNotNull()), keys, **aggregates
        )

    def evaluate(self, df):
        flag_col = f"_repeated_{self.column}"
        if flag_col not in df.columns:
            duplicate_values_df = self.repeats(df).select(
                self.column, lit(True).alias(flag_col)
            )
            df = size_aware_join(df, duplicate_values_df, [self.column])
        return df, col(flag_col).isNotNull()


@dataclass(frozen=True)
class Between(Expectation):
    """Values outside the bounds are unexpected. One bound may be omitted; bounds are inclusive unless strict."""

    kind = "expect_column_values_to_be_between"

    min_value: Any = None
    max_value: Any = None
    strict_min: bool = False
    strict_max: bool = False

    def __post_init__(self):
        super().__post_init__()
        if self.min_value is None and self.max_value is None:
            raise ValueError("a range needs at least one bound")

    def evaluate(self, df):
        value, conditions = col(self.column), []
        if self.min_value is not None:
            conditions.append(
                value <= self.min_value if self.strict_min else value < self.min_value
            )
        if self.max_value is not None:
            conditions.append(
                value >= self.max_value if self.strict_max else value > self.max_value
            )
        return df, any_of(conditions)

    def parameters(self):
        settings = {
            name: getattr(self, name)
            for name in ("min_value", "max_value", "strict_min", "strict_max")
        }
        return {
            name: value
            for name, value in settings.items()
            if value is not None and value is not False
        }


@dataclass(frozen=True)
class InSet(Expectation):
    """Values that are not in the given list or lookup table are unexpected."""

    kind = "expect_column_values_to_be_in_set"

    value_set: Sequence | Lookup

    def __post_init__(self):
        super().__post_init__()
        if not isinstance(self.value_set, Lookup) and (
            self.value_set is None or None in self.value_set
        ):
            raise ValueError("a value set can neither be null nor hold null")

    def evaluate(self, df):
        if isinstance(self.value_set, Lookup):
            return self.value_set.lacks(df, self.column)
        value = col(self.column)
        return df, value.isNotNull() & ~value.isin(list(self.value_set))

    def parameters(self):
        return {
            "value_set": (
                self.value_set
                if isinstance(self.value_set, Lookup)
                else list(self.value_set)
            )
        }
