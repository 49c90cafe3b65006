"""Lookup tables of allowed values."""

import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyproof.operators.skew import size_aware_join

MAX_INLINE_VALUES = 1_000


class Lookup:
    """A set of allowed values for membership tests, backed by one column of a table.

    A small table is inlined as an ``IN`` list, which avoids a join and is pushed down to the file scan. A larger
    table is joined.
    """

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        self._entries = df.select(column).filter(col(column).isNotNull())

    @classmethod
    def of_texts(
        cls, spark: SparkSession, column: str, texts: Iterable[str]
    ) -> "Lookup":
        """Create a lookup from a list of strings."""
        return cls(
            spark.createDataFrame([(text,) for text in texts], f"`{column}` string"),
            column,
        )

    def table(self) -> DataFrame:
        """Return one row per distinct non-null value."""
        return self._entries.distinct()

    @cached_property
    def inline_values(self) -> list | None:
        """The sorted values, or None if there are too many to inline in a query plan."""
        head = self._entries.take(MAX_INLINE_VALUES + 1)
        return (
            sorted({row[0] for row in head}) if len(head) <= MAX_INLINE_VALUES else None
        )

    def contains(self, df: DataFrame, column: str) -> tuple[DataFrame, Column]:
        """Return ``df``, possibly with a helper column, and a predicate testing that ``column`` is in the lookup."""
        if self.inline_values is not None:
            return df, col(column).isin(self.inline_values)
        marker_col = f"_listed_{uuid.uuid4().hex[:8]}"
        lookup_df = self.table().select(
            col(self.column).alias(column), lit(True).alias(marker_col)
        )
        return size_aware_join(df, lookup_df, [column]), col(marker_col).isNotNull()

    def lacks(self, df: DataFrame, column: str) -> tuple[DataFrame, Column]:
        """Like :meth:`contains`, but the predicate matches non-null values that are not in the lookup."""
        df, is_allowed = self.contains(df, column)
        return df, col(column).isNotNull() & ~is_allowed

    def keep_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the rows whose ``column`` value is in the lookup."""
        joined_df, is_allowed = self.contains(df, column)
        return joined_df.filter(is_allowed).drop(*joined_df.columns[len(df.columns) :])
