"""DataFrame utilities shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallyproof.functions.logic import any_of
from tallyproof.functions.numbers import is_finite, nan_as_null


def is_floating(rows: DataFrame, column: str) -> bool:
    """Return whether a column has a floating-point type, and so can hold NaN."""
    return isinstance(rows.schema[column].dataType, (DoubleType, FloatType))


def is_numeric(rows: DataFrame, column: str) -> bool:
    """Return whether a column has a numeric type."""
    return isinstance(rows.schema[column].dataType, NumericType)


def is_text(rows: DataFrame, column: str) -> bool:
    """Return whether a column has a string type."""
    return isinstance(rows.schema[column].dataType, StringType)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return rows.withColumns(
        {
            name: nan_as_null(col(name))
            for name in rows.columns
            if is_floating(rows, name)
        }
    )


def typed_value_columns_sql(rows: DataFrame, column: str) -> str:
    """Build SQL that projects a column to ``value_text`` or ``value_number``, so mixed types can share a table."""
    text_sql, number_sql = (
        ("NULL", f"`{column}`") if is_numeric(rows, column) else (f"`{column}`", "NULL")
    )
    return f"cast({text_sql} AS STRING) AS value_text, cast({number_sql} AS DOUBLE) AS value_number"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(count_dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames of per-key counts into one row per key. Missing counts default to 0."""
    if len(count_dfs) == 1:
        return count_dfs[0]
    unioned_df = union_all(count_dfs)
    sum_exprs = (
        expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in unioned_df.columns
        if name not in keys
    )
    return unioned_df.groupBy(*keys).agg(*sum_exprs)


def explode_labels(
    rows: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's name in ``label_col``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return (
        rows.filter(any_of(conditions.values()))
        .withColumn(label_col, explode(labels))
        .dropna(subset=[label_col])
    )


def unpivot_finite_values(
    rows: DataFrame, keep: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot the measures to one row per finite value, with the ``keep`` columns, ``measure`` and ``value``."""
    return rows.unpivot(list(keep), list(measures), "measure", "value").filter(
        is_finite(col("value"))
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` in every task before the
    shuffle, so a large group is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a small summary (a few rows per rule), so a job can report and return it without recomputation."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
