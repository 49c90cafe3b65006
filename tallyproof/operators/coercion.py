"""Type coercion for raw string records. The schema's double fields are referred to as *measures*."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import DoubleType, StructType

from tallyproof.functions.logic import any_of, concat_matching_labels
from tallyproof.functions.numbers import is_bad_number, parse_number


def coerce_to_schema(
    raw_df: DataFrame, schema: StructType, empty_as_null: Sequence[str] = ()
) -> DataFrame:
    """Coerce columns to the schema's types. Validate the records first, since a malformed measure becomes null here.

    Missing strings become null in the ``empty_as_null`` fields and empty strings elsewhere. Nothing is trimmed.
    """

    def coerce_column(name: str) -> Column:
        if name in _measure_columns(schema):
            return parse_number(col(name))
        return expr(
            f"nullif(`{name}`, '')"
            if name in empty_as_null
            else f"coalesce(`{name}`, '')"
        )

    return raw_df.withColumns({name: coerce_column(name) for name in schema.names})


def split_malformed_records(
    raw_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into valid and malformed DataFrames, adding ``bad_fields`` to the malformed one."""
    conditions = _malformed_measure_conditions(schema)
    is_malformed = any_of(conditions.values())
    return raw_df.filter(~is_malformed), raw_df.filter(is_malformed).withColumn(
        "bad_fields", concat_matching_labels(conditions)
    )


def summarize_rejected_groups(
    raw_df: DataFrame, schema: StructType, group_col: str, row_id: str
) -> DataFrame:
    """Return one row per group with a malformed measure: ``bad_rows`` and the first error's row id, field and value."""
    conditions = _malformed_measure_conditions(schema)
    examples = (
        when(
            is_malformed,
            expr(f"struct(`{row_id}`, '{name}' AS bad_field, `{name}` AS bad_value)"),
        )
        for name, is_malformed in conditions.items()
    )
    return (
        raw_df.filter(any_of(conditions.values()))
        .groupBy(group_col)
        .agg(expr("count(*) AS bad_rows"), F.min(coalesce(*examples)).alias("example"))
        .select(group_col, "bad_rows", "example.*")
    )


def _measure_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == DoubleType()]


def _malformed_measure_conditions(schema: StructType) -> dict[str, Column]:
    return {name: is_bad_number(col(name)) for name in _measure_columns(schema)}
