"""Parse CSV text, mapping each file's columns to a declared schema by header name.

Spark's CSV reader applies one column order to all files in a read. Senders reorder, add and misname columns,
so each file is parsed with built-in expressions and matched against its own header instead.

CSV dialect: comma-delimited; LF or CRLF line endings; quoted fields may contain commas, line breaks and doubled
quotes; backslashes are literal; empty lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, size, when
from pyspark.sql.types import DoubleType, StructType

from tallyproof.functions.logic import any_of, first_matching_label
from tallyproof.functions.numbers import is_bad_number
from tallyproof.functions.text import is_non_empty

TEXT_COLUMN = "csv_text"

# A quote begins quoting only at the start of a field. Elsewhere it is a literal character.
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
# Matches a record or empty line with its line break. Does not match if the block ends inside a quoted field.
COMPLETE_LINE_PATTERN = rf'(?:[^"\n]++|{_QUOTED_FIELD_PATTERN}|(?<=[^,\n])")*+\n'
# Variant for input that is known to contain an unterminated quote.
LENIENT_LINE_PATTERN = rf'(?:[^"\n]++|{_QUOTED_FIELD_PATTERN}|")*+\n'

_HEADER_EXPR = f"regexp_extract(coalesce({TEXT_COLUMN}, ''), r'{_RECORD_PATTERN}', 0)"
_RECORDS_EXPR = f"filter(regexp_extract_all(coalesce({TEXT_COLUMN}, ''), r'{_RECORD_PATTERN}', 0), (line, index) -> index > 0)"
# Parses ``record`` into fields. Most records contain no quotes, so a plain split is the fast path.
_CELLS_EXPR = rf"""
    CASE WHEN contains(record, '"') THEN transform(
        regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),', 1),
        cell -> if(startswith(cell, '"'), replace(regexp_replace(cell, r'\A"|"\z', ''), '""', '"'), cell)
    ) ELSE split(record, ',') END
"""


def bind_header(files: DataFrame, schema: StructType) -> DataFrame:
    """Match each file's header against the schema.

    Adds ``positions``, each field's index in the header (the last occurrence, if duplicated), and
    ``missing_columns``, a comma-separated list of the fields missing from the header.
    """
    return (
        files.withColumns({"record": expr(_HEADER_EXPR), "names": lit(schema.names)})
        .withColumn("header", expr(_CELLS_EXPR))
        .selectExpr(
            *files.columns,
            "transform(names, name -> int(size(header) - array_position(reverse(header), name))) AS positions",
            "array_join(array_except(names, header), ',') AS missing_columns",
        )
    )


def split_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Explode CSV text into one row per record, with schema fields as strings. Text without records yields one row.

    Passes the other input columns through and adds ``has_text`` and ``missing_columns``. ``record_no`` is 1-based
    within each input row, or null if it has no records. Fields that are empty or missing from a short record
    become empty strings. ``is_bad`` flags records with an invalid number in a field declared as double.
    """
    passthrough_columns = [
        *(name for name in files.columns if name != TEXT_COLUMN),
        "has_text",
        "missing_columns",
    ]
    field_exprs = (
        f"coalesce(get(cells, positions[{index}]), '') AS `{name}`"
        for index, name in enumerate(schema.names)
    )
    numeric_columns = (
        col(field.name) for field in schema if field.dataType == DoubleType()
    )
    return (
        bind_header(
            files.withColumn("has_text", is_non_empty(col(TEXT_COLUMN))), schema
        )
        .selectExpr(
            *passthrough_columns,
            "positions",
            f"posexplode_outer({_RECORDS_EXPR}) AS (index, record)",
        )
        .withColumn("cells", expr(_CELLS_EXPR))
        .selectExpr(*passthrough_columns, "index + 1L AS record_no", *field_exprs)
        .withColumn("is_bad", any_of(map(is_bad_number, numeric_columns)))
    )


def inspect_texts(files: DataFrame, schema: StructType) -> DataFrame:
    """Replace each file's CSV text with the columns that determine its load status, without a shuffle.

    Adds ``has_text``, ``missing_columns``, ``record_count`` and ``bad_records``. The last counts records with
    an invalid number in a field declared as double, and is null if any column is missing.
    """
    numeric_indices = [
        index for index, field in enumerate(schema) if field.dataType == DoubleType()
    ]
    numeric_cells_sql = ", ".join(
        f"get(cells, positions[{index}])" for index in numeric_indices
    )
    numeric_cells = expr(
        f"transform(transform(records, record -> {_CELLS_EXPR}), cells -> array({numeric_cells_sql}))"
    )
    bad_records = size(
        F.filter(numeric_cells, lambda values: exists(values, is_bad_number))
    )
    return (
        bind_header(files, schema)
        .withColumn("records", expr(_RECORDS_EXPR))
        .select(
            *(name for name in files.columns if name != TEXT_COLUMN),
            is_non_empty(col(TEXT_COLUMN)).alias("has_text"),
            "missing_columns",
            expr("bigint(size(records)) AS record_count"),
            when(col("missing_columns") == "", bad_records)
            .cast("bigint")
            .alias("bad_records"),
        )
    )


def load_status() -> Column:
    """Return a file's first rejection reason, or ``ok``, based on the columns from :func:`inspect_texts`."""
    reasons = {
        "no_text": "NOT has_text",
        "missing_column": "missing_columns <> ''",
        "bad_number": "bad_records > 0",
    }
    return first_matching_label(
        {status: expr(condition) for status, condition in reasons.items()},
        otherwise="ok",
    )
