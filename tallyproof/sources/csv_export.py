"""CSV exports with a header row that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
RECORDS_PER_FILE = 100_000

# Spark's defaults would trim values, lose NUL characters, and escape quotes in a way that other tools misread.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder, preserving row order. Nulls and empty strings become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty fields become null; a header or value that does not match the schema is an error."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
