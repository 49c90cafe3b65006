"""Column functions for parsing date strings and truncating dates to weeks and months."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    substring,
    transform,
    trunc,
    when,
)

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_OF_DAY = r"(?i)(?<=\d)[ T]\d\d?(:\d\d){1,2}([.,]\d+)?( ?[AP]M)?( ?(Z|UTC|GMT|[+-]\d\d(:?\d\d)?))?\z"
_MONTHS = "january february march april may june july august september october november december".split()
_DAY_AND_MONTH = r"(\d\d?)[-/.](\d\d?)[-/.](\d{4})"
# Other unambiguous date formats, mapped to regex replacements that produce year-month-day.
_ALTERNATE_DATE_FORMATS = {
    r"(\d{4})[/.](\d\d?)[/.](\d\d?)": "$1-$2-$3",
    r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
    r"(\d\d?)[ -]([a-z]+)[ -](\d{4})": "$3-$2-$1",
    r"([a-z]+) (\d\d?),? (\d{4})": "$3-$1-$2",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates.

    A cast alone would also accept padding, single-digit months and a trailing time.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_lenient(text: Column, month_first: bool) -> Column:
    """Parse a date in any supported format, or return null. Padding, time of day and time zone are ignored.

    When two numbers precede the year, ``month_first`` determines which one is the month.
    """
    normalized = lower(
        regexp_replace(
            regexp_replace(text, r"\A\s+|(?<!\s)\s+\z", ""), _TIME_OF_DAY, ""
        )
    )
    for pattern, replacement in {
        **_ALTERNATE_DATE_FORMATS,
        _DAY_AND_MONTH: "$3-$1-$2" if month_first else "$3-$2-$1",
    }.items():
        normalized = regexp_replace(normalized, rf"\A{pattern}\z", replacement)
    for month_number, month in enumerate(_MONTHS, start=1):
        normalized = regexp_replace(
            normalized, f"-({month}|{month[:3]})-", f"-{month_number}-"
        )
    return regexp_extract(normalized, r"\A\d{4}-\d\d?-\d\d?\z", 0).try_cast("date")


def repair_date_string(text: Column) -> Column:
    """Reformat a malformed date string as ``yyyy-MM-dd`` if it is unambiguous. Other values are unchanged."""
    candidates = array_distinct(
        array_compact(
            array(parse_date_lenient(text, True), parse_date_lenient(text, False))
        )
    )
    # Bind the candidates to a lambda argument so the expensive parsing runs once, and only for malformed strings.
    unambiguous_date = transform(
        array(candidates), lambda dates: when(size(dates) == 1, get(dates, 0))
    )[0]
    return coalesce(
        when(parse_iso_date(text).isNull(), unambiguous_date.cast("string")), text
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, regardless of the session time zone."""
    return substring(date.cast("string"), 1, 7)
