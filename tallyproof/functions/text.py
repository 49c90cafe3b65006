"""String column functions: empty and blank checks, normalization and character patterns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def is_non_empty(text: Column) -> Column:
    """Return true unless the string is null or empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return true if the string is empty or only spaces. Tabs and non-breaking spaces do not count as blank."""
    return trim(text) == ""


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Other letters and whitespace are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def character_pattern(text: Column) -> Column:
    """Mask ASCII digits as ``9``, uppercase letters as ``A`` and lowercase letters as ``a``."""
    alphanumerics = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return translate(text, alphanumerics, "9" * 10 + "A" * 26 + "a" * 26)
