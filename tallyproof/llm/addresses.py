"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Under a country-code TLD, these labels are part of the public suffix, as in co.uk.
_GENERIC_LABELS = "ac|co|com|edu|gov|ne|net|or|org"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL has no host component."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, such as ``de``."""
    return substring_index(_strip_userinfo_and_port(host), ".", -1)


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain, such as ``example.org`` or ``example.co.uk``."""
    has_two_label_suffix = _strip_userinfo_and_port(host).rlike(
        rf"\.({_GENERIC_LABELS})\.[a-z]{{2}}$"
    )
    last_two, last_three = (
        substring_index(_strip_userinfo_and_port(host), ".", -n_labels)
        for n_labels in (2, 3)
    )
    return when(has_two_label_suffix, last_three).otherwise(last_two)


def _strip_userinfo_and_port(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
