"""Brute-force, single-machine reference implementations for jobs with no SQL equivalent."""

import csv
import io
import math
from dataclasses import dataclass, field
from datetime import date

from tallyproof.timesheets.tables import FIELDS, MEASURES


@dataclass
class ParsedFile:
    status: str
    record_count: int = 0
    bad_records: int | None = None
    records: list = field(default_factory=list)

    def typed_records(self):
        return (
            [_cast_record(record) for record in self.records]
            if self.status == "ok"
            else []
        )


def parse_upload(text):
    if not text:
        return ParsedFile("no_text")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    if not set(FIELDS) <= set(header):
        return ParsedFile("missing_column", len(rows))
    padded_rows = (dict(zip(header, row + [""] * len(header))) for row in rows)
    records = [{name: row[name] for name in FIELDS} for row in padded_rows]
    bad_records = sum(
        not all(_is_number(record[name]) for name in MEASURES) for record in records
    )
    return ParsedFile(
        "bad_number" if bad_records else "ok", len(records), bad_records, records
    )


def _is_number(text):
    try:
        float(text or "nan")
    except ValueError:
        return False
    return "_" not in text


def _cast_record(record):
    numbers = {name: float(record[name] or "nan") for name in MEASURES}
    measures = {
        name: None if math.isnan(number) else number for name, number in numbers.items()
    }
    return record | measures | {"campus": record["campus"] or None}


def parse_iso_date(text):
    """Parse a date in strict yyyy-MM-dd format, returning None for anything else."""
    try:
        parsed_date = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def is_finite(value):
    return value is not None and math.isfinite(value)


def has_finite_measures(row):
    return all(is_finite(row[name]) for name in MEASURES)


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(
            *(component_by_node.get(endpoint, ()) for endpoint in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        previous, costs = costs, [i]
        for j, right in enumerate(b, start=1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (left != right))
            )
    return costs[-1]
