"""Builders for test records and data directories. All people and amounts are fictional."""

import csv
import io
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tallyproof.timesheets.tables import FIELDS, SCHEMAS

CAMPUSES = ["North", "South", "Café Row", "Dock 1", "Dock 2"]

CLEAN_FIELDS = {
    "record_id": "TS-1",
    "employee_id": "EMP-1",
    "employee_name": "Ada Example",
    "campus": "North",
    "department": "Library",
    "pay_period_end": "2026-01-03",
    "hours_worked": 10.0,
    "hourly_rate": 10.0,
    "calculated_pay": 100.0,
    "pay_status": "Approved",
    "submitted_date": "2026-01-05",
    "approved_date": "2026-01-06",
    "supervisor_id": "SUP-1",
}

ALL_SCHEMAS = SCHEMAS | {
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_shipdate timestamp_ntz"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_retailprice double",
    "customer": "c_custkey bigint, c_acctbal double",
    "events": "event_id bigint, event_type string",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_timesheet(row_id, **overrides):
    """Build a timesheet that passes every validation rule, then apply the overrides."""
    metadata = {
        "row_id": row_id,
        "record_id": f"TS-{row_id}",
        "batch_id": 1,
        "sent_at": datetime(2026, 1, 5, 9),
    }
    return CLEAN_FIELDS | metadata | overrides


def make_raw_record(row_id, **overrides):
    """Build a record like :func:`make_timesheet`, with all timesheet fields as strings."""
    return (
        make_timesheet(
            row_id, hours_worked="10", hourly_rate="10", calculated_pay="100"
        )
        | overrides
    )


def correction(
    correction_id, record_id, corrected_at, change_type="replace", **overrides
):
    metadata = {
        "correction_id": correction_id,
        "corrected_at": corrected_at,
        "change_type": change_type,
    }
    return CLEAN_FIELDS | metadata | {"record_id": record_id} | overrides


def csv_text(records, header=FIELDS, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [header, *([record.get(name) for name in header] for record in records)]
    )
    return buffer.getvalue()


def write_table(path, table_name, rows):
    columns = (column.split() for column in ALL_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write every table as Parquet. Omitted tables are empty, except valid_campuses, which defaults to CAMPUSES."""
    tables.setdefault("valid_campuses", [{"campus": campus} for campus in CAMPUSES])
    for table_name in ALL_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(data_dir, table_name, keep_nan=False):
    """Read a table as a list of dictionaries, converting NaN to None unless ``keep_nan`` is set."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            key: value if keep_nan or value == value else None
            for key, value in row.items()
        }
        for row in rows
    ]
