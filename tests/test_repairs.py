"""Tests for suggesting and applying data repairs. The misspellings are synthetic."""

import itertools
from collections import Counter
from datetime import date

import pytest

from tallyproof.plans.checks import check_foreign_key
from tallyproof.plans.repairs import (
    REPAIRED_FIELDS,
    repair_timesheets,
    suggest_campus_fixes,
    suggest_date_fixes,
)
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import read_table
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import read_rows, make_timesheet


def assert_nearest_campuses(spark, data_dir):
    valid = [row["campus"] for row in read_rows(data_dir, "valid_campuses")]
    invalid_counts = Counter(
        row["campus"]
        for row in read_rows(data_dir, "timesheets")
        if row["campus"] not in [None, *valid]
    )
    expected = []
    for campus, count in invalid_counts.items():
        distances = (
            (edit_distance(campus.lower().strip(" "), name.lower().strip(" ")), name)
            for name in valid
        )
        distance, nearest = min(
            (entry for entry in distances if entry[0] <= 2), default=(None, None)
        )
        expected.append((campus, count, nearest, distance))
    assert_same_rows(suggest_campus_fixes(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "hostile_dir", "empty_dir"])
def test_campus_suggestions_match_brute_force_search(spark, request, tables):
    assert_nearest_campuses(spark, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "valid", [[], [""], ["B", " a🌿 "], ["ab🌿ab", "Ab🌿", "bbaa🌿🌿a"]]
)
def test_finds_all_matches_within_max_edit_distance(spark, make_data, valid):
    spellings = [
        "".join(letters)
        for length in range(8)
        for letters in itertools.product("ab🌿", repeat=length)
    ]
    rows = [
        make_timesheet(row_id, campus=spelling)
        for row_id, spelling in enumerate(spellings)
    ]
    assert_nearest_campuses(
        spark,
        make_data(timesheets=rows, valid_campuses=[{"campus": name} for name in valid]),
    )


def test_date_fixes_are_suggested_only_for_format_errors(spark, make_data):
    unambiguous = [
        " 2026-03-13\t",
        "2026-3-13",
        "2026/03/13",
        "20260313",
        "13/03/2026",
        "3/13/2026",
        "13.3.2026",
    ]
    unambiguous += [
        "2026-03-13 09:30",
        "2026-03-13T09:30:00Z",
        "2026-03-13T23:30-05:00",
        "13 Mar 2026",
        "March 13, 2026",
    ]
    unparseable = [
        "2026-02-30",
        "13/13/2026",
        "2026",
        "2026-03",
        "2026-03-07 or later",
        "7 Smarch 2026",
        "TBD",
    ]
    fixes = dict.fromkeys(unambiguous, (date(2026, 3, 13), False)) | dict.fromkeys(
        unparseable, (None, False)
    )
    fixes |= {
        "03/07/2026": (date(2026, 3, 7), True),
        "03/03/2026": (date(2026, 3, 3), False),
    }
    texts = [*fixes, "2026-03-07", "", None] * 2
    data_dir = make_data(
        timesheets=[
            make_timesheet(row_id, approved_date=text)
            for row_id, text in enumerate(texts)
        ]
    )
    expected = [("approved_date", text, 2, *fix) for text, fix in fixes.items()]
    assert_same_rows(suggest_date_fixes(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("plans", [None, "large_scale_plans"])
def test_applies_only_unambiguous_fixes_and_logs_each_change(
    spark, request, make_data, output_dir, plans
):
    if plans:
        request.getfixturevalue(plans)
    rows = [
        make_timesheet(1, employee_id=" emp-1", campus="Nortg", pay_status="APPROVED "),
        make_timesheet(2, pay_period_end="3 Jan 2026", submitted_date="2026/01/05"),
        make_timesheet(3, approved_date="2026/01/04", hours_worked=float("nan")),
        make_timesheet(
            4,
            employee_id="Emp-2",
            campus="Dock 3",
            approved_date="03/07/2026",
            pay_status="Paid",
        ),
        make_timesheet(
            5,
            employee_id="émp-3",
            campus="",
            submitted_date="",
            pay_status="Approved\t",
        ),
        make_timesheet(6, **dict.fromkeys(REPAIRED_FIELDS)),
        make_timesheet(7, employee_id="emp-2", campus="dock 2"),
    ]
    data_dir = make_data(
        timesheets=rows,
        employees=[
            {"employee_id": name}
            for name in ("EMP-1", "EMP-1", "EMP-2", "emp-2", "ÉMP-3")
        ],
        valid_campuses=[
            {"campus": name} for name in ("North", "Dock 1", "Dock 2", "A")
        ],
    )
    clean_values = (
        "EMP-1",
        "North",
        "2026-01-03",
        "Approved",
        "2026-01-05",
        "2026-01-06",
    )
    expected_repairs = [
        (1, *clean_values, "employee_id,campus,pay_status", 2, 0),
        (2, *clean_values, "pay_period_end,submitted_date", 1, 0),
        (3, *clean_values[:5], "2026-01-04", "approved_date", 0, 1),
        (7, "emp-2", "Dock 2", *clean_values[2:], "campus", 1, 0),
    ]
    assert_same_rows(
        repair_timesheets(spark, data_dir, output_dir).collect(), expected_repairs
    )

    store = TableStore(spark, output_dir)
    expected_log = [
        (1, "employee_id", " emp-1", "EMP-1"),
        (1, "campus", "Nortg", "North"),
        (1, "pay_status", "APPROVED ", "Approved"),
        (2, "pay_period_end", "3 Jan 2026", "2026-01-03"),
        (2, "submitted_date", "2026/01/05", "2026-01-05"),
        (3, "approved_date", "2026/01/04", "2026-01-04"),
        (7, "campus", "dock 2", "Dock 2"),
    ]
    assert_same_rows(store.read("change_log").collect(), expected_log)
    totals = collect_by_key(store.read("repair_summary"), "check_name")
    assert len(totals) == 8 and tuple(totals["invalid_campus_code"].values()) == (
        7,
        "invalid_campus_code",
        4,
        2,
        7,
    )
    assert sorted(collect_by_key(check_foreign_key(spark, output_dir))) == [4, 5]


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir", "empty_dir"])
def test_change_log_reproduces_output_and_repair_is_idempotent(
    spark, request, output_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    store = TableStore(spark, output_dir)
    repaired = collect_by_key(repair_timesheets(spark, data_dir, output_dir))
    expected = {
        row["row_id"]: row for row in read_rows(data_dir, "timesheets", keep_nan=True)
    }
    for row_id, field, old_value, new_value in store.read("change_log").collect():
        assert (expected[row_id][field], repaired[row_id][field]) == (
            old_value,
            new_value,
        )
        expected[row_id][field] = new_value
    assert_same_rows(store.read("timesheets").toArrow().to_pylist(), expected.values())

    store.replace("employees", read_table(spark, data_dir, "employees"))
    assert repair_timesheets(spark, output_dir).isEmpty()


def test_repair_rejects_source_dir_as_output_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="another output folder"):
        repair_timesheets(spark, empty_dir, f"{empty_dir}/")
