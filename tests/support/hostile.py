"""Random tables that satisfy only the documented key constraints. All data is synthetic and deliberately corrupted."""

import csv
import math
import random
from datetime import date, datetime, timedelta

from tallyproof.timesheets.tables import FIELDS, MEASURES
from tests.support.tables import CAMPUSES, csv_text

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    7.24,
    7.25,
    40.0,
    40.01,
    60.0,
    1e-7,
    400.0,
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "TBD",
        "2026-02-30",
        "2026-3-7",
        "03/07/2026",
        " 2026-01-03",
        "2026-01-03\n",
        "2026-01-03 09:30:00",
    ),
    *(
        "20260103",
        "2026-13-01",
        "2024-02-29",
        "2025-02-29",
        "1970-01-01",
        "1500-03-01",
        "9999-12-31",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "   ",
        "\t",
        "\xa0",
        "NULL",
        "null",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
    ),
    *(
        "back\\slash",
        "ends\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "gap\n\nline",
        "lone\rreturn",
        "#hash",
        "🌿 é|*",
    ),
]
EDGE_CASE_CAMPUSES = [
    "north",
    "NORTH ",
    "Nrth",
    "Nouth",
    "Dock 3",
    "Dock",
    "Café Row",
    "CAFÉ ROW",
    "xxSouth",
    "Gone",
]
GOOD_NUMBER_TEXTS = [
    "",
    " 5 ",
    "\t5\n",
    "+5.",
    "-.5",
    "1E2",
    "1e-2",
    "NaN",
    "-nan",
    "inf",
    "-INFINITY",
    "1e999",
    "007",
]
BAD_NUMBER_TEXTS = [
    " ",
    "12,50",
    "$14.00",
    "5d",
    "5f",
    "7:30",
    "0x10",
    "1_0",
    "1e",
    ".",
    "--1",
    "1 2",
    "infinit",
]


def generate_adversarial_tables(seed, size=600):
    """Generate skewed rows by table name. A third of the timesheets share a record ID, and a third share a job."""
    generator = _AdversarialDataGenerator(random.Random(seed), size)
    return {
        "timesheets": generator.timesheets(),
        "timesheet_raw": generator.raw_records(),
        "timesheet_corrections": generator.corrections(),
        "upload_files": generator.uploads(),
        "employees": generator.employees(),
        "supervisors": generator.supervisors(),
        "wage_floors": generator.wage_floors(),
        "expectation_rules": generator.rules(),
        **generator.order_tables(),
    }


class _AdversarialDataGenerator:
    def __init__(self, rng, size):
        self.chance = rng
        self.pick = rng.choice
        self.size = size

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return (
            self.pick(edge_cases) if self.chance.random() < edge_case_rate else default
        )

    def ids(self, count):
        return self.chance.sample(range(-50, 10**12), count - 3) + [-70, -60, 10**12]

    def label(self, prefix, cardinality):
        valid_id = (
            f"{prefix}-{self.mostly(self.chance.randrange(cardinality), [0], 0.33)}"
        )
        return self.mostly(valid_id, [None, "", valid_id.lower(), f"{valid_id} "], 0.08)

    def day(self):
        return date(2026, 2, 21) + timedelta(
            days=7 * self.chance.randrange(9) + self.pick([0, 0, 1, 2])
        )

    def moment(self):
        offset = timedelta(
            days=self.pick([0, 1, 7, 14, 15, 21, 28, 42]),
            microseconds=self.pick([0, 0, 1, -1]),
        )
        return self.mostly(
            self.pick([datetime(2026, 3, 1, 2, 30), datetime(2026, 3, 2)]) + offset,
            [None],
        )

    def fields(self):
        hours = self.pick([4.0, 10.0, 20.0, 38.25])
        rate = self.pick([8.0, 10.0, 12.5, 26.94])
        pay = round(hours * rate, 2)
        period_end = self.day()
        submitted_date = period_end + timedelta(days=self.pick([-1, 0, 1, 3, 3, 4, 30]))
        employee_id = self.label("EMP", 20)
        is_hot_key = employee_id == "EMP-0"
        return {
            "record_id": self.label("TS", self.size),
            "employee_id": employee_id,
            "employee_name": self.mostly("Ada Example", EDGE_CASE_TEXTS, 0.4),
            "campus": self.mostly(
                "North" if is_hot_key else self.pick(CAMPUSES),
                EDGE_CASE_CAMPUSES + EDGE_CASE_TEXTS[:8],
                0.15,
            ),
            "department": self.mostly(
                "Library" if is_hot_key else self.pick(["Library", "Mail, Post"]),
                EDGE_CASE_TEXTS[:3],
            ),
            "pay_period_end": self.mostly(str(period_end), EDGE_CASE_DATES),
            "hours_worked": self.mostly(hours, EDGE_CASE_NUMBERS),
            "hourly_rate": self.mostly(rate, EDGE_CASE_NUMBERS),
            "calculated_pay": self.mostly(
                pay,
                [pay + 0.02, pay - 0.03, -pay, pay * 10, pay / 100, *EDGE_CASE_NUMBERS],
                0.25,
            ),
            "pay_status": self.mostly(
                self.pick(["Approved", "Rejected", "Pending"]),
                [None, "", "approved", "Paid"],
            ),
            "submitted_date": self.mostly(str(submitted_date), EDGE_CASE_DATES),
            "approved_date": self.mostly(
                str(submitted_date + timedelta(days=self.pick([-2, 0, 0, 1, 2, 5]))),
                EDGE_CASE_DATES,
            ),
            "supervisor_id": self.mostly(self.label("SUP", 45), EDGE_CASE_TEXTS, 0.05),
        }

    def text_fields(self, malformed_rate):
        fields = self.fields()
        for name in MEASURES:
            text = self.mostly(
                None if fields[name] is None else repr(fields[name]), GOOD_NUMBER_TEXTS
            )
            fields[name] = self.mostly(text, BAD_NUMBER_TEXTS, malformed_rate)
        return fields

    def timesheets(self):
        rows = [self.fields() for _ in range(self.size)]
        rows += [
            row
            | self.mostly({}, [{"employee_name": None}, {"record_id": "TS-new"}], 0.5)
            for row in rows[:60]
        ]
        return [
            row
            | {
                "row_id": row_id,
                "batch_id": self.pick([1, 1, 1, *range(9)]),
                "sent_at": self.moment(),
            }
            for row_id, row in zip(self.ids(len(rows)), rows)
        ]

    def raw_records(self):
        batch_by_row_id = {
            row_id: self.chance.randrange(-2, 12) for row_id in self.ids(self.size // 2)
        }
        return [
            self.text_fields({3: 1.0, 4: 0.2, 9: 0.05}.get(batch_id, 0.0))
            | {"row_id": row_id, "batch_id": batch_id}
            for row_id, batch_id in batch_by_row_id.items()
        ]

    def corrections(self):
        change_types = [
            "replace",
            "replace",
            "replace",
            "void",
            "void",
            "VOID",
            "amend",
            None,
        ]
        rows = [
            self.fields()
            | {
                "correction_id": correction_id,
                "corrected_at": self.moment(),
                "change_type": self.pick(change_types),
            }
            for correction_id in self.ids(self.size)
        ]
        return rows + rows[:40]

    def upload_text(self):
        header = [*FIELDS, *self.pick([[], [], ["remarks"], ["note,\nlong", ""]])]
        self.chance.shuffle(header)
        header = self.mostly(
            header, [header[1:], [name.title() for name in header]], 0.15
        )
        newline = self.pick(["\n", "\r\n"])
        records = [self.text_fields(0.01) for _ in range(self.pick([0, 1, 5, 12]))]
        text = csv_text(
            records,
            header,
            lineterminator=newline,
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        suffix = self.pick(
            [
                "",
                "",
                newline * 2,
                f"1,2{newline}",
                "3," * 20,
                f'{newline}""{newline}',
                ",",
            ]
        )
        return self.mostly(
            text + suffix, [text.removesuffix(newline), newline + text], 0.3
        )

    def uploads(self):
        texts = [self.upload_text() for _ in range(40)] + [None, "", "\n", "just words"]
        texts += self.chance.choices(texts, k=25) + [None, ""]
        file_names = [None, "", "hours.csv", "../odd name?.gz"]
        row_counts = [None, 0, 1, 5]
        return [
            {
                "file_id": file_id,
                "file_name": self.pick(file_names),
                "declared_rows": self.pick(row_counts),
                "csv_text": text,
            }
            for file_id, text in zip(self.ids(len(texts)), texts)
        ]

    def employees(self):
        rows = [
            self.fields()
            | {
                "employee_id": self.pick(
                    ["", *(f"EMP-{number}" for number in range(16))]
                )
            }
            | {
                "start_date": self.mostly(self.day(), [None]),
                "end_date": self.mostly(self.day(), [None]),
            }
            for _ in range(45)
        ]
        return rows + rows[:5]

    def supervisors(self):
        parents = {node: f"SUP-{node - 1}" for node in range(1, 12)}
        parents |= {
            0: None,
            12: "SUP-12",
            13: "SUP-14",
            14: "SUP-15",
            15: "SUP-13",
            16: "",
            17: "SUP-unknown",
            18: None,
        }
        parents |= {node: f"SUP-{self.chance.randrange(40)}" for node in range(19, 40)}
        return [
            {"supervisor_id": f"SUP-{node}", "reports_to": parent}
            for node, parent in parents.items()
        ]

    def wage_floors(self):
        return [
            {
                "floor_id": floor_id,
                "campus": self.pick([None, "", "Gone", *CAMPUSES[:3]]),
                "effective_date": self.mostly(self.day(), [None]),
                "min_rate": self.pick([None, math.nan, 5.0, 9.0, 10.0, 13.0]),
            }
            for floor_id in self.ids(70)
        ]

    def rules(self):
        kinds = ["not_null", "unique", "between", "between", "in_set"]
        return [
            {
                "rule_id": rule_id,
                "suite_name": self.pick(["intake", None]),
                "kind": self.mostly(self.pick(kinds), [None, "Unique"]),
                "column_name": self.pick(
                    [
                        *MEASURES,
                        "campus",
                        "pay_status",
                        "record_id",
                        "row_id",
                        "Campus",
                        None,
                    ]
                ),
                "min_value": self.pick([None, 0.0, 10.0, 50.0]),
                "max_value": self.pick([None, 10.0, math.inf]),
                "strict_min": self.pick([None, True, False]),
                "value_set": self.pick(
                    [None, [], ["North", "", "Approved"], ["North"], ["North", None]]
                ),
                "mostly": self.pick([None, None, 0.0, 0.5, 0.9, 1.0, 1.5, -0.1]),
            }
            for rule_id in self.ids(70)
        ]

    def order_tables(self):
        def generate_amount():
            return self.mostly(self.pick([1.0, 10.0, 100.0]), EDGE_CASE_NUMBERS, 0.3)

        def generate_skewed_key(cardinality):
            return self.mostly(self.chance.randrange(cardinality), [0], 0.33)

        line_items = [
            {
                "l_orderkey": generate_skewed_key(90) + 5,
                "l_partkey": self.mostly(generate_skewed_key(25), [None]),
                "l_linenumber": self.pick([None, 1, 2, 3]),
                "l_quantity": generate_amount(),
                "l_extendedprice": generate_amount(),
                "l_shipdate": self.moment(),
            }
            for _ in range(200)
        ]
        event_types = [None, "", "click", "Click", "view", "error"]
        return {
            "lineitem": line_items,
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": self.mostly(1, [None]),
                    "o_orderdate": self.moment(),
                }
                for key in range(80)
            ],
            "part": [
                {"p_partkey": key, "p_retailprice": generate_amount()}
                for key in range(20)
            ],
            "customer": [
                {"c_custkey": key, "c_acctbal": generate_amount()} for key in range(60)
            ],
            "events": [
                {"event_id": 1, "event_type": self.pick(event_types)} for _ in range(40)
            ],
        }
