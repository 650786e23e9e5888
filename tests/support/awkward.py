"""Small edge-case tables with boundary values, duplicates, nulls and malformed text.

All people, addresses and malformed markup are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from tallyward.schemas import FACILITY_TYPES
from tests.support.markup import LABELS, cell, page
from tests.support.tables import write_tables

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_FACILITY_TYPES = [
    "",
    "Clinic ",
    "clinic",
    "Urgent_Care",
    "a/b=c%20+d",
    "2024",
    "\xfc\U0001f3e5",
]
ALL_FACILITY_TYPES = [*FACILITY_TYPES, "Clinic", *EDGE_CASE_FACILITY_TYPES]
UNICODE_NAMES = ["Zo\xeb", "Zoe\N{COMBINING DIAERESIS}", "Zo\U0001f600"]
FIRST_NAMES = ["Ann", " ann\t", "Anne", "An", "nAn", *UNICODE_NAMES, "", "\xa0"]
LAST_NAMES = ["Lee", "LEE\N{IDEOGRAPHIC SPACE}", "Le e", "", "\U0001f600" * 50]
ADDRESSES = [
    "1 Elm Row\nTown",
    " 1 ELM ROW\nTown ",
    "2 Oak\r\nWay",
    "3 Ash\rLane",
    'The "Old" Mill, back\\door\\',
    '"',
    '""',
    "#4",
    "\n",
    "",
    "null",
    *(f"{number} Long Road" for number in range(5, 25)),
]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1950, 2, 28),
    date(1964, 2, 29),
    date(1980, 12, 31),
]
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2000-06-30 23:59:59",
        "2000-11-01 00:00:00",
        "2000-11-01 00:00:01",
        "2001-03-31 12:00:00",
        "2001-04-01 02:30:00",
        "2001-06-23 23:59:59",
        "2001-06-24 00:00:00",
        "2001-06-30 23:59:59.999999",
        "2001-07-01 00:00:00",
        "2001-09-24 00:00:00",
        "2001-09-30 23:59:59",
        "2001-10-01 00:00:00",
    )
]
LANDING_DATES = [
    date(2000, 6, 30),
    date(2001, 3, 31),
    date(2001, 6, 30),
    date(2001, 7, 1),
    date(2001, 10, 8),
]
COSTS = [
    Decimal(text)
    for text in (
        "49.99",
        "50.00",
        "5000.00",
        "5000.01",
        "0.00",
        "-12.34",
        "99999999.99",
    )
]
DURATIONS = [14, 15, 37, 60, 61, 0, -45, 2**31 - 1, -(2**31)]

TIMESTAMP_TEXTS = [
    "2001-10-28 01:30:00",
    "\xa02001-04-01 02:30:00\r\n",
    "2000-02-29 23:59:59",
    "2001-02-29 10:00:00",
    "2001-10-05 24:00:00",
    "2001-10-05 23:59:60",
    "2001-10-05T10:00:00",
    "2001-10-5 10:00:00",
    "2001-10-05 10:00:00.5",
    "2001-10-05",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
    "\x1f2001-10-05 10:00:00",
    " ",
    None,
]
NUMBER_TEXTS = [
    *(
        "30",
        "+30.0",
        "-0030.000",
        "30.5",
        "\x8512.345\t",
        "-12.345",
        "0.004" + "9" * 50,
        "0" * 50 + "7",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "-99999999.995",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9" * 60,
        "1e3",
        ".5",
        "5.",
        "5d",
        "1,5",
    ),
    *("\N{ARABIC-INDIC DIGIT THREE}", "NaN", "Infinity", "", None),
]
ROSTERS = [
    ["id,name,age,email", "1,Ann,30,ann@a.example", "2,Bo,101,bo@b.example"],
    [
        '"id","name","age","email","is_active"',
        '1,"Lee, ""Al""",30,"\xe4.b-c@x.example",FALSE',
        "1,Lee,30,a+b@x.example,true",
        '2,"",,e\N{COMBINING ACUTE ACCENT}@x.example,True',
        '2,"",,e\N{COMBINING ACUTE ACCENT}@x.example,tRUE',
        '+3,"""",2147483648, c@x.example,yes',
        '9223372036854775808,",",-0,c@example,1',
        "007, padded ,3.5,c@x.example.,t",
        "4,too,5,many@x.example,true,fields",
        '5,bad"quote,5,d@x.example,true',
        '6,"open,5,d@x.example,true',
        '7,"closed"early,5,d@x.example,true',
        "",
        "8",
        ",,,,",
        '""',
        " ",
    ],
    [
        "",
        'bro"ken',
        "email,id,email,,Name, age",
        "first@x.example,1,second,,Ann,4.5",
        "x,2,y,,1,5",
    ],
    ["name,id,age,email"],
    ["", '"'],
    ['"a""b",', "true,-1", "FALSE,99999999999999999999"],
]
AVERAGES = [
    37.5,
    58.0,
    0.1 + 0.2,
    1e7,
    2e23,
    1e-7,
    5e-324,
    123456789.125,
    -38.0,
    -0.0,
    NAN,
    INFINITY,
    None,
]

_WEEKLY_REPORT_ROWS = [
    ("Clinic", "2025-11-20", "37.5"),
    ("Hospital", "2025-11-14", "58"),
    ("", "2025-11-20", "n/a"),
]
_CHART_HTML = (
    '<!-- <table id="chart-data-table"><tr><td>old</td></tr></table> -->'
    '<table data-id="chart-data-table"><tr><td>decoy</td></tr></table>'
    '<table title="a>b" id="chart-data-table"><thead><tr><th>Type</th></tr></thead>'
    '<tr class="r"><td> <b>A&amp;lt;B</b>&nbsp;</td><td></td><td>"1,5"\n2</td></tr><tr></tr><tr><td>cut'
)
PAGES = [
    (1, page(_WEEKLY_REPORT_ROWS)),
    (1, page([row[::-1] for row in reversed(_WEEKLY_REPORT_ROWS)], LABELS[::-1])),
    (
        1,
        page(
            [
                (" <tspan>Clinic</tspan>&nbsp;", "2025-11-20", "037.50"),
                *_WEEKLY_REPORT_ROWS[1:],
            ],
            extra=_CHART_HTML,
        ),
    ),
    (1, page([("Clinic", "2025-11-20", "37.50001"), *_WEEKLY_REPORT_ROWS[1:]])),
    (
        1,
        page(
            [
                ("Clinic", "2025-11-20", "37.6"),
                ("Hospital", "2025-11-31", "+58"),
                ("", "2025-11-20", "1"),
            ]
        ),
    ),
    (1, page([_WEEKLY_REPORT_ROWS[0], *_WEEKLY_REPORT_ROWS])),
    (1, page([])),
    (1, page(_WEEKLY_REPORT_ROWS, ("Visit Date", "Visit Date", "facility type"))),
    (1, page(_WEEKLY_REPORT_ROWS[:1], ("x", "x", ""))),
    (1, page(_WEEKLY_REPORT_ROWS, extra=cell("left over"))),
    (
        1,
        page(
            _WEEKLY_REPORT_ROWS,
            extra=f'<!--\n{cell("a")}--><text class="cell-text-note">b</text><!-- {cell("c")}',
        ),
    ),
    (
        2,
        page(
            [
                ("Clinic", "2025-11-20", "1"),
                ("Clinic", "2025-11-20", "2"),
                ("Clinic", "2025-11-20", "2"),
            ]
        ),
    ),
    (3, page([("Clinic", "2025-11-20", "0")])),
    (4, page([])),
    (99, page(_WEEKLY_REPORT_ROWS)),
    (None, page(_WEEKLY_REPORT_ROWS)),
    (None, None),
    (5, ""),
    (
        5,
        '<text class="cell-text">open<text x="1>2" class="a\tcell-text b">&lt;b&gt;\n&amp;amp;</text>',
    ),
    (
        5,
        '<textarea class="cell-text">a</textarea>'
        '<text data-class="cell-text">b</text><text class="cell-text">',
    ),
]
MAPPINGS = [
    ("src_patients", "nf3_patients", "address", "address", None),
    ("src_patients", "nf3_patients", "first_name", "last_name", "none"),
    ("src_patients", "nf3_patients", "patient_id", "external_id", "none"),
    ("src_patients", "nf3_patients", "landed_on", "date_of_birth", "none"),
    ("src_patients", "nf3_patients", "patient_id", "address", "none"),
    ("src_patients", "nf3_patients", "Address", "address", "none"),
    ("src_patients", "nf3_patients", None, None, "none"),
    ("src_patients", "nf3_patients", "absent", "address", "None"),
    ("elsewhere", "nf3_visits", "id", "id ", None),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case input tables to `data_dir` and return its path."""
    choice = random.Random(seed).choice

    def inject_nulls(*values):
        return tuple(None if choice(range(25)) == 0 else value for value in values)

    def make_facility():
        return (
            choice(["North", "North ", "South", "x" * 100]),
            choice(ALL_FACILITY_TYPES),
            choice(ADDRESSES),
            "City",
            "State",
        )

    def make_patient():
        return (
            choice(FIRST_NAMES),
            choice(LAST_NAMES),
            choice(BIRTH_DATES),
            choice(ADDRESSES),
        )

    def make_visit(timestamps):
        return (
            choice(range(8, 24)),
            choice(range(1, 9)),
            choice(timestamps),
            choice(COSTS),
            choice(DURATIONS),
        )

    def make_feed_record(record_id):
        ids = inject_nulls(choice(range(5)), choice(range(5)))
        timestamp_text = choice(TIMESTAMP_TEXTS[: choice([3, None])])
        received_at = datetime(
            2001, 10, 28, choice([5, 6]), choice([0, 30, 59]), 59, 999_999, UTC
        )
        return (
            record_id,
            *ids,
            timestamp_text,
            choice(NUMBER_TEXTS),
            choice(NUMBER_TEXTS),
            received_at,
        )

    source_visits = [
        (*inject_nulls(*make_visit(TIMESTAMPS)), choice(LANDING_DATES))
        for _ in range(900)
    ]
    feed_records = [make_feed_record(record_id) for record_id in range(300)]
    return write_tables(
        data_dir,
        src_facilities=[
            *(
                (
                    *inject_nulls(choice(range(2, 9)), *make_facility()),
                    choice(LANDING_DATES),
                )
                for _ in range(16)
            ),
            (1, "x" * 101, "Clinic", "", "", "y" * 51, LANDING_DATES[0]),
        ],
        src_patients=[
            *(
                (
                    *inject_nulls(choice(range(1, 50)), *make_patient()),
                    choice(LANDING_DATES),
                )
                for _ in range(90)
            ),
            (50, "x" * 51, "Lee", BIRTH_DATES[1], "", LANDING_DATES[0]),
            (None, None, None, None, None, LANDING_DATES[0]),
        ],
        src_visits=source_visits + source_visits[:60],
        visit_feed=feed_records + feed_records[:40],
        nf3_facilities=[
            (key, choice(range(1, 7)), *make_facility())
            for key in (1, 2, 3, 4, 5, 6, 7, 40)
        ],
        nf3_patients=[
            (key, choice(range(6, 22)), *make_patient()) for key in range(-40, 23)
        ],
        nf3_visits=[(3 * key, *make_visit(TIMESTAMPS[:8])) for key in range(600)],
        roster_lines=[
            (file_id, 10 * line_no - 15, line)
            for file_id, lines in enumerate(ROSTERS)
            for line_no, line in reversed(list(enumerate(lines)))
        ],
        mart_snapshots=_make_snapshot_rows(),
        report_pages=[
            (
                page_id,
                snapshot_id,
                datetime(2025, 11, 21 + page_id % 2, tzinfo=UTC),
                html,
            )
            for page_id, (snapshot_id, html) in enumerate(PAGES)
        ],
        column_mappings=[
            (mapping_id, *mapping) for mapping_id, mapping in enumerate(MAPPINGS)
        ],
    )


def _make_snapshot_rows() -> list[tuple]:
    midnight = datetime(2025, 11, 20)
    noon = datetime(2025, 11, 20, 12)
    return [
        (1, "\xa0Clinic ", noon, 37.5, "2025-11"),
        (1, "Hospital", datetime(2025, 11, 14), 58.0, "2025-11"),
        (1, "Hospital", datetime(2025, 11, 13, 23, 59), 1.0, "2025-10"),
        (1, None, midnight, NAN, None),
        (1, "Clinic", None, 2.0, None),
        *((2, "Clinic", midnight, average, "2025-11") for average in (1.0, 1.0, 2.0)),
        (3, "Clinic", midnight, -0.0, "2025-11"),
        (4, None, None, None, ""),
        (4, None, None, None, "202511"),
        *((6, "Clinic", noon, average, "2025-11 ") for average in AVERAGES),
        (7, "Clinic", midnight, 61.0, "2025-11"),
        (7, "Clinic", noon, 60.0, "2025-11"),
        (7, "Urgent Care", datetime(1969, 12, 31, 23, 59, 59), 1.0, "1969-12"),
        (8, "Clinic", datetime(2300, 1, 1), 1.0, "M\xe4rz/25%+"),
    ]
