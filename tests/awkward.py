"""Generators for small random tables full of edge cases: nulls, ties, duplicates and extreme values.

All values, including the malformed CSV lines, are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from loanloom.schemas import MAIN_VALUES, SOURCES, TABLES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
POOLED_CLIENT = 100007

_CLIENT_IDS = [*range(100000, 100260), -5, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
_TEXTS = [
    "Cash",
    "CASH",
    "Cash ",
    "",
    'say "no", twice',
    "back\\slash",
    "Ünï",
    "￮",
    "😀",
    "x" * 40_000,
]
_AMOUNTS = [0.0, -0.0, -12.5, 0.1, 0.2, 0.3, 1.005, 100.0, 100.0, 250.25, 1200.0, 9e7]
_DAYS = [-400, -366, -365, -30, -29, -28, -1, 0, 3]

# Maps each column to (typical values, edge cases that occasionally replace them).
_VALUES_BY_COLUMN = {
    "sk_id_curr": (_CLIENT_IDS, []),
    "sk_id_bureau": (range(60), [2**40]),
    "sk_id_prev": (range(30), [2**40]),
    "target": ([0, 0, 0, 1], [2, -1]),
    "name_contract_type": (["Cash", "Revolving"], _TEXTS[:-1]),
    "organization_type": (_TEXTS[:-1], _TEXTS[-1:]),
    "amt_income_total": ([500.0, 1000.0, 2000.0], [0.0, -1.0, 1e12]),
    "amt_credit": ([1000.0, 1000.0, 2000.0, 4000.0, 4000.01], [0.0, -3.0, 0.001, 1e15]),
    "region_population_relative": (
        [0.01, 0.01, 0.02, 0.1 + 0.2, 0.3],
        [0.0, -0.0, -1.0],
    ),
    "ext_source_1": ([0.1, 0.5, 0.9], [0.0, -0.0, 1e-300, -0.2]),
    "ext_source_2": ([index / 40 for index in range(41)], [math.nextafter(0.5, 1)]),
    "ext_source_3": ([None], []),
    "credit_active": (["Active", "Closed"], ["active"]),
    "status": (list("000123CX"), ["c", "", "5", "6", "01", "1\n"]),
    "name_contract_status": (
        ["Approved", "Approved", "Refused", "Withdrawn", "Lapsed"],
        ["APPROVED"],
    ),
    "months_balance": (range(-13, 1), [INT_MIN, INT_MAX]),
    "sk_dpd": ([0, 0, 0, 0, 0, 1, 1, 30, 30, 31], [-4, 60, 61, 90, 91, INT_MAX]),
    "cnt_payment": ([1, 6, 12, 48], [0, 600]),
    "cnt_instalment_future": ([0, 1, 5], [-1, INT_MAX]),
    "num_instalment_version": ([1], [2]),
    "num_instalment_number": ([1, 2, 3], []),
}
_VALUES_BY_TYPE = {
    "int": (_DAYS, [INT_MIN, INT_MAX]),
    "double": (_AMOUNTS, []),
    "string": (["Y", "N"], _TEXTS[:-1]),
}

_MALFORMED_FIELDS = [
    *(
        "n/a",
        '"12,5"',
        " 1",
        "1 ",
        "1.",
        ".5",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "１",
        "-",
        "1\r",
    ),
    *(
        "1.0",
        "1e3",
        "+7",
        "-0",
        "0" * 30 + "1",
        '""',
        '"5"',
        "1E+2",
        "1e400",
        "1e-400",
        "9" * 25,
    ),
    *(
        str(bound + offset)
        for bound in (2**31, -(2**31), 2**63, -(2**63))
        for offset in (-1, 0)
    ),
    *('"open', 'mid"dle', '"a"b', '"a""', '""""', '","', "a,b", '"1""2"'),
]


def _generate_value(field, rng: random.Random):
    typical_values, edge_cases = (
        _VALUES_BY_COLUMN.get(field.name)
        or _VALUES_BY_TYPE[field.dataType.simpleString()]
    )
    draw = rng.random()
    return (
        None
        if draw < 0.05
        else rng.choice(edge_cases if edge_cases and draw < 0.12 else typical_values)
    )


def _generate_rows(
    table_name: str, count: int, rng: random.Random, columns=None
) -> list[dict]:
    schema = TABLES[table_name]
    rows = [
        {
            column: _generate_value(schema[column], rng)
            for column in columns or schema.names
        }
        for _ in range(count)
    ]
    if table_name.startswith("application"):
        for row in rng.sample(rows, count // 20):
            row[rng.choice(["amt_credit", "amt_income_total"])] = rng.choice(
                [math.nan, math.inf, -math.inf]
            )
    elif "sk_id_curr" in schema.names:
        for row in rng.sample(rows, count // 3):
            row["sk_id_curr"] = POOLED_CLIENT
    return rows


def _add_duplicates(
    rows: list[dict], table_name: str, rng: random.Random
) -> list[dict]:
    """Add exact duplicates and near-duplicates with one column regenerated, then shuffle the rows."""
    mutable_fields = [
        field for field in TABLES[table_name] if field.name != "ingest_date"
    ]
    mutations = [
        (row, rng.choice(mutable_fields)) for row in rng.sample(rows, len(rows) // 6)
    ]
    near_duplicates = [
        row | {field.name: _generate_value(field, rng)} for row, field in mutations
    ]
    all_rows = rows + near_duplicates + rng.sample(rows, len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _generate_snapshots(rng: random.Random) -> list[dict]:
    clients = _generate_rows(
        "application_snapshots", 80, rng, ["sk_id_curr", *MAIN_VALUES]
    )
    days = [
        date(2025, 9, 30),
        date(2025, 10, 1),
        date(2025, 12, 31),
        date(2026, 1, 9),
        date(2026, 1, 10),
    ]
    rows = [
        row | {"ingest_date": day} for day in days for row in rng.sample(clients, 65)
    ]
    invalid_snapshots = [
        {"sk_id_curr": 100001, "ingest_date": day}
        for day in (date(2025, 1, 1), date(2026, 1, 2))
    ]
    return _add_duplicates(rows, "application_snapshots", rng) + invalid_snapshots


def _generate_change_feed(rng: random.Random) -> list[dict]:
    rows = _generate_rows("application_feed", 250, rng, ["sk_id_curr", *MAIN_VALUES])
    for change_id, row in enumerate(rows):
        # Covers a DST transition: clocks in Paris skip from 02:00 to 03:00 on this date.
        changed_at = datetime(2026, 3, 29) + timedelta(minutes=30 * rng.randrange(10))
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 72]), microseconds=rng.choice([0, 1])
        )
        row.update(
            change_id=change_id, changed_at=changed_at, received_at=changed_at + delay
        )
        row["is_deleted"] = rng.random() < 0.2
    all_rows = rows + rng.sample(rows, 30)
    return rng.sample(all_rows, len(all_rows))


def generate_csv_line(row: dict, rng: random.Random) -> str:
    fields = ["" if value is None else str(value) for value in row.values()]
    quote_all = rng.random() < 0.2
    fields = [
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or '"' in field or "," in field
            else field
        )
        for field in fields
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    return ",".join(fields)


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    lines_by_file = {
        ("bureau", "only_header.csv"): [],
        ("Bureau", "unknown_source.csv"): ["1,2"],
    }
    for name, schema in SOURCES.items():
        for file_index in range(2):
            lines = [
                generate_csv_line(row, rng) for row in _generate_rows(name, 70, rng)
            ]
            edge_case_lines = [
                "",
                " ",
                ",".join(schema.names),
                "," * (len(schema) - 1),
                lines[0],
                lines[1][:9],
            ]
            lines_by_file[name, f"{name}_{file_index}.csv"] = lines + edge_case_lines
    rows = [
        {
            "source_name": name,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (name, file_name), lines in lines_by_file.items()
        for line_no, text in enumerate(
            [",".join(SOURCES[name.lower()].names), *lines], start=1
        )
    ]
    return [
        row | {"line_id": line_id}
        for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        name: _add_duplicates(_generate_rows(name, 400, rng), name, rng)
        for name in SOURCES
    }
    return tables | {
        "application_snapshots": _generate_snapshots(rng),
        "application_feed": _generate_change_feed(rng),
        "csv_lines": _generate_csv_lines(rng),
        "bureau_parties": _add_duplicates(
            _generate_rows("bureau_parties", 30, rng), "bureau_parties", rng
        ),
    }
