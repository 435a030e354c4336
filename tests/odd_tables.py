"""Small edge-case tables with missing values, ties, duplicates and skewed keys.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schema import (
    LOAN_COLUMNS,
    MISSING_MARKERS,
    NUMERIC_FIELDS,
    STATUS_TO_LABEL,
    TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_VALUES = {
    "term": [
        "36 months",
        "36 months",
        "60 months",
        " 60 months",
        "60 MONTHS",
        "",
        None,
    ],
    "grade": [*"AABBCDG", "b", " C", "B3", "H", "", None],
    "emp_length": [
        "< 1 year",
        "1 year",
        "2 years",
        "10+ years",
        "Unknown",
        " n/a",
        "nan ",
        None,
    ],
    "home_ownership": [
        "RENT",
        "OWN",
        " rent\u00a0",
        "any",
        "NONE",
        "nan",
        "Stra\u00dfe",
        None,
    ],
    "purpose": [
        "car",
        "car",
        "Car",
        "car ",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f3e0",
    ]
    + ['a "b",\nc', "it's ${odd} \\", "", None],
}
_NUMERIC_RANGES = {
    "loan_amnt": (500, 40_000, -2),
    "int_rate": (5, 30, 1),
    "annual_inc": (10_000, 250_000, 2),
    "dti": (0, 40, 2),
    "delinq_2yrs": (0, 2, 0),
    "fico_range_low": (600, 850, -1),
    "open_acc": (1, 30, 0),
    "pub_rec": (0, 1, 0),
    "revol_util": (0, 120, 1),
}
_MALFORMED_NUMBERS = [
    *(
        " 7\t",
        "\u00a08.5\u2003",
        "1%2",
        "%",
        " ",
        ".5",
        "5.",
        "+3",
        "-0",
        "1e4",
        "1E-2",
        "007",
    ),
    *(
        "1d",
        "2f",
        "0x1p3",
        "12,500",
        "1 2",
        "1e",
        "1e999",
        "inf",
        "Infinity",
        "tbd",
        "\u0663",
    ),
    *("\x017", "7\x1f", None),
]
_EDGE_CASE_STATUSES = ["\tFully Paid\u00a0", "fully paid", "Current", " ", "NA", None]
_STATUSES = [*STATUS_TO_LABEL, "Fully Paid", *_EDGE_CASE_STATUSES]
_PORTFOLIOS = [1, 1, 1, 2, 3, 4, 99]
_EXPORT_DATES = [date(2019, 1, 15), date(2019, 4, 15), date(2019, 7, 15)]
_MIDNIGHT = datetime(2019, 4, 15)
_HOT_LOAN_ID = 7


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all eight tables."""
    chance = random.Random(20)
    return {
        "loans": _loans(chance),
        "loan_scores": _generate_scores(chance),
        "applications": _generate_applications(chance),
        "loan_exports": _exports(chance),
        "export_records": _generate_export_records(chance),
        "status_updates": _generate_updates(chance),
        "portfolios": [
            {
                "portfolio_id": 1,
                "portfolio_name": "One",
                "low_cut": 0.5,
                "medium_cut": 0.2,
            },
            {
                "portfolio_id": 2,
                "portfolio_name": "One",
                "low_cut": math.nan,
                "recovery_rate": 0.0,
            },
            {"portfolio_id": 3, "medium_cut": 0.6, "recovery_rate": math.nan},
            {"portfolio_id": 5, "portfolio_name": "Unused"},
        ],
        "recovery_rates": [
            {"purpose": "car", "valid_from": date(2014, 1, 1), "recovery_rate": 0.3},
            {"purpose": "car", "valid_from": date(2015, 6, 30), "recovery_rate": None},
            {"purpose": "car", "valid_from": date(2016, 1, 1), "recovery_rate": 0.55},
            {
                "purpose": "Car",
                "valid_from": date(2000, 1, 1),
                "recovery_rate": math.nan,
            },
            {"purpose": "", "valid_from": date(2000, 1, 1), "recovery_rate": 1.0},
        ],
    }


def write(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write `tables` to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    for name in TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write `rows` to a single Parquet file using the schema of `table_name`."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def _random_number(chance: random.Random, field: str) -> float:
    low, high, digits = _NUMERIC_RANGES[field]
    return round(chance.uniform(low, high), digits)


def _random_typed_fields(chance: random.Random) -> dict:
    edge_values = [None, math.nan, 0.0, -1.0, 999.0]
    numeric_values = {
        field: (
            chance.choice(edge_values)
            if chance.random() < 0.2
            else _random_number(chance, field)
        )
        for field in NUMERIC_FIELDS
    }
    return numeric_values | {
        field: chance.choice(values) for field, values in _TEXT_VALUES.items()
    }


def _random_raw_fields(chance: random.Random) -> dict:
    def random_raw_value(field: str) -> str | None:
        valid = f"{_random_number(chance, field)}{chance.choice(['', '', '', '%'])}"
        edge_values = [
            chance.choice(_MALFORMED_NUMBERS),
            chance.choice(MISSING_MARKERS),
        ]
        return chance.choice([valid, valid, valid, *edge_values])

    months = [
        "Mar-2016",
        " dEC-2011\t",
        "Jan-1900",
        "Jan-1899",
        "Abc-2016",
        "March-2016",
        None,
    ]
    return {
        **_random_typed_fields(chance),
        **{field: random_raw_value(field) for field in NUMERIC_FIELDS},
        "fico_range_high": random_raw_value("fico_range_low"),
        "issue_d": chance.choice(months),
        "loan_status": chance.choice(_STATUSES),
    }


def _random_timestamp(chance: random.Random) -> datetime | None:
    offsets = [timedelta(days=days) for days in (-100, -15, 0, 0, 1, 6, 7, 120)]
    timestamp = (
        _MIDNIGHT
        + chance.choice(offsets)
        - timedelta(microseconds=chance.choice([0, 0, 1]))
    )
    return None if chance.random() < 0.1 else timestamp


def _with_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    """Return `rows` shuffled, with some duplicated and one making up about a third of the result."""
    all_rows = rows + chance.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
    return chance.sample(all_rows, len(all_rows))


def _loans(chance: random.Random) -> list[dict]:
    issue_dates = [
        date(2013, 12, 31),
        date(2014, 1, 1),
        date(2015, 6, 30),
        date(2017, 2, 28),
        None,
    ]
    return [
        {
            "loan_id": loan_id,
            "portfolio_id": chance.choice([*_PORTFOLIOS, None]) if loan_id else 1000,
            "issue_date": chance.choice(issue_dates),
            **_random_typed_fields(chance),
            "loan_status": int(chance.random() < 0.3),
        }
        for loan_id in range(-3, 237)
    ]


def _generate_scores(chance: random.Random) -> list[dict]:
    edge_values = [
        0.0,
        -0.0,
        1.0,
        0.15,
        0.35,
        0.5,
        None,
        math.nan,
        *np.linspace(0.05, 0.6, 50)[::7],
    ]
    models = {
        "champion": lambda: chance.choice(
            [chance.random(), chance.choice(edge_values)]
        ),
        "Coarse": lambda: round(chance.random() / 2, 1),
        "constant": lambda: 0.2,
        "crowded": lambda: 0.3 + chance.random() * 1e-7,
        "hopeless": lambda: 0.99,
        "silent": lambda: chance.choice([None, math.nan]),
    }
    score_keys = [
        (loan_id, name)
        for loan_id in range(-3, 250)
        for name in models
        if chance.random() < 0.6
    ]
    scores = [(loan_id, name, models[name]()) for loan_id, name in score_keys] + [
        (0, "lonely", 0.1)
    ]
    return [
        {
            "loan_id": loan_id,
            "model_name": name,
            "scored_at": _MIDNIGHT,
            "default_prob": score,
        }
        for loan_id, name, score in scores
    ]


def _generate_applications(chance: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": application_id,
            "submitted_at": _random_timestamp(chance),
            "received_at": _MIDNIGHT,
            **_random_typed_fields(chance),
            **chance.choice([{}, {}, {"purpose": "boat"}, {"home_ownership": "TENT"}]),
        }
        for application_id in range(120)
    ]
    return _with_duplicates(chance, rows)


def _exports(chance: random.Random) -> list[dict]:
    junk_rows = [
        {"loan_amnt": "NOTES offered by a made-up lender"},
        {"loan_amnt": "Total amount funded: 12"},
        {"loan_amnt": "notes", "loan_status": "Fully Paid"},
    ]
    return [
        {
            "row_id": row_id,
            "portfolio_id": chance.choice(_PORTFOLIOS),
            "export_date": chance.choice(_EXPORT_DATES),
            "loan_id": chance.choice(
                [_HOT_LOAN_ID, _HOT_LOAN_ID, None, *chance.sample(range(90), 3)]
            ),
            **fields,
        }
        for row_id, fields in enumerate(
            junk_rows + [_random_raw_fields(chance) for _ in range(400)], -5
        )
    ]


def _generate_updates(chance: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "loan_id": chance.choice(
                [_HOT_LOAN_ID, _HOT_LOAN_ID, None, *chance.sample(range(110), 3)]
            ),
            "status_at": _random_timestamp(chance),
            "received_at": _MIDNIGHT,
            "loan_status": chance.choice(_STATUSES),
        }
        for update_id in range(300)
    ]
    return _with_duplicates(chance, rows)


def _generate_export_records(chance: random.Random) -> list[dict]:
    def columns_except(*excluded: str) -> list[str]:
        included = [
            name for name in (*LOAN_COLUMNS, "fico_range_high") if name not in excluded
        ]
        return chance.sample(included, len(included))

    def to_csv_record(fields: Sequence) -> str:
        buffer = io.StringIO()
        quoting = chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    file_specs = {
        "large": (["", *columns_except()], 260),
        "band top only": (columns_except("fico_range_low", "emp_length"), 30),
        "grade only": (
            columns_except("fico_range_low", "fico_range_high", "home_ownership"),
            30,
        ),
        "no score": (
            columns_except("fico_range_low", "fico_range_high", "grade", "dti"),
            20,
        ),
        "status only": (["loan_status"], 10),
        "no status": (columns_except("loan_status"), 5),
        "repeated name": (["grade", *columns_except()], 5),
        "header only": (columns_except(), 0),
        "no header": (columns_except(), 5),
    }
    rows = []
    for file_id, (scenario, (columns, num_rows)) in enumerate(file_specs.items()):
        header = [chance.choice([name, f" {name.upper()}\t"]) for name in columns]
        body = [
            [fields.get(name) for name in columns]
            for fields in map(_random_raw_fields, [chance] * num_rows)
        ]
        body = [
            chance.choice([row, row, row, row[:-3] or row, [*row, "extra"]])
            for row in body
        ]
        junk_rows = [
            ["Notes offered, as made up"],
            header,
            ["Total: 3"],
            ["OFFERED", "x"],
            *body[:2],
        ]
        records = (
            [header, *chance.sample(body + junk_rows, num_rows + len(junk_rows))]
            if num_rows
            else [header]
        )
        rows += [
            {
                "file_id": file_id,
                "record_no": i + i // 50,
                "record_text": to_csv_record(fields),
            }
            for i, fields in enumerate(records)
            if i or scenario != "no header"
        ]
    return chance.sample(rows, len(rows))
