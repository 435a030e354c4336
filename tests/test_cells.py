"""Test cell-level parsing and numeric expressions against plain Python references."""

import csv
import io
import math
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.numeric import clip, magnitude_bin, round_half_even
from loanloom.schema import MISSING_MARKERS, STATUS_TO_LABEL
from tests.support import spread


def evaluate(spark, expression: Column, values: list) -> list:
    return spread(spark, cell=values).select(expression).toArrow()[0].to_pylist()


def reference_parse_number(cell: str) -> float | None:
    text = cell.strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def test_number_parsing_matches_strict_reference(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("019.e-xpd ", repeat=length)
    ]
    texts += [
        *MISSING_MARKERS,
        "1e999",
        "-1e999",
        "inf",
        "9:",
        "0:1",
        " +4 ",
        "1" * 400,
    ]
    assert evaluate(spark, cells.number("cell"), texts) == [
        reference_parse_number(text) for text in texts
    ]


def test_percent_signs_are_stripped_only_in_percent_fields(spark):
    texts = ["10.65%", " 7 %", "%1%2", "%"]
    df = spread(spark, int_rate=texts, dti=texts)
    rates, ratios = df.select(*map(cells.field_number, df.columns)).toArrow().columns
    assert rates.to_pylist() == [10.65, 7.0, 12.0, None]
    assert ratios.to_pylist() == [None] * 4


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            cells.text,
            {**dict.fromkeys(MISSING_MARKERS), " n/a": "n/a", "NONE": "NONE", " ": ""},
        ),
        (
            cells.outcome,
            {**STATUS_TO_LABEL, "\u3000Default\t": 1, "default": None, "Current": None},
        ),
        (
            cells.job_length,
            {None: "Unknown", " N/A ": "Unknown", " 1 year": "1 year", "NA ": "NA"},
        ),
        (
            cells.home,
            {
                None: "NAN",
                "None": "NAN",
                "none": "OTHER",
                " Any": "OTHER",
                "own": "OWN",
            },
        ),
        (cells.fico_from_grade, {"A": 760, "G5": 600, "H": 670, "": 670, None: 670}),
        (
            cells.issue_month,
            {
                " mAR-2016": date(2016, 3, 1),
                "Jan-1899": None,
                "Xyz-2016": None,
                "Mar-16": None,
            },
        ),
    ],
    ids=["text", "outcome", "job length", "home", "credit score", "issue month"],
)
def test_text_cleaning_rules(spark, rule, expected):
    assert evaluate(spark, rule("cell"), list(expected)) == list(expected.values())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_cells_round_trip(spark, quoting):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"\n\\', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(3000)
    ] + [['"x", ' * 20_000, "", "end"]]

    def to_csv_record(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    cell_exprs = [
        cells.get_csv_cell(cells.split_csv_record("cell"), F.lit(position))
        for position in (1, 2, 3, 4)
    ]
    actual = evaluate(spark, F.array(cell_exprs), list(map(to_csv_record, rows)))
    assert actual == [[*row, None] for row in rows]


def test_rounds_half_to_even(spark):
    values = [0.125, 0.135, -0.125, 2.5, 0.12500000000000003, 0.1251, None]
    expected = [0.12, 0.14, -0.12, 2.5, 0.12, 0.13, None]
    assert evaluate(spark, round_half_even("cell", 2), values) == expected


def test_clip_preserves_nulls(spark):
    clipped = clip(F.col("cell"), 0, 5)
    assert evaluate(spark, clipped, [-1.0, 3.0, 9.0, None]) == [0.0, 3.0, 5.0, None]


def test_magnitude_bins_are_monotonic_across_double_range(spark):
    positive = [5e-324, 1e-300, 0.5, 1.0, 1.1, 1e6, 1.7e308]
    values = [-value for value in reversed(positive)] + [0.0] + positive
    bins = evaluate(spark, magnitude_bin("cell", 256), values)
    assert bins == sorted(set(bins))
