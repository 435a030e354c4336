"""Tests for the CSV and synthetic loan sources. All file contents are fictitious test data."""

import csv
import gzip
import io
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from loanloom.ingest.export_files import ingest_raw_files, load_files
from loanloom.schema import LOAN_FIELDS, DataError
from loanloom.sources import csv_files, synthetic
from loanloom.sources.csv_files import read_csv_files
from loanloom.tuning import default_settings
from tests.support import to_sorted_pandas, read_json_rows, collect_tuples

# Force 200-byte input splits that can share a task, and count their lines in small Arrow batches.
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize(
    ("line_ending", "characters"), [("\n", 'é,"\n'), ("\r\n", 'é,"\n'), ("\n", 'é,"')]
)
def test_records_stay_intact_across_split_boundaries(
    spark, tmp_path, line_ending, characters, any_size
):
    rng, expected = random.Random(5), []
    for name, num_records in {
        "big.csv": 400,
        **{f"small{n}.csv": 3 for n in range(9)},
    }.items():
        records = []
        for _ in range(num_records):
            buffer = io.StringIO()
            lengths = rng.choices([0, 1, 2, 5, 300], [9, 9, 9, 9, 1], k=3)
            csv.writer(buffer).writerow(
                "".join(rng.choices(characters, k=k)) for k in lengths
            )
            records.append(buffer.getvalue().removesuffix("\r\n"))
        (tmp_path / name).write_bytes(line_ending.join(records).encode())
        expected += [
            (name, record_no, record) for record_no, record in enumerate(records)
        ]

    with default_settings(spark, TINY_SPLIT_SETTINGS):
        files = read_csv_files(spark, str(tmp_path))
        assert collect_tuples(files.records) == expected
        assert collect_tuples(files.headers) == [
            (name, text, None) for name, n, text in expected if not n
        ]


def test_unescaped_quote_parsing_matches_python_csv_reader(spark, tmp_path, output):
    rng = random.Random(7)
    body = "".join(rng.choices(['"', '""', ",", "\n", "x", "y "], k=4000)) + '\nz",z\n'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"remark,loan_status,id\n{body}")
    expected = [
        (record_no, *(cell or None for cell in [*row, "", "", ""][:3]))
        for record_no, row in enumerate(csv.reader(io.StringIO(body)), 1)
    ]
    with default_settings(spark, TINY_SPLIT_SETTINGS):
        raw_df = ingest_raw_files(read_csv_files(spark, str(tmp_path / "in")), output)
    assert (
        collect_tuples(raw_df, "record_no", "remark", "loan_status", "id") == expected
    )


def test_rejects_only_malformed_files_and_allows_duplicate_file_names(
    spark, tmp_path, output, monkeypatch, caplog
):
    monkeypatch.setattr(csv_files, "MOST_LINES_PER_RECORD", 10)
    cases = {
        "long.csv": ('"' + "\n" * 20 + '",Default\n', "overlong_record"),
        "open.csv": ('x,Default\n"y,Default\n', "unclosed_quote"),
        "q 1+é/loans.csv": ('5" pipe fitter,Default\n', "ok"),
        "q=2/deep/loans.csv": ('"two\nlines",Fully Paid\n', "ok"),
    }
    for name, (body, _) in cases.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(f"emp_title,loan_status\n{body}")
    loaded_df = load_files(read_csv_files(spark, str(tmp_path / "in")), output)
    assert collect_tuples(loaded_df, "file_id", "loan_status") == list(
        zip(list(cases)[2:], [1, 0])
    )
    verdicts = collect_tuples(
        spark.read.parquet(output.location("files")), "file_id", "verdict"
    )
    assert verdicts == [(name, verdict) for name, (_, verdict) in cases.items()]
    assert "2 files are rejected and 2 lack columns, of 4" in caplog.text


def test_row_cap_keeps_only_leading_records(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text(
        "id,loan_status\n" + "Notes\n" * 60 + "7,Default\n" * 900
    )
    with default_settings(spark, TINY_SPLIT_SETTINGS):
        files = read_csv_files(spark, str(tmp_path / "*.csv"), row_cap=30)
    assert files.records.count() == 1 + 60 + 30
    loaded_df = load_files(files, output, row_cap=30)
    assert collect_tuples(loaded_df, "file_id", "record_no") == [
        ("a.csv", n) for n in range(61, 91)
    ]


@pytest.mark.parametrize("record", ["Default\n", '"De\nfault"\n'])
def test_raises_when_input_splits_change(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text("loan_status\n" + record * 200)
    files = read_csv_files(spark, str(tmp_path))
    with default_settings(spark, TINY_SPLIT_SETTINGS), pytest.raises(
        PySparkException, match="changed"
    ):
        files.records.collect()


def test_files_with_different_schemas_load_into_one_table(
    spark, tmp_path, output, caplog
):
    files = {
        "a.csv": "\ufeff Loan_Status ,int_rate,FICO_RANGE_HIGH\nNotes offered\nFully Paid,9%,704\n",
        "b.csv.gz": 'id,"grade","loan_status"\n"Notes offered"\n, b2,Charged Off\n3,A,Current\n',
        "c.csv": "grade\nA\n",
        "d.csv": "loan_status,dti,DTI\nDefault,1,2\n",
        "e.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / "in" / name).write_bytes(maybe_compress(content.encode()))

    loaded_df = load_files(read_csv_files(spark, str(tmp_path / "in")), output)

    assert collect_tuples(
        loaded_df, "file_id", "record_no", "int_rate", "fico_range_low", "loan_status"
    ) == [
        ("a.csv", 2, 9.0, 700.0, 0),
        ("b.csv.gz", 2, None, 720.0, 1),
    ]
    verdicts = collect_tuples(
        spark.read.parquet(output.location("files")), "file_id", "verdict"
    )
    assert verdicts == list(
        zip(files, ["ok", "ok", "no_status", "repeated_name", "no_status"])
    )
    assert read_json_rows(output, "load_counts") == [
        {"raw_rows": 4, "cleaned_rows": 2, "default_rate": 0.5}
    ]
    assert "file d.csv is rejected: repeated_name" in caplog.text
    assert "file a.csv lacks these columns: annual_inc," in caplog.text


def test_strict_load_reports_record_with_unparseable_percentage(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_text(
        "int_rate,loan_status\n9%,Fully Paid\nten,Current\n"
    )
    files = read_csv_files(spark, str(tmp_path / "a.csv"))
    with pytest.raises(DataError, match="'a.csv', 'record_no': 2, 'int_rate': 'ten'"):
        load_files(files, output, strict=True)
    assert load_files(files, output, row_cap=1, strict=True).count() == 1


def test_synthetic_loans_match_expected_schema_and_distributions(spark):
    loans_df = synthetic.synthetic_loans(spark, 60_000)
    assert dict(loans_df.dtypes) == {
        "loan_id": "bigint",
        **LOAN_FIELDS,
        "loan_status": "int",
    }

    result = to_sorted_pandas(loans_df, "loan_id")
    for field, proportions in synthetic.CATEGORY_PROPORTIONS.items():
        observed = result[field].value_counts(normalize=True).to_dict()
        assert observed == pytest.approx(proportions, abs=0.01)
    for field in LOAN_FIELDS:
        expected = synthetic.MISSING_RATES.get(field, 0)
        assert result[field].isna().mean() == pytest.approx(expected, abs=0.004)
    means = {"dti": 80 / 7, "fico_range_low": 700, "revol_util": 40, "open_acc": 11}
    assert result[list(means)].mean().to_dict() == pytest.approx(means, rel=0.01)
    assert np.log(result["annual_inc"].median()) == pytest.approx(10.8, abs=0.02)
    assert result["loan_amnt"].between(1000, 40_000).all()
    assert result["int_rate"].corr(result["dti"]) > 0.8
    assert 0.012 < result["loan_status"].mean() < 0.024
    assert result["loan_status"].corr(result["int_rate"]) > 0.015


def test_smaller_synthetic_dataset_is_prefix_of_larger_with_same_seed(spark):
    small, large, reseeded = (
        collect_tuples(synthetic.synthetic_loans(spark, size, seed))
        for size, seed in ((50, 1), (80, 1), (50, 2))
    )
    assert large[:50] == small != reseeded
