"""DuckDB reference queries for the ingest jobs, written independently to verify the Spark code."""

_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELDS = (
    "loan_amnt term int_rate grade emp_length home_ownership annual_inc purpose dti delinq_2yrs "
    "fico_range_low open_acc pub_rec revol_util"
).split()
_NUMERIC_COLUMNS = (
    "loan_amnt int_rate annual_inc dti delinq_2yrs fico_range_low open_acc pub_rec revol_util"
).split()
_COLUMNS = ", ".join([*_FIELDS, "loan_status"])


def trim_sql(cell: str) -> str:
    """Return SQL that trims leading and trailing whitespace from a cell."""
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def marker_to_null_sql(cell: str) -> str:
    """Return SQL that replaces a missing-value marker with null."""
    return f"(CASE WHEN {cell} NOT IN {_NULL_MARKERS} THEN {cell} END)"


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite decimal number, or null if invalid."""
    trimmed = trim_sql(
        f"replace({cell}, '%', '')" if cell in ("int_rate", "revol_util") else cell
    )
    return f"""(CASE WHEN regexp_full_match({trimmed}, '{_DECIMAL_PATTERN}')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END)"""


def label(status: str) -> str:
    """Return SQL that maps a status cell to its 0/1 outcome."""
    return f"""(CASE
        WHEN {trim_sql(status)} IN ('Charged Off', 'Default', 'Late (31-120 days)', 'Late (16-30 days)',
            'Does not meet the credit policy. Status:Charged Off') THEN 1
        WHEN {trim_sql(status)} IN ('Fully Paid', 'Does not meet the credit policy. Status:Fully Paid')
            THEN 0 END)"""


def grade_or_other_sql(grade: str) -> str:
    """Return SQL that keeps grades A to G and maps anything else to 'other'."""
    return f"(CASE WHEN {grade} SIMILAR TO '[A-G]' THEN {grade} ELSE 'other' END)"


def _upper_sql(cell: str) -> str:
    """Return SQL that cleans and uppercases a cell.

    DuckDB maps characters one to one, whereas Unicode, Python and Spark expand a sharp s to "SS".
    """
    return f"upper(replace({trim_sql(marker_to_null_sql(cell))}, 'ß', 'ss'))"


def _fico_by_grade_sql(grade: str) -> str:
    return f"""(CASE left({grade}, 1) WHEN 'A' THEN 760 WHEN 'B' THEN 720 WHEN 'C' THEN 690
        WHEN 'D' THEN 660 WHEN 'E' THEN 640 WHEN 'F' THEN 620 WHEN 'G' THEN 600
            ELSE 670 END)::DOUBLE"""


def _is_banner_sql(first_cell: str) -> str:
    return f"""({marker_to_null_sql("loan_status")} IS NULL
        AND coalesce(regexp_matches(lower({first_cell}), 'notes|offered'), false))"""


def _parse_fields_sql(source: str) -> str:
    emp_length = trim_sql(marker_to_null_sql("emp_length"))
    ownership = _upper_sql("home_ownership")
    return f"""SELECT * REPLACE (
        {", ".join(f"{number(name)} AS {name}" for name in [*_NUMERIC_COLUMNS, "fico_range_high"])},
        {trim_sql(marker_to_null_sql("term"))} AS term,
        {_upper_sql("grade")} AS grade,
        CASE WHEN {emp_length} NOT IN ('nan', 'n/a', 'N/A') THEN {emp_length} ELSE 'Unknown' END AS emp_length,
        CASE WHEN {ownership} IN ('ANY', 'NONE') THEN 'OTHER' ELSE coalesce({ownership}, 'NAN') END
            AS home_ownership,
        {marker_to_null_sql("purpose")} AS purpose,
        {label("loan_status")} AS loan_status)
    FROM {source}"""


TYPED_EXPORTS = _parse_fields_sql("loan_exports")

CLEAN_LOANS = f"""
SELECT row_id, loan_id, {_COLUMNS} FROM ({TYPED_EXPORTS}) WHERE loan_status IS NOT NULL
"""

LATEST_EXPORT_RECORDS = """SELECT * FROM loan_exports WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY export_date DESC, row_id DESC) = 1"""

_FILE_CELLS_CTES = f"""
split AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM export_records),
headers AS (
    SELECT file_id, list_transform(cells, lambda c: lower({trim_sql("c")})) AS names
    FROM split WHERE record_no = 0),
files AS (
    SELECT file_id, names, CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN NOT list_contains(names, 'loan_status') THEN 'no_status'
        WHEN list_unique(names) < len(names) THEN 'repeated_name' ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT file_id FROM export_records) LEFT JOIN headers USING (file_id)),
named AS (
    SELECT file_id, record_no, names, cells[1] AS first_cell, {", ".join(
        f"cells[list_position(names, '{name}')] AS {name}"
        for name in [*_FIELDS, "fico_range_high", "loan_status"]
    )}
    FROM split JOIN files USING (file_id) WHERE verdict = 'ok' AND record_no > 0),
body AS (SELECT *, {_is_banner_sql("first_cell")} AS is_banner FROM named)"""


def _load_records_sql(records: str) -> str:
    return f"""WITH {_FILE_CELLS_CTES}
    SELECT file_id, record_no, {_COLUMNS} FROM (
        SELECT * REPLACE (
            CASE WHEN list_contains(names, 'emp_length') THEN emp_length END AS emp_length,
            CASE WHEN list_contains(names, 'home_ownership')
                THEN home_ownership END AS home_ownership,
            CASE WHEN list_contains(names, 'fico_range_low') THEN fico_range_low
                WHEN list_contains(names, 'fico_range_high') THEN fico_range_high - 4
                ELSE {_fico_by_grade_sql("grade")} END AS fico_range_low)
        FROM ({_parse_fields_sql(records)}))
    WHERE loan_status IS NOT NULL"""


LOAD_EXPORT_FILES = _load_records_sql("body")

CAPPED_EXPORT_LOAD = _load_records_sql("""(SELECT * FROM body WHERE NOT is_banner
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) <= 100)""")

EXPORT_FILE_AUDIT = f"""
WITH {_FILE_CELLS_CTES},
accepted AS (
    SELECT file_id,
        coalesce(array_to_string(list_filter({sorted(_FIELDS)},
            lambda name: NOT list_contains(files.names, name)), ','), '') AS absent_columns,
        coalesce(list_filter(['fico_range_low', 'fico_range_high', 'grade'],
            lambda name: list_contains(files.names, name))[1], 'constant') AS fico_source,
        count(*) FILTER (is_banner) AS banner_records,
        count(*) FILTER (NOT is_banner) AS raw_records,
        count({label("loan_status")}) AS kept_records,
        avg({label("loan_status")}) AS default_rate
    FROM files LEFT JOIN body USING (file_id) WHERE verdict = 'ok' GROUP BY file_id, files.names)
SELECT file_id, verdict, accepted.* EXCLUDE (file_id) FROM files LEFT JOIN accepted USING (file_id)
"""

EXPORT_LOAD_REPORT = f"""
SELECT portfolio_id, export_date, count(*) AS raw_rows,
    count(*) FILTER (kind = 'banner') AS banner_rows,
    count(*) FILTER (kind = 'no_status') AS no_status_rows,
    count(*) FILTER (kind = 'no_outcome') AS no_outcome_rows,
    count(*) FILTER (kind = 'kept') AS kept_rows,
    avg({label("loan_status")}) AS default_rate
FROM (
    SELECT *, CASE WHEN {_is_banner_sql("loan_amnt")} THEN 'banner'
        WHEN {marker_to_null_sql("loan_status")} IS NULL THEN 'no_status'
        WHEN {label("loan_status")} IS NULL THEN 'no_outcome' ELSE 'kept' END AS kind
    FROM loan_exports)
GROUP BY portfolio_id, export_date
"""

EXPORT_STATUS_CENSUS = f"""
SELECT status_text,
    CASE {label("status_text")} WHEN 1 THEN 'default' WHEN 0 THEN 'paid'
        ELSE 'dropped' END AS outcome,
    count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
    count(*) / (SELECT count(*) FROM loan_exports) AS row_share
FROM (SELECT {trim_sql(marker_to_null_sql("loan_status"))} AS status_text, loan_id FROM loan_exports)
GROUP BY status_text
"""

EXPORT_BAD_NUMBERS = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name, loan_id, {name} AS raw_text,
        {label("loan_status")} IS NOT NULL AS row_kept
    FROM loan_exports WHERE {marker_to_null_sql(name)} IS NOT NULL AND {number(name)} IS NULL"""
    for name in [*_NUMERIC_COLUMNS, "fico_range_high"]
)

FICO_FALLBACK_ERROR = f"""
SELECT {grade_or_other_sql("left(grade, 1)")} AS grade_letter, {_fico_by_grade_sql("grade")} AS grade_estimate,
    count(*) AS row_count, avg(fico_range_low) AS mean_fico,
    avg(abs({_fico_by_grade_sql("grade")} - fico_range_low)) AS grade_abs_error,
    count(fico_range_high) AS high_rows,
    avg(abs(fico_range_high - 4 - fico_range_low)) AS high_abs_error
FROM ({TYPED_EXPORTS}) WHERE fico_range_low IS NOT NULL GROUP BY 1, 2
"""

MERGE_LATEST_EXPORTS = f"""
SELECT loan_id, row_id, portfolio_id, export_date, first_export_date, record_count, {_COLUMNS}
FROM ({_parse_fields_sql(f"({LATEST_EXPORT_RECORDS})")})
JOIN (SELECT loan_id, min(export_date) AS first_export_date, count(*) AS record_count
    FROM loan_exports GROUP BY loan_id) USING (loan_id)
"""

APPLY_STATUS_UPDATES = f"""
WITH winners AS (
    SELECT r.loan_id, u.update_id,
        coalesce({trim_sql("u.loan_status")}, {trim_sql(marker_to_null_sql("r.loan_status"))}) AS status_text,
        coalesce(u.status_at::DATE, r.export_date) AS status_date,
        {label("r.loan_status")} AS export_loan_status
    FROM ({LATEST_EXPORT_RECORDS}) r
    LEFT JOIN (SELECT * FROM status_updates WHERE {marker_to_null_sql("loan_status")} IS NOT NULL) u
        ON u.loan_id = r.loan_id AND u.status_at >= r.export_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY r.loan_id ORDER BY u.status_at DESC, u.update_id DESC) = 1)
SELECT loan_id, update_id, status_text, status_date, {label("status_text")} AS loan_status,
    export_loan_status
FROM winners
"""


def _stage_sql(status: str) -> str:
    return f"""CASE WHEN {status} IN ('Issued', 'Current') THEN 'current'
        WHEN {status} = 'In Grace Period' THEN 'grace'
        WHEN {status} = 'Late (16-30 days)' THEN 'late'
        WHEN {status} = 'Late (31-120 days)' THEN 'very_late'
        WHEN {label(status)} = 1 THEN 'lost' WHEN {label(status)} = 0 THEN 'paid'
            ELSE 'other' END"""


STATUS_ROLL_RATES = f"""
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY from_stage) AS roll_rate FROM (
    SELECT {_stage_sql(trim_sql("record.loan_status"))} AS from_stage,
        {_stage_sql("now.status_text")} AS to_stage, count(*) AS loan_count
    FROM ({APPLY_STATUS_UPDATES}) now JOIN ({LATEST_EXPORT_RECORDS}) record USING (loan_id)
    GROUP BY 1, 2)
"""

LOAN_STATUS_HISTORY = f"""
WITH observed AS (
    SELECT loan_id, export_date::TIMESTAMP AS seen_at, 0 AS rank, row_id AS id, loan_status
    FROM loan_exports
    UNION ALL
    SELECT loan_id, status_at, 1, update_id, loan_status FROM status_updates),
counting AS (
    SELECT loan_id, seen_at, {trim_sql("loan_status")} AS status_text
    FROM observed SEMI JOIN loan_exports USING (loan_id)
    WHERE seen_at IS NOT NULL AND {marker_to_null_sql("loan_status")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, seen_at ORDER BY rank DESC, id DESC) = 1),
changes AS (
    SELECT *, lag(status_text) OVER history IS DISTINCT FROM status_text AS is_change
    FROM counting WINDOW history AS (PARTITION BY loan_id ORDER BY seen_at)),
numbered AS (
    SELECT *, count_if(is_change) OVER (PARTITION BY loan_id ORDER BY seen_at)::INT AS period_no
    FROM changes)
SELECT loan_id, period_no, status_text, {label("status_text")} AS loan_status,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY loan_id ORDER BY period_no) AS valid_to,
    count(*) AS observation_count
FROM numbered GROUP BY loan_id, period_no, status_text
"""
