"""Column expressions for parsing and cleaning the string cells of a loan export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column, map_values
from loanloom.functions.numeric import present
from loanloom.schema import GRADES, MISSING_MARKERS, STATUS_TO_LABEL

PERCENT_FIELDS = ("int_rate", "revol_util")

# Typical FICO score for each grade, and the fallback for an unknown grade.
FICO_BY_GRADE = {"A": 760, "B": 720, "C": 690, "D": 660, "E": 640, "F": 620, "G": 600}
DEFAULT_FICO = 670
# FICO scores are published in bands; this is a band's upper bound minus its lower bound.
FICO_BAND_WIDTH = 4

# Employment lengths treated as missing, and rare home ownership categories grouped into OTHER.
MISSING_EMP_LENGTHS = ("nan", "n/a", "N/A")
RARE_HOME_OWNERSHIP = ("ANY", "NONE")

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_ISSUE_YEAR_PATTERN = r"\A[A-Za-z]{3}-([0-9]{4})\z"
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_MIN_ISSUE_YEAR = 1900
# A CSV cell is an optional double-quoted section followed by unquoted text up to the next comma.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_CSV_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"


def trim_whitespace(cell: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace from `cell`.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    cell = column(cell)
    is_trimmed = cell.between("!", "~") & F.substring(cell, -1, 1).between("!", "~")
    return F.when(is_trimmed, cell).otherwise(F.btrim(cell, F.lit(_WHITESPACE)))


def is_missing_value(cell: ColumnOrName) -> Column:
    """Return whether `cell` is null or exactly matches a missing-value marker."""
    return F.coalesce(cell, F.lit("")).isin(*MISSING_MARKERS)


def unless_blank(cell: ColumnOrName) -> Column:
    """Return `cell` unchanged, or null if it is a missing-value marker."""
    return F.when(~is_missing_value(cell), column(cell))


def text(cell: ColumnOrName) -> Column:
    """Return the trimmed `cell`, or null if it is a missing-value marker."""
    return F.when(~is_missing_value(cell), trim_whitespace(cell))


def number(cell: ColumnOrName) -> Column:
    """Parse `cell` as a finite decimal number, returning null if it is invalid.

    A cast alone is too permissive: it accepts `1d`, `0x1p3`, `inf` and `NaN`. It is safe for
    strings that start and end with a digit and are not hexadecimal. This fast path covers nearly
    every cell, so only the rest need trimming and regex validation.
    """
    cell = column(cell)
    # The colon follows 9 in ASCII order.
    has_decimal_prefix = cell.between("1", "9:") | cell.between("0", "0:")
    ends_in_digit = F.lit("0123456789").contains(F.substring(cell, -1, 1))
    # Failed casts are slow, and thousands separators are the usual cause.
    is_safe_to_cast = has_decimal_prefix & ends_in_digit & ~cell.contains(",")
    validated = F.regexp_substr(
        F.btrim(cell, F.lit(_WHITESPACE)), F.lit(_DECIMAL_PATTERN)
    )
    parsed = F.when(is_safe_to_cast, cell).otherwise(validated).try_cast("double")
    # x + 0 * x leaves finite values unchanged and turns an overflow (infinity) into NaN.
    return present(parsed + 0 * parsed)


def field_number(field: str) -> Column:
    """Parse the column `field` with `number`, ignoring all % signs in percent fields."""
    return number(
        F.trim(F.replace(field, F.lit("%"))) if field in PERCENT_FIELDS else field
    )


def is_invalid_number(field: str) -> Column:
    """Return whether the column `field` holds a non-missing value that fails numeric parsing."""
    return field_number(field).isNull() & ~is_missing_value(field)


def outcome(status: ColumnOrName) -> Column:
    """Map a loan status to its label: 1 if defaulted, 0 if paid, null if open or unrecognized."""
    return map_values(trim_whitespace(status), STATUS_TO_LABEL)


def is_legal_notice(cell: ColumnOrName) -> Column:
    """Return whether `cell` contains a keyword from the legal notice included in some exports."""
    return F.coalesce(cell, F.lit("")).rlike("(?i)notes|offered")


def is_banner(first_cell: ColumnOrName, status: ColumnOrName) -> Column:
    """Return whether a record is the legal notice that some exports include below the header.

    Records with a status never match, so a loan cannot be mistaken for a banner.
    """
    return is_legal_notice(first_cell) & is_missing_value(status)


def grade(cell: ColumnOrName) -> Column:
    """Trim and uppercase a grade."""
    return F.upper(text(cell))


def grade_or_other(cleaned_grade: ColumnOrName) -> Column:
    """Return the cleaned grade if it is one of A to G, otherwise `other`."""
    return map_values(cleaned_grade, dict(zip(GRADES, GRADES)), "other")


def job_length(cell: ColumnOrName) -> Column:
    """Return the trimmed employment length, or `Unknown` if it is missing."""
    emp_length = text(cell)
    return F.when(~emp_length.isin(*MISSING_EMP_LENGTHS), emp_length).otherwise(
        "Unknown"
    )


def home(cell: ColumnOrName) -> Column:
    """Trim and uppercase home ownership, mapping rare values to `OTHER` and missing ones to `NAN`."""
    ownership = F.upper(text(cell))
    return F.when(ownership.isin(*RARE_HOME_OWNERSHIP), "OTHER").otherwise(
        F.coalesce(ownership, F.lit("NAN"))
    )


def fico_from_grade(cleaned_grade: ColumnOrName) -> Column:
    """Estimate the FICO score from a cleaned grade. A sub-grade such as B3 uses its letter."""
    letter = F.substring(cleaned_grade, 1, 1)
    return map_values(letter, FICO_BY_GRADE, DEFAULT_FICO).cast("double")


def fico_from_range_high(cell: ColumnOrName) -> Column:
    """Derive the lower bound of a FICO band from the upper bound in `cell`."""
    return number(cell) - FICO_BAND_WIDTH


def issue_month(cell: ColumnOrName) -> Column:
    """Parse a month like `Mar-2016` (case-insensitive) to its first day, or null if invalid."""
    month = F.find_in_set(
        F.lower(F.substring(trim_whitespace(cell), 1, 3)), F.lit(_MONTH_NAMES)
    )
    year = F.regexp_extract(trim_whitespace(cell), _ISSUE_YEAR_PATTERN, 1).try_cast(
        "int"
    )
    return F.when(
        (month > 0) & (year >= _MIN_ISSUE_YEAR), F.make_date(year, month, F.lit(1))
    )


def split_csv_record(record: ColumnOrName) -> Column:
    """Split a CSV record of any length into an array of raw cells, for use with `get_csv_cell`."""
    matched_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_CELL_PATTERN}),")
    )
    return F.when(column(record).contains('"'), matched_cells).otherwise(
        F.split(record, ",")
    )


def get_csv_cell(cells: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the unquoted cell at the 1-based `position`, or null past the end of the record."""
    return unquoted(F.try_element_at(cells, position))


def unquoted(cell: Column) -> Column:
    """Unquote a cell from `split_csv_record`. Quotes are literal unless the cell starts with one."""
    unescaped = F.replace(
        F.regexp_extract(cell, rf"\A{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def get_first_csv_cell(record: ColumnOrName) -> Column:
    """Return the first raw cell of a CSV record without splitting the whole record."""
    return F.regexp_extract(record, _CSV_CELL_PATTERN, 0)
