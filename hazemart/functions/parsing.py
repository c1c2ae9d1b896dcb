"""Strict parsers for string and JSON values. Invalid input becomes null.

Spark's casts alone are too lenient for raw data: they accept ``2024`` as a timestamp and full-width
digits as a number. Each function takes column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,3})?\s*\z"
DIGITS_PATTERN = r"\A\d+\z"
COUNTRY_CODE_PATTERN = r"\A[A-Z]{3}\z"
ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def cast_if_matches(col_name: str, pattern: str, sql_type: str) -> Column:
    """Cast a string column to ``sql_type`` if it matches ``pattern`` and fits the type."""
    return F.expr(
        f"CASE WHEN {col_name} RLIKE r'{pattern}' THEN try_cast({col_name} AS {sql_type}) END"
    )


def all_plain_numeric_sql(*array_cols: str) -> str:
    """Build a SQL predicate for string arrays that contain only digits, dots and minus signs.

    Spark casts such strings strictly, so one check of the arrays avoids validating each element.
    """
    return rf"concat_ws('', {', '.join(array_cols)}) RLIKE r'\A[-.0-9]*+\z'"


def number(col_name: str, sql_type: str, is_plain_sql: str = "false") -> Column:
    """Parse a numeric string, including scientific notation. Decimals round half away from zero.

    Args:
        is_plain_sql: the :func:`all_plain_numeric_sql` predicate for the value's source array.
    """
    is_valid_sql = f"{is_plain_sql} OR {col_name} RLIKE r'{NUMBER_PATTERN}'"
    return F.expr(
        f"CASE WHEN {is_valid_sql} THEN try_cast({col_name} AS {sql_type}) END"
    )


def to_clamped_decimal(col_name: str, is_plain_sql: str = "false") -> Column:
    """Parse a numeric string as a decimal with scale 35, for comparison with limits below 100.

    Larger magnitudes are clamped to 100, and values too small for that scale remain non-zero.
    """
    as_double = f"try_cast({col_name} AS double)"
    return F.expr(
        f"""CASE WHEN {is_plain_sql} OR {col_name} RLIKE r'{NUMBER_PATTERN}' THEN CASE
            WHEN abs({as_double}) BETWEEN 1e-30 AND 100 THEN try_cast({col_name} AS decimal(38,35))
            ELSE CAST(sign({as_double}) * if(abs({as_double}) > 1, 100, 1e-30) AS decimal(38,35)) END END"""
    )


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp. Values without an offset are treated as UTC."""
    # Spark only parses an offset that follows seconds, so pad minute-precision values with ":00".
    with_seconds = rf"regexp_replace({col_name}, r'\A(.{{16}})(?=[Z+-])', '$1:00')"
    return F.expr(f"""CASE WHEN {col_name} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN CAST(
            coalesce(try_cast({col_name} AS timestamp_ltz), try_cast({with_seconds} AS timestamp_ltz))
            AS timestamp_ntz) END""")


def json_get(variant_col: str, path: str, sql_type: str = "string") -> Column:
    """Extract the variant field at a dotted ``path`` as ``sql_type``, or null if the cast fails."""
    return F.expr(f"try_variant_get({variant_col}, '$.{path}', '{sql_type}')")


def parse_json_id(variant_col: str) -> Column:
    """Extract a variant's ``id`` field if it is an all-digit number or string that fits a bigint."""
    id_sql = f"try_variant_get({variant_col}, '$.id', 'string')"
    # 12.0 is cast to the string '12', so the variant's type has to be checked too.
    id_type = F.schema_of_variant(json_get(variant_col, "id", "variant"))
    return F.when(
        id_type.isin("BIGINT", "STRING"),
        cast_if_matches(id_sql, DIGITS_PATTERN, "bigint"),
    )


def first_non_empty(*col_names: str) -> Column:
    """Return the first column value that is neither null nor empty."""
    candidates = ", ".join(f"nullif({col_name}, '')" for col_name in col_names)
    return F.expr(f"coalesce({candidates})")


def first_matching_reason(**conditions: str) -> Column:
    """Return the name of the first SQL condition that is true, or null if none is."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")
