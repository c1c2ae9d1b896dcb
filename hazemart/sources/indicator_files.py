"""Read and write annual indicator CSV data, delivered as files or as a table of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.tables import Table

_TRIM_CHARS = " \t\r\n"
# Matches a field and its trailing comma. Quotes must enclose the whole field and be doubled inside.
_FIELD_PATTERN = r'\G(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+)),'
# Matches a correctly quoted record, which may span lines, and falls back to a single line.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"\G(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+|[^\r\n]*+)(?:\r\n?|\n|\z)"
)


def read_records(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Split a UTF-8 CSV file, or each in a directory, into numbered records tagged with ``dataset``.

    A line with an unclosed or stray quote becomes its own record, and parsing resumes on the next
    line. Record boundaries depend on all preceding quotes, so each file is parsed by a single task.
    """
    text_col = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    exploded_records = F.posexplode(
        F.regexp_extract_all(text_col, F.lit(_RECORD_PATTERN))
    ).alias("place", "record_text")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.lit(dataset).alias("dataset"), exploded_records)
        .selectExpr("dataset", "place + 1L AS record_no", "record_text")
    )


def read_indicator_csv(
    spark: SparkSession, path: str, staging_table: Table
) -> DataFrame:
    """Read the output of :func:`write_indicator_csv` into a staging table's four string columns.

    Fields are mapped by position and trimmed, even when quoted. Empty and missing fields become
    null, and extra fields are ignored.
    """
    raw_df = spark.read.csv(
        path, schema=staging_table.schema, multiLine=True, escape='"', lineSep="\n"
    )
    return raw_df.select(
        *[
            F.nullif(F.btrim(name, F.lit(_TRIM_CHARS)), F.lit("")).alias(name)
            for name in staging_table.columns
        ]
    )


def filter_data_records(records_df: DataFrame) -> DataFrame:
    """Drop header and blank records, and add an ``is_well_quoted`` flag."""
    unmatched_text = F.regexp_replace(
        F.expr("concat(record_text, ',')"), _FIELD_PATTERN, ""
    )
    return records_df.filter(r"record_no <> 1 AND record_text RLIKE r'\S'").withColumn(
        "is_well_quoted", unmatched_text == ""
    )


def write_indicator_csv(records_df: DataFrame, path: str) -> None:
    """Write one dataset's records to a new directory of headerless CSV files.

    Records with malformed quoting are dropped and all remaining fields are quoted, so a stray
    quote or line break cannot corrupt an adjacent record.
    """
    quoted_line = F.regexp_replace(
        F.expr("concat(record_text, ',')"), _FIELD_PATTERN, '"$1$2",'
    )
    filter_data_records(records_df).filter("is_well_quoted").select(
        quoted_line
    ).write.text(path)
