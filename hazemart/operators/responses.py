"""Shared helpers for the parsers of the three JSON response types.

Each parser returns one row per response element. ``reason`` is null for valid rows. For rejected
rows it holds the rejection reason and ``content`` holds the raw text. Bad data never fails a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.tables import REJECT_COLUMNS

# Array type that preserves its elements unchanged, including full numeric precision.
VARIANT_ARRAY_TYPE = "array<variant>"

# The sentinel is derived from a hash of the body, so a body cannot contain its own sentinel.
_BODY_HASH_SQL = "xxhash64(api_result)"
_END_SENTINEL_SQL = f"""',{{"end_of_body":', {_BODY_HASH_SQL}, '}}'"""
# from_json parses numbers as doubles, which can lose precision for array elements this long.
_LONG_NUMBER_PATTERN = r"[\[,]\s*+-?[\d.]{17}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_parsed_body(responses: DataFrame, body_sql: str = "api_result") -> DataFrame:
    """Add a ``document`` column for :func:`get_body_field`; null if the body is not valid JSON.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the body in an
    array with a sentinel as its second element forces them to parse the entire input.
    """
    wrapped_body = F.expr(
        f"try_parse_json(concat('[', {body_sql}, {_END_SENTINEL_SQL}, ']'))"
    )
    sentinel_sql = "try_variant_get(document, '$[1].end_of_body', 'bigint')"
    validated_body = F.expr(f"if({sentinel_sql} = {_BODY_HASH_SQL}, document, NULL)")
    return responses.withColumn("document", wrapped_body).withColumn(
        "document", validated_body
    )


def get_body_field(path: str | None, sql_type: str) -> Column:
    """Return the parsed body's field at a dotted ``path``, or the whole body if there is no path."""
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", sql_type)


def body_array_size(path: str) -> Column:
    """Return the size of the parsed body's array at a dotted ``path``, or null if there is none."""
    # Reading the elements as empty structs avoids copying or converting them.
    return F.array_size(get_body_field(path, "array<struct<>>"))


def with_body_field(responses: DataFrame, field_name: str, sql_type: str) -> DataFrame:
    """Add ``is_json`` and a top-level body field, with nulls where it does not match the schema.

    Bodies that match the schema are parsed directly into ``sql_type``, at half the cost of a
    variant. The rest fall back to :func:`with_parsed_body`, which distinguishes invalid JSON from
    a schema mismatch.
    """
    fast_path_input_sql = (
        f"if(api_result RLIKE r'{_LONG_NUMBER_PATTERN}', NULL, api_result)"
    )
    if sql_type == VARIANT_ARRAY_TYPE:
        fast_path_input_sql = "api_result"
    typed_body = F.from_json(
        F.expr(
            f"""concat('{{"items":[', {fast_path_input_sql}, {_END_SENTINEL_SQL}, ']}}')"""
        ),
        f"items array<struct<{field_name}: {sql_type}, end_of_body: bigint>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_parsed_sql = f"(direct.fault IS NULL AND get(direct.items, 1).end_of_body <=> {_BODY_HASH_SQL})"
    field = F.when(
        F.expr(is_parsed_sql), F.expr(f"direct.items[0].{field_name}")
    ).otherwise(get_body_field(field_name, sql_type))
    return (
        with_parsed_body(
            responses.withColumn("direct", typed_body),
            f"if({is_parsed_sql}, NULL, api_result)",
        )
        .withColumns(
            {
                "is_json": F.expr(f"{is_parsed_sql} OR document IS NOT NULL"),
                field_name: field,
            }
        )
        .drop("direct", "document")
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown moves a filter below a plain projection and duplicates the expression for
    every reference. A generator blocks that pushdown.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline_outer(F.array(values)))


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for rows parsed from responses.

    Spark estimates their size from the compressed bodies, which is far below the actual size.
    """
    return df.hint("merge")


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    return parsed.filter("reason IS NULL").drop("reason", "content")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected rows of a parser's output, in the quarantine schema."""
    return parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS).distinct()
