"""Count null values and violations of a table's declared constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.tables import RULE_VIOLATIONS, Table


def null_count_sql(table: Table) -> str:
    """Return a SQL aggregate that counts nulls across all columns (0 for an empty table)."""
    return " + ".join(f"count_if({column} IS NULL)" for column in table.columns)


def violations(
    table: Table,
    df: DataFrame,
    unique_key: Sequence[str],
    foreign_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the rows that violate each ``rule``: not_null, length, foreign_key and unique.

    Args:
        unique_key: columns that must be unique together, with nulls treated as equal. Each
            duplicate after the first row counts as a violation.
        foreign_keys: maps each foreign key column to the referenced table, which has a column of
            the same name. Rows are pre-aggregated by these columns before any join.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in table.columns)
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in table.max_lengths.items()
    )
    group_counts = df.groupBy(*foreign_keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({has_null}) AS with_null"),
        F.expr(f"count_if({too_long or 'false'}) AS too_long"),
    )
    for column, referenced_df in foreign_keys.items():
        referenced_keys = referenced_df.selectExpr(
            column, f"true AS has_{column}"
        ).distinct()
        group_counts = group_counts.join(referenced_keys, column, "left")
    is_orphan = " OR ".join(
        f"({name} IS NOT NULL AND has_{name} IS NULL)" for name in foreign_keys
    )
    row_violations = group_counts.selectExpr(
        "coalesce(sum(with_null), 0) AS not_null",
        "coalesce(sum(too_long), 0) AS length",
        f"coalesce(sum(if({is_orphan}, row_count, 0)), 0) AS foreign_key",
    ).unpivot([], ["not_null", "length", "foreign_key"], "rule", "violations")
    unique_violations = (
        df.groupBy(*unique_key)
        .count()
        .selectExpr("'unique'", "coalesce(sum(count - 1), 0)")
    )
    return row_violations.union(unique_violations).selectExpr(
        f"'{table.name}' AS table_name", "*"
    )


def find_length_violations(dimension: Table, members: DataFrame) -> DataFrame:
    """Return a ``length`` violation for each string value that exceeds its column's limit."""
    length_structs = ", ".join(
        f"('{name}' AS column_name, length({name}) AS found, {limit} AS allowed)"
        for name, limit in dimension.max_lengths.items()
    )
    return _select_violations(
        dimension, members.selectExpr("*", f"inline(array({length_structs}))"), "length"
    )


def find_unique_violations(
    dimension: Table, members: DataFrame, column: str
) -> DataFrame:
    """Return a ``unique`` violation for each member with a duplicate value in ``column``."""
    value_counts = members.groupBy(column).agg(F.count("*").alias("found"))
    # Spark can split a skewed key across tasks only if both sides of the join are reshuffled.
    members_with_counts = members.join(value_counts.hint("rebalance"), column)
    checks = members_with_counts.withColumns(
        {"column_name": F.lit(column), "allowed": F.lit(1)}
    )
    return _select_violations(dimension, checks, "unique")


def _select_violations(dimension: Table, checks: DataFrame, rule: str) -> DataFrame:
    labels = {"table_name": F.lit(dimension.name), "row_code": F.col(*dimension.key)}
    labelled = checks.withColumns(labels).withColumn("rule", F.lit(rule))
    return labelled.filter("found > allowed").select(*RULE_VIOLATIONS.columns)
