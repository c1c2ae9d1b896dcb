"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc",
    "id",
    "digest",
    "extras",
    "size",
    "key",
    "chunk",
    "shard",
    "start",
    "a.b`c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(1, 3)
        )
    return edited


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(parts)


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string", parts)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
