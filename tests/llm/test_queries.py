"""Tests for the corpus queries against their reference SQL, and for each pipeline stage."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hazemart.llm import queries, specs
from hazemart.llm.frames import read_table, stored
from tests.llm.corpus import COLLIDING_COLUMNS, assert_colliding_columns_preserved
from tests.support import assert_matches_sql

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    | dict.fromkeys(COLLIDING_COLUMNS, "string")
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_groups, specs.JACCARD_GROUPS_SQL),
        (queries.substring_dedup, specs.SUBSTRING_DEDUP_SQL),
    ],
    ids=["jaccard_groups", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), sample, sql)


def write_documents(directory, rows):
    extra_columns = {name: f"own {name}" for name in COLLIDING_COLUMNS}
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) | extra_columns for row in rows], SCHEMA
    )
    pq.write_table(table, directory / "documents.parquet")
    return str(directory)


def test_each_pipeline_stage_handles_edge_cases(spark, tmp_path, plain_tokenizer):
    rng = random.Random(1)

    def random_line(n_words=60):
        """Generate a line of random words in a synthetic language."""
        return " ".join("".join(rng.choices("aeiklmnost", k=5)) for _ in range(n_words))

    clean_rows = [
        (i, random_line(), "aa", ("web", None)[i % 2], None) for i in range(20)
    ]
    two_lines = f"{random_line()}\n{random_line()}"
    duplicate_row = (24, random_line(), None, "web", 1)
    rows = [
        *clean_rows,
        (20, two_lines, "aa", "web", 0),
        (21, two_lines, "aa", "web", 0),
    ]
    rows += [
        (22, f"{clean_rows[3][1]} tail", "aa", "web", 0),
        (23, random_line(100_000), "aa", "big", 0),
    ]
    rows += [duplicate_row, duplicate_row, (None, random_line(), "aa", None, 0)]
    rows += [
        (30, None, "aa", "web", 0),
        (31, "", "aa", "web", 0),
        (32, "12 語", None, "web", 0),
    ]
    data_dir = write_documents(tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == SCHEMA.names
        docs = stored(stage(spark, docs, data_dir), name)
        results.append(docs.collect())

    lang_filtered, line_deduped, doc_deduped, mixed, pieces = results
    expected_ids = Counter(row[0] for row in rows)
    for stage_rows, dropped_ids in (
        (lang_filtered, [30, 31, 32]),
        (line_deduped, [21]),
        (doc_deduped, [22]),
    ):
        expected_ids -= Counter(dropped_ids)
        assert Counter(row.doc_id for row in stage_rows) == expected_ids
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in mixed) == dict.fromkeys(expected_ids, 3) | {
        23: 1
    }
    assert_colliding_columns_preserved(mixed)
    n_tokens = sum(len(plain_tokenizer.encode(row.text)) + 1 for row in mixed)
    assert sum(piece.length for piece in pieces) == n_tokens
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
