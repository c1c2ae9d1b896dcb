"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
full texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.llm.frames import read_table, stored
from hazemart.llm.jaccard_join import drop_near_duplicates
from hazemart.llm.language_id import filter_by_language_score, train_language_model
from hazemart.llm.line_dedup import drop_duplicate_chunks
from hazemart.llm.mixing import plan_mix
from hazemart.llm.queries import HOLDOUT_PREDICATE, piece_checksums, round_robin_weights


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus languages.

    Texts that are null, empty or have no letters are dropped. Rows without ``lang`` or an id are
    excluded from training but still scored. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that contain nothing else.

    Each chunk is kept in the document with the lowest id (nulls first). Null and empty texts are
    kept, and duplicate rows are processed identically. ``n_chars`` is recomputed.
    """
    return drop_duplicate_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Rows with no id or no words are kept, as are all exact copies of a retained row.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source mix, and shuffle the result.

    Null and empty texts are dropped. A null source is treated as its own source, and duplicate
    rows count as one document.
    """
    return plan_mix(docs, round_robin_weights(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences of 1,024 token ids, in the order written by the mixing stage.

    Every row is packed, including duplicates and rows without an id. A null or empty text is
    encoded as a single EOS token.
    """
    return piece_checksums(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("jaccard_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
