"""Entry points of the form ``query(spark, folder)`` over the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemart.llm.embedding_dedup import group_similar_embeddings
from hazemart.llm.frames import read_table, text_or_empty
from hazemart.llm.jaccard_join import group_similar_documents
from hazemart.llm.language_id import identify_language, train_language_model
from hazemart.llm.line_dedup import remove_repeated_chunks
from hazemart.llm.mixing import plan_mix
from hazemart.llm.packing import pack_documents
from hazemart.llm.substring_dedup import remove_repeated_spans
from hazemart.llm.tokenizer import SharedTokenizer

# Hold out a fifth of the documents from training so that accuracy can be measured on them.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate chunks of lines removed, and the number of lines removed."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_idx % 3 + 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, round_robin_weights(docs)).usage()


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and its group's representative."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    return group_similar_documents(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on those that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return identify_language(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word spans and return word counts and a SHA-256 of each remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens and add the CRC-32 of each piece."""
    return pack_documents(docs, SharedTokenizer.load(docs.sparkSession)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return piece_checksums(read_table(spark, folder, "documents")).drop("row_id", "ids")
