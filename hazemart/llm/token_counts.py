"""Incrementally maintained token totals by source, language and tokenizer version.

Each change to the corpus is tokenized once and aggregated into a few signed deltas. A commit adds
them to the latest totals, so its cost scales with the size of the change rather than the corpus.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.llm.arrays import split_text_batches
from hazemart.llm.frames import text_or_empty
from hazemart.llm.tokenizer import SharedTokenizer
from hazemart.sources.files import StoragePath

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_bytes", "n_tokens")
TOTALS_SCHEMA = ", ".join(
    [f"{name} string" for name in KEY_COLUMNS] + [f"{name} long" for name in MEASURES]
)


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, key columns and measures, usable directly as insert deltas.

    Null text is treated as empty. A null source or language is a distinct key value. Duplicate rows
    are each counted, empty input produces empty output, and other columns are ignored.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, offsets = tokenizer.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    rows = docs.select("doc_id", "source", "lang", text_or_empty()).select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer.version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("n_documents"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        "text",
    )
    return rows.mapInArrow(count_batch_tokens, f"doc_id long, {TOTALS_SCHEMA}")


def deltas_for_delete(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract these counts from the totals."""
    return counts.withColumns({name: -F.col(name) for name in MEASURES})


def deltas_for_update(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace old counts, even if a document changed source or language."""
    return deltas_for_delete(before).unionByName(after)


class TokenLedger:
    """A directory of versioned token totals, with one snapshot per committed batch.

    Each version is staged in a hidden directory with a marker file for its batch, then published
    with a single rename. Commits are therefore atomic and idempotent: a failed one leaves nothing
    visible and can be retried, and a successful one is detected. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def version(self) -> int:
        """Return the current version, which is the number of committed batches."""
        folder = StoragePath(self._spark, self._folder)
        names = folder.children() if folder.exists() else ()
        return max((int(name.removeprefix("version-")) for name in names), default=0)

    def totals(self, version: int | None = None) -> DataFrame:
        """Return the totals as of ``version`` (default: latest), omitting all-zero rows."""
        version = self.version() if version is None else version
        if version == 0:
            return self._spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(self._path(version))

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch's deltas and return True, or return False if it was already committed.

        A batch that would make a total negative is rejected, as it deletes data that was never
        counted. In a streaming ``foreachBatch``, pass the micro-batch id as ``batch_id``.
        """
        marker = f"_batch-{hashlib.sha256(str(batch_id).encode()).hexdigest()}"
        if StoragePath(self._spark, f"{self._folder}/version-*/{marker}").matches():
            return False
        version = self.version()
        staging_path = f"{self._folder}/_pending-{uuid.uuid4().hex}"
        (
            self.totals(version)
            .unionByName(deltas.select(*KEY_COLUMNS, *MEASURES))
            .groupBy(*KEY_COLUMNS)
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES))
            .filter(" OR ".join(f"{name} <> 0" for name in MEASURES))
            .write.parquet(staging_path)
        )
        staged_totals = self._spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{staging_path}/part-*"
        )
        if not staged_totals.filter(F.least(*MEASURES) < 0).isEmpty():
            raise ValueError(f"batch {batch_id} deletes more than the ledger holds")
        StoragePath(self._spark, f"{staging_path}/{marker}").write_text(str(batch_id))
        StoragePath(self._spark, staging_path).move_to(
            StoragePath(self._spark, self._path(version + 1))
        )
        return True

    def _path(self, version: int) -> str:
        return f"{self._folder}/version-{version:09d}"
