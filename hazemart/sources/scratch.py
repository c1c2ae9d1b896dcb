"""Working directories on shared cluster storage for a run's outputs and intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hazemart.session import raise_if_cancelled
from hazemart.sources.files import StoragePath


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. Its single machine then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazemart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/hazemart/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    path = new_work_path(spark, prefix)
    scratch_dir = StoragePath(spark, path)
    scratch_dir.make_folder()
    scratch_dir.file_system.deleteOnExit(scratch_dir.path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates lineage, survives executor loss and provides size statistics for join planning.
    """
    raise_if_cancelled()
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
