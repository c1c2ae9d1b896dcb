"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.session import setting
from hazemart.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and read it back."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, label)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Return a composite key that identifies and orders documents, even with null or duplicate ids.

    Rows with the same id and text are the same document. Null ids sort first.
    """
    # Cast to the type the key has when read back from files, so joins on it can reuse a shuffle.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<id long, digest long>")
        .alias("doc")
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc`` and ``text``, nesting other columns in ``extras`` to avoid name collisions."""
    extra_columns = [
        _quoted_column(name) for name in docs.columns if name not in ("doc_id", "text")
    ]
    return docs.select(document_key(), "text", F.struct(*extra_columns).alias("extras"))


def unwrap_documents(
    wrapped_docs: DataFrame, original_docs: DataFrame, **result_columns: Column
) -> DataFrame:
    """Reverse :func:`wrap_documents`, restoring the columns of ``original_docs``.

    Each of ``result_columns`` replaces the column with the same name, or is appended.
    """
    overrides = {"doc_id": F.col("doc.id"), "text": F.col("text")} | result_columns
    columns = {
        name.lower(): F.col("extras")[name].alias(name)
        for name in original_docs.columns
    }
    columns |= {name: column.alias(name) for name, column in overrides.items()}
    return wrapped_docs.select(*columns.values())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to the smallest node in its connected component.

    The smallest node of each component is not itself listed as a ``node``.

    In each iteration a node takes its smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints, until only
    star graphs remain (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). No aggregation is keyed on the centre of a star, which avoids skew.
    """
    oriented_edge_exprs = ("greatest(a, b) AS a", "least(a, b) AS b")
    edges = stored(
        edges.filter("a <> b").selectExpr(*oriented_edge_exprs).distinct(), "edges"
    )
    while not edges.isEmpty():
        # Materialize so that both sides of each join are shuffled and a skewed node can be split.
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("parent")), "parents")
        updated_edges = (
            edges.join(parents, "a")
            .join(parents.toDF("b", "above_b"), "b", "left")
            .selectExpr(
                "if(b = parent, a, parent) AS a",
                "coalesce(above_b, b) AS b",
                "b <> parent OR above_b IS NOT NULL AS has_moved",
            )
            .selectExpr(*oriented_edge_exprs, "has_moved")
        )
        updated_edges = stored(
            updated_edges.groupBy("a", "b").agg(F.max("has_moved").alias("has_moved")),
            "edges",
        )
        edges = updated_edges.filter("a <> b").select("a", "b")
        if updated_edges.filter("has_moved AND a <> b").isEmpty():
            break
    return edges.toDF("node", "component")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
