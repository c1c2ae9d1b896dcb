"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Candidate pairs come from a count-vector R-tree and are verified against the shingle sets. A single
tree over the whole corpus would prune too little, so documents are first partitioned into regions
such that no similar pair spans two regions. Each region is then split into pages that fit one task:

1. Each page is joined with itself and with its region's anchor, the most representative document.
   This resolves a large group of near-duplicates in linear time, as all its pages connect to the
   anchor.
2. In multi-page regions, documents not connected to the anchor are joined with every other page.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import SLICE_BYTES, from_binary
from hazemart.llm.count_tree import MAX_GROUPS, union_similar_sets
from hazemart.llm.frames import (
    connected_components,
    wrap_documents,
    stored,
    unwrap_documents,
)
from hazemart.llm.shingles import build_shingle_profiles


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and partitioning settings. Partitioning does not affect the result.

    Attributes:
        shard_bytes: the number of bytes of text that a task shingles at once.
        page_shingles: the target page size in shingles. Each set is charged a fixed number of extra
            shingles for its count vector.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    shard_bytes: int = SLICE_BYTES
    page_shingles: int = 1_500_000


def group_similar_documents(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar documents.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle yields a single shingle of all its words. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id
    share a component. A row with a null id matches nothing and has a null component. Empty input
    gives empty output. Other columns are ignored.
    """
    profiles = stored(
        build_shingle_profiles(
            docs, settings.shingle_words, settings.threshold, settings.shard_bytes
        ),
        "shingle-sets",
    )
    shingle_sets = profiles.filter("id IS NOT NULL AND rarest IS NOT NULL")
    page_labels = stored(
        _join_within_pages(shingle_sets, _assign_regions(shingle_sets), settings),
        "page-groups",
    )
    cross_page_edges = _join_across_pages(
        shingle_sets, page_labels.filter("n_pages > 1"), settings
    )
    edges = page_labels.selectExpr("id AS a", "label AS b").union(cross_page_edges)
    components = connected_components(edges).withColumnRenamed("node", "id")
    return profiles.join(components, "id", "left").selectExpr(
        "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its :func:`group_similar_documents` component."""
    duplicates = group_similar_documents(docs, settings).filter(
        "doc_id <> component_id"
    )
    deduplicated = wrap_documents(docs).join(
        duplicates, F.col("doc.id") == F.col("doc_id"), "left_anti"
    )
    return unwrap_documents(deduplicated, docs)


def _assign_regions(shingle_sets: DataFrame) -> DataFrame:
    """Assign a ``region`` to each ``id`` that shares a blocking key (``route``) with another id.

    A region is a connected component of ids linked by shared blocking keys.
    """
    blocking_keys = shingle_sets.select("id", F.explode("routes").alias("route"))
    representatives = blocking_keys.groupBy("route").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    # Materialize so that both sides of the join are shuffled and a skewed key can be split.
    representatives = stored(
        representatives.filter("hub < last").drop("last"), "routes"
    )
    components = connected_components(
        blocking_keys.join(representatives, "route").selectExpr("id AS a", "hub AS b")
    )
    roots = components.selectExpr("component AS node", "component").distinct()
    return components.union(roots).toDF("id", "region")


def _page_count(settings: JaccardSettings, condition: Column) -> Column:
    """Return an aggregate for the number of pages needed by the sets that match ``condition``."""
    weight = F.when(condition, F.col("n_shingles") + MAX_GROUPS).otherwise(0)
    return F.ceil(F.sum(weight) / settings.page_shingles)


def _join_within_pages(
    shingle_sets: DataFrame, regions: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Self-join each page and return each set's group ``label`` within that page.

    ``is_anchored`` marks the group that contains the region's anchor.
    """
    members = stored(
        shingle_sets.select("id", "n_shingles", "rarest").join(regions, "id"), "regions"
    )
    layouts = members.groupBy("region").agg(
        _page_count(settings, F.lit(True)).alias("n_pages"),
        F.max_by("id", F.struct("rarest", "id")).alias("anchor"),
    )
    pages_expr = (
        "if(id = anchor, sequence(0, n_pages - 1), array(pmod(xxhash64(id), n_pages)))"
    )
    page_assignments = members.join(
        stored(layouts, "region-layouts"), "region"
    ).selectExpr("id", "region", "n_pages", "anchor", f"explode({pages_expr}) AS page")

    def join_page(page):
        page = page.sort_by([("rarest", "descending")])
        ids = page["id"].to_numpy()
        all_indices = np.arange(len(ids))
        shingles, offsets = from_binary(page["shingles"], np.uint64)
        labels = union_similar_sets(
            shingles, offsets, ids, all_indices, all_indices, settings.threshold
        )
        is_anchored = labels == labels[np.argmax(ids == page["anchor"][0].as_py())]
        return (
            page.select(["id", "n_shingles", "region", "n_pages"])
            .append_column("label", pa.array(labels))
            .append_column("is_anchored", pa.array(is_anchored))
        )

    schema = "id long, n_shingles long, region long, n_pages long, label long, is_anchored boolean"
    paged_sets = shingle_sets.drop("routes").join(page_assignments.distinct(), "id")
    return paged_sets.groupBy("region", "page").applyInArrow(join_page, schema)


def _join_across_pages(
    shingle_sets: DataFrame, page_labels: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the edges ``a``-``b`` between groups from different pages.

    A region's unanchored (loose) and anchored sets are assigned to separate pages, with unanchored
    pages numbered first. Each unanchored page then probes itself and all later pages, with one tile
    per pair of pages.
    """
    layouts = page_labels.groupBy("region").agg(
        _page_count(settings, ~F.col("is_anchored")).alias("n_loose"),
        _page_count(settings, F.col("is_anchored")).alias("n_anchored"),
        F.expr("min(label) FILTER (WHERE is_anchored) AS anchor"),
    )
    page_expr = "if(is_anchored, n_loose + pmod(xxhash64(id), n_anchored), pmod(xxhash64(id), n_loose))"
    partner_pages_expr = "sequence(0, n_loose + if(is_anchored, 0, n_anchored) - 1)"
    page_assignments = (
        page_labels.join(
            stored(layouts.filter("n_loose > 0"), "tile-layouts"), "region"
        )
        .selectExpr(
            "id",
            "region",
            "if(is_anchored, anchor, label) AS label",
            f"{page_expr} AS page",
            f"{partner_pages_expr} AS partners",
        )
        .distinct()
    )

    def join_tile(tile):
        old_labels = tile["label"].to_numpy()
        page_ids = tile["page"].to_numpy()
        probes, indexed = (
            np.flatnonzero(page_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        shingles, offsets = from_binary(tile["shingles"], np.uint64)
        new_labels = union_similar_sets(
            shingles, offsets, old_labels, probes, indexed, settings.threshold
        )
        unique_labels, first_indices = np.unique(old_labels, return_index=True)
        return pa.table({"a": unique_labels, "b": new_labels[first_indices]}).filter(
            unique_labels != new_labels[first_indices]
        )

    return (
        shingle_sets.select("id", "shingles")
        .join(page_assignments, "id")
        .select(
            "region",
            "label",
            "page",
            "shingles",
            F.explode("partners").alias("partner"),
        )
        .withColumns(
            {"low": F.least("page", "partner"), "high": F.greatest("page", "partner")}
        )
        .groupBy("region", "low", "high")
        .applyInArrow(join_tile, "a long, b long")
    )
