"""Jaccard similarity self-join and near-duplicate removal based on word shingles.

1. Documents with identical shingle sets collapse into one node, so duplicates add no join cost.
2. A chosen-path join (see ``chosen_path``) assigns similar nodes to the same buckets.
3. Nodes within each bucket are compared exactly (see ``brute_force``). Each unit of work emits link
   counts and a spanning forest instead of all matching pairs.
4. The forests are merged into clusters.

Text is lowercased and split on whitespace. A text shorter than the shingle size forms a single
shingle, so null, empty and blank texts are all duplicates of each other. Every row is treated as a
document, even if its ``doc_id`` is null or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from tripmart.llm import shingles
from tripmart.llm.batches import make_text_udf
from tripmart.llm.brute_force import BruteForceMatcher
from tripmart.llm.chosen_path import SimilarityConfig, build_leaf_buckets
from tripmart.llm.components import connected_components
from tripmart.llm.tables import (
    document_key,
    join_on_key,
    to_keyed_rows,
    prepare_lookup,
    exclude_documents,
)
from tripmart.workspace import materialize


def cluster_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's ``class_id`` and ``n_links`` to other rows, including duplicates.

    A cluster is a connected component of linked documents, identified by its lowest ``doc_id``.
    """
    clustered = _assign_clusters(documents, config, count_links=True)
    return clustered.select(
        "key.doc_id", col("head.doc_id").alias("class_id"), "n_links"
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` once per similar pair of distinct sets.

    Each shingle set is represented by its lowest id, and the lower id of a pair comes first. The
    pair count is quadratic in the size of a near-duplicate group, so prefer ``cluster_documents``
    for a full corpus.
    """
    sets = _deduplicate_sets(_sketch_documents(documents, config))
    pairs = BruteForceMatcher(
        documents, sets, build_leaf_buckets(sets, config), config
    ).pairs()
    for side in "ab":
        keys = sets.select(col("node").alias(side), col("key").alias(f"key_{side}"))
        pairs = pairs.join(keys, side)
    return pairs.select(
        least("key_a", "key_b")["doc_id"].alias("doc_id"),
        greatest("key_a", "key_b")["doc_id"].alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    If several rows share that id and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_clusters(documents, config, count_links=False)
        .groupBy("key", "head")
        .count()
    )
    duplicate_keys = materialize(key_counts.where("key != head OR count > 1"))
    unique_docs = exclude_documents(documents, duplicate_keys)
    tied_keys = duplicate_keys.where("key = head").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = join_on_key(to_keyed_rows(documents), tied_keys, "left_semi")
    return unique_docs.union(tied_rows.dropDuplicates(["key"]).select("row.*"))


def _assign_clusters(
    documents: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, its cluster's lowest key as ``head``, and ``n_links`` if counted."""
    sketches = _sketch_documents(documents, config)
    sets = _deduplicate_sets(sketches)
    matcher = BruteForceMatcher(
        documents, sets, build_leaf_buckets(sets, config), config
    )
    forests = materialize(matcher.forests(count_links))
    linked = materialize(
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forests.select("node", "root")), "node", "left")
        .join(sets.select("node", "digest", "key", "copies"), "node", "right")
        .select(
            "digest",
            "key",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    canonical_keys = prepare_lookup(
        linked.groupBy("root").agg(F.min("key").alias("head"))
    )
    clusters = prepare_lookup(
        linked.join(canonical_keys, "root").select("digest", "head", "n_links")
    )
    return sketches.join(clusters, "digest", "left").select(
        "key",
        coalesce("head", "key").alias("head"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _sketch_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(shingles.sketch_texts, config.words)
    sketch_udf = make_text_udf(
        documents.sparkSession, sketch_fn, shingles.SKETCH_SCHEMA
    )
    sketches = documents.select(
        document_key(documents).alias("key"), sketch_udf("text").alias("set")
    )
    return materialize(sketches.select("key", "set.*"))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set with a ``node`` id, its lowest ``key`` and ``copies`` count."""
    sketch_aggs = [first(name).alias(name) for name in ("size", "tokens", "sketch")]
    sets = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *sketch_aggs
    )
    return materialize(sets.withColumn("node", monotonically_increasing_id()))
