"""Pairwise comparison within the buckets of a similarity join, in size-bounded work units.

Each bucket is split into blocks, and each tile (a pair of blocks) is screened using sketches. A
pair is compared only in the first bucket it shares. Texts are fetched for candidate pairs only,
which are then verified by exact similarity.

A large cluster of near-duplicates would still take quadratic time. However, Jaccard distance is a
metric, so all sets within half the maximum distance of a pivot match each other. Finding such a
clique takes one comparison per member, and no tiles are generated inside it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.llm import shingles
from tripmart.llm.arrays import Ragged
from tripmart.llm.batches import map_groups
from tripmart.llm.chosen_path import SimilarityConfig, min_sketch_agreement
from tripmart.llm.tables import document_key, join_on_key, prepare_lookup
from tripmart.sources.tables import create_small_dataframe
from tripmart.workspace import materialize

# Number of sketch pairs compared per vectorized step.
PAIRS_PER_STEP = 4096

CLIQUE_SCHEMA = "node long, clique long"


@dataclass(frozen=True)
class BruteForceMatcher:
    """Compares the distinct shingle ``sets`` of ``documents`` within the buckets in ``leaves``."""

    documents: DataFrame
    sets: DataFrame
    leaves: DataFrame
    similarity: SimilarityConfig

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as nodes ``a`` and ``b`` with their ``jaccard``."""
        no_cliques = create_small_dataframe(self.sets.sparkSession, [], CLIQUE_SCHEMA)
        return self._compare(
            no_cliques, _find_tile_pairs, "a long, b long, jaccard double"
        )

    def forests(self, count_links: bool) -> DataFrame:
        """Return (``node``, ``root``) edges with the same connected components as the match graph.

        With ``count_links``, summing ``links`` per node gives its number of matching documents.
        Otherwise, a clique may include every node that matches its pivot, which skips more tiles.
        """
        threshold = self.similarity.threshold
        cliques = self._cliques((1 + threshold) / 2 if count_links else threshold)
        members = self.sets.select("node", "copies").join(cliques, "node")
        totals = prepare_lookup(
            members.groupBy("clique").agg(F.sum("copies").alias("total"))
        )
        clique_edges = members.join(totals, "clique").selectExpr(
            "node", "clique", "total - copies"
        )
        tile_edges = self._compare(
            cliques, _find_tile_components, "node long, root long, links long"
        )
        return tile_edges.union(clique_edges)

    def _cliques(self, closeness: float) -> DataFrame:
        """Assign each ``node`` to the ``clique`` identified by its largest bucket's pivot.

        Only nodes whose similarity to the pivot exceeds ``closeness`` are assigned. A bucket's
        pivot is its most central member: the one whose buckets contain the most sets.
        """
        large_buckets = self.leaves.where(col("members") > self.similarity.block_sets)
        if large_buckets.isEmpty():
            return create_small_dataframe(large_buckets.sparkSession, [], CLIQUE_SCHEMA)
        num_blocks = self._blocks(col("members"), col("shingles")).alias("blocks")
        largest_bucket = F.max(struct("members", "path", num_blocks)).alias("home")
        centrality = F.sum("members").alias("company")
        nodes = materialize(
            large_buckets.groupBy("node").agg(largest_bucket, centrality)
        )
        pivots = (
            large_buckets.join(nodes.select("node", "company"), "node")
            .groupBy("path", num_blocks)
            .agg(max_by("node", struct("company", "node")).alias("node"))
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .selectExpr("xxhash64(path, block) AS tile", "node", "true AS is_pivot")
        )
        tile_id = xxhash64("home.path", pmod(xxhash64("node"), "home.blocks"))
        members = nodes.select(tile_id, "node", lit(False))
        tiles = self._with_texts(materialize(pivots.union(members)))
        find_clique = partial(_find_tile_clique, self.similarity.words, closeness)
        return prepare_lookup(
            map_groups(tiles, "tile", "is_pivot", find_clique, CLIQUE_SCHEMA)
        )

    def _compare(
        self, cliques: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Find each tile's candidates, join their texts and apply ``tile_func`` to them."""
        find_candidates = partial(
            _find_tile_candidates,
            self.similarity.threshold,
            min_sketch_agreement(self.similarity),
        )
        candidate_schema = "tile long, node long, partners binary"
        candidates = materialize(
            map_groups(
                self._tiles(cliques), "tile", "node", find_candidates, candidate_schema
            )
        )
        process_tile = partial(tile_func, self.similarity)
        return map_groups(
            self._with_texts(candidates), "tile", "node", process_tile, schema
        )

    def _tiles(self, cliques: DataFrame) -> DataFrame:
        """Return one row per tile member, with its sketch and its ``earlier`` bucket paths.

        A bucket's largest clique (its core) gets separate blocks, paired only with non-core blocks.
        """
        cores = (
            self.leaves.join(cliques, "node")
            .groupBy("path", "clique")
            .agg(count("*").alias("members"), F.sum("size").alias("shingles"))
            .groupBy("path")
            .agg(F.max(struct("members", "clique", "shingles")).alias("core"))
        )
        core_sets, core_shingles = (
            zeroifnull(f"core.{name}") for name in ("members", "shingles")
        )
        core_blocks = self._blocks(core_sets, core_shingles)
        noncore_blocks = self._blocks(
            col("members") - core_sets, col("shingles") - core_shingles
        )
        in_core = col("clique") == col("core.clique")
        node_hash = xxhash64("node")
        block = when(in_core, noncore_blocks + pmod(node_hash, core_blocks)).otherwise(
            pmod(node_hash, noncore_blocks)
        )
        num_tiles = when(in_core, noncore_blocks).otherwise(
            noncore_blocks + core_blocks
        )
        tile_id = xxhash64("path", least("block", "other"), greatest("block", "other"))

        # The collected list stays small: a node is in only a few buckets per run, however large.
        buckets = sort_array(collect_list(struct("path", "members", "shingles")))
        return (
            self.leaves.groupBy("node")
            .agg(buckets.alias("buckets"))
            .join(self.sets.select("node", "size", "sketch"), "node")
            .join(cliques, "node", "left")
            .select("*", posexplode("buckets").alias("place", "bucket"))
            .select(
                "*",
                "bucket.*",
                F.slice("buckets.path", 1, col("place")).alias("earlier"),
            )
            .join(prepare_lookup(cores), "path", "left")
            .where(num_tiles > 0)
            .withColumns(
                {"block": block, "other": explode(sequence(lit(0), num_tiles - 1))}
            )
            .withColumns(
                {"tile": tile_id, "clique": coalesce("clique", -1 - col("node"))}
            )
            .select(
                "tile", "node", "block", "other", "clique", "size", "sketch", "earlier"
            )
        )

    def _blocks(self, num_sets: Column, words: Column) -> Column:
        """Return the block count for ``num_sets`` sets with ``words`` shingles in total."""
        blocks_by_sets = num_sets / self.similarity.block_sets
        return least(
            ceil(greatest(blocks_by_sets, words / self.similarity.block_shingles)),
            num_sets,
        )

    def _with_texts(self, materialized_df: DataFrame) -> DataFrame:
        """Add the ``copies`` and ``text`` columns for each ``node``."""
        nodes = materialized_df.select("node").distinct()
        node_keys = self.sets.select("key", "node", "copies").join(
            nodes, "node", "left_semi"
        )
        keyed_texts = self.documents.select(
            document_key(self.documents).alias("key"), "text"
        )
        texts = (
            join_on_key(keyed_texts, node_keys, "inner")
            .drop("key")
            .dropDuplicates(["node"])
        )
        return materialized_df.join(texts, "node")


def _find_tile_clique(
    words: int, closeness: float, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Pair the pivot (the last row) with each node whose similarity to it exceeds ``closeness``."""
    *nodes, pivot = tile["node"].to_pylist()
    pivot_scores = shingles.jaccard_matrix(tile["text"], words)[-1]
    return (
        (node, pivot) for node, score in zip(nodes, pivot_scores) if score > closeness
    )


def _find_tile_candidates(
    threshold: float, agreement: int, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each node in a candidate pair, with a bitmap of its ``partners`` in later rows."""
    sizes = tile["size"].to_numpy()
    cliques = tile["clique"].to_numpy()
    indices = np.arange(tile.num_rows)
    is_candidate = np.equal.outer(tile["block"].to_numpy(), tile["other"].to_numpy())
    is_candidate &= np.less.outer(indices, indices) & np.not_equal.outer(
        cliques, cliques
    )
    is_candidate &= (
        np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes) >= threshold
    )
    if is_candidate.any():
        is_candidate &= (
            shingles.intersection_sizes(Ragged.from_arrow(tile["earlier"])) == 0
        )
    if not is_candidate.any():
        return

    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(sizes), -1
    )
    pairs = np.argwhere(is_candidate)
    for start in range(0, len(pairs), PAIRS_PER_STEP):
        left, right = pairs[start : start + PAIRS_PER_STEP].T
        equal_bytes = np.bitwise_count(
            (sketches[left] == sketches[right]).view(np.uint64)
        )
        is_candidate[left, right] = equal_bytes.sum(axis=1) >= agreement

    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bitmaps = np.packbits(is_candidate[np.ix_(candidate_rows, candidate_rows)], axis=1)
    tile_id = tile["tile"][0].as_py()
    for node, partners in zip(
        tile["node"].to_numpy()[candidate_rows].tolist(), bitmaps
    ):
        yield tile_id, node, partners.tobytes()


def _verify_pairs(similarity: SimilarityConfig, tile: pa.RecordBatch) -> np.ndarray:
    """Return the exact Jaccard matrix, with 0 for non-candidates and pairs below the threshold."""
    bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
    is_candidate = np.unpackbits(
        bitmaps.reshape(tile.num_rows, -1), axis=1, count=tile.num_rows
    )
    jaccard = shingles.jaccard_matrix(tile["text"], similarity.words)
    return jaccard * is_candidate * (jaccard >= similarity.threshold)


def _find_tile_pairs(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Iterator[tuple]:
    nodes = tile["node"].to_numpy()
    jaccard = _verify_pairs(similarity, tile)
    left, right = np.nonzero(jaccard)
    return zip(
        nodes[left].tolist(), nodes[right].tolist(), jaccard[left, right].tolist()
    )


def _find_tile_components(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each matched node with its component's lowest node and its link count in the tile."""
    adjacency = _verify_pairs(similarity, tile) > 0
    adjacency = adjacency | adjacency.T
    nodes = tile["node"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    unvisited = link_counts > 0
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        root = int(nodes[frontier[0]])
        while len(frontier):
            unvisited[frontier] = False
            yield from (
                (int(nodes[row]), root, int(link_counts[row])) for row in frontier
            )
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
