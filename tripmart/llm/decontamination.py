"""Detect documents that contain benchmark items, even when passages are reordered.

Documents and items are joined on seeds: shared n-grams of ``min_match`` words. Pairs whose seeds
could cover enough of the item go through greedy tiling (see ``tiling``) and match if the tiles
reach the required coverage. Every tile consists of seeds, so the join has no false negatives.

The join is a broadcast hash join, so documents are never shuffled. The benchmark is split into
size-bounded blocks for broadcasting, and the documents are scanned once per block.

Words are case-insensitive runs of letters and digits. Null text is treated as empty. Items shorter
than ``min_match`` words never match, since they would occur everywhere by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tripmart.llm.arrays import Ragged, concat_ranges
from tripmart.llm.batches import iter_text_chunks, make_text_udf
from tripmart.llm.tables import document_key, prepare_lookup, exclude_documents
from tripmart.llm.tiling import greedy_tiles
from tripmart.llm.words import SymbolMode, ngrams, split_words

# Slots per seed in the single-hash Bloom filter, enough to reject nearly all non-seed n-grams.
FLAGS_PER_SEED = 16

TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_word", "n_words", "start", "end")]
)
OVERLAP_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(TILE_TYPE)}
)
OVERLAPS_SCHEMA = (
    "array<struct<item_id: long, coverage: double,"
    " tiles: array<struct<item_word: long, n_words: long, start: long, end: long>>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """A match needs tiles of at least ``min_match`` words covering ``min_coverage`` of an item.

    Coverage is measured in words. Each benchmark block holds about ``block_characters`` characters,
    and its index is about six times that size.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    block_characters: int = 16_000_000


class SeedIndex:
    """Inverted index over a block of benchmark items, holding their words and sorted seeds."""

    def __init__(self, items: pa.Table, min_match: int):
        chunks = iter_text_chunks(items["text"])
        self.words = Ragged.joined(
            [split_words(*chunk, SymbolMode.DROPPED).hashes for chunk in chunks]
        )
        self.lengths = self.words.lengths
        self.item_ids = items["item_id"].to_pylist()
        self.min_match = min_match

        item_ngrams = ngrams(self.words, min_match)
        is_full_length = np.repeat(self.lengths >= min_match, item_ngrams.lengths)
        order = np.flatnonzero(is_full_length)[
            np.argsort(item_ngrams.values[is_full_length])
        ]
        self.seeds = item_ngrams.values[order]
        self.first_words = concat_ranges(self.words.offsets[:-1], item_ngrams.lengths)[
            order
        ]
        self.flags = np.zeros(1 << (FLAGS_PER_SEED * len(order)).bit_length(), bool)
        self.flags[self._slots(self.seeds)] = True

    def shared_seeds(self, words: Ragged) -> Ragged:
        """Return each text's n-grams that also occur in an indexed item."""
        text_ngrams = ngrams(words, self.min_match)
        prefiltered = text_ngrams.where(self.flags[self._slots(text_ngrams.values)])
        return prefiltered.where(self._postings(prefiltered.values)[1] > 0)

    def candidates(self, seeds: np.ndarray, min_coverage: float) -> list[int]:
        """Return the items for which ``seeds``, which may overlap, reach ``min_coverage``."""
        seed_starts = np.sort(
            self.first_words[concat_ranges(*self._postings(np.unique(seeds)))]
        )
        gaps = np.diff(seed_starts, append=seed_starts[-1] + self.min_match)
        item_indices = np.searchsorted(self.words.offsets, seed_starts, "right") - 1
        items, group_starts = np.unique(item_indices, return_index=True)
        covered_words = np.add.reduceat(np.minimum(gaps, self.min_match), group_starts)
        return items[covered_words / self.lengths[items] >= min_coverage].tolist()

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self.seeds, seeds)
        return starts, np.searchsorted(self.seeds, seeds, "right") - starts

    def _slots(self, seeds: np.ndarray) -> np.ndarray:
        return seeds.view(np.int64) & (len(self.flags) - 1)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row and matched item, with ``key``, ``item_id`` and ``coverage``.

    ``tiles`` lists the matched spans: ``n_words`` words starting at the item's ``item_word`` appear
    between code points ``start`` and ``end`` of the text. Duplicate benchmark rows count once.
    """
    spark, block_dfs = documents.sparkSession, []
    for block in _blocks(benchmark, matching.block_characters):
        index = spark.sparkContext.broadcast(SeedIndex(block, matching.min_match))
        overlaps_udf = make_text_udf(
            spark, partial(_find_batch_overlaps, index, matching), OVERLAPS_SCHEMA
        )
        overlaps = documents.select(
            document_key(documents).alias("key"), inline(overlaps_udf("text"))
        )
        block_dfs.append(overlaps)
    return reduce(DataFrame.unionByName, block_dfs)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row with a ``contaminated`` flag and the matched item count.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by lowest ID. Clean documents have a null ``item_id`` and a coverage of 0.
    """
    rank = (-col("coverage")).alias("rank")
    best_match = F.min(
        struct(rank, "item_id", "coverage", size("tiles").alias("n_tiles"))
    )
    overlap_stats = (
        find_overlaps(documents, benchmark, matching)
        .groupBy("key")
        .agg(
            best_match.alias("best"), count_distinct(struct("item_id")).alias("n_items")
        )
    )
    keys = documents.select(document_key(documents).alias("key"))
    return keys.join(prepare_lookup(overlap_stats), "key", "left").select(
        "key.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.n_tiles", lit(0)).alias("n_tiles"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. An empty benchmark drops nothing."""
    return exclude_documents(documents, find_overlaps(documents, benchmark, matching))


def _blocks(benchmark: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks based on total size."""
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    total_chars = items.agg(F.sum(coalesce(length("text"), lit(0)) + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_characters)
    for block in range(num_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()


def _find_batch_overlaps(
    shipped: Broadcast, matching: MatchConfig, texts: list[str]
) -> pa.Array:
    index: SeedIndex = shipped.value
    words = split_words(texts, SymbolMode.DROPPED)
    seeds = index.shared_seeds(words.hashes)
    overlaps = [[] for _ in texts]
    for row in np.flatnonzero(seeds.lengths).tolist():
        for item in index.candidates(seeds[row], matching.min_coverage):
            tiles = greedy_tiles(
                index.words[item], words.hashes[row], matching.min_match
            )
            coverage = sum(tile.length for tile in tiles) / index.lengths[item]
            if coverage >= matching.min_coverage:
                spans = [
                    (
                        tile.item_word,
                        tile.length,
                        *words.span(row, tile.text_word, tile.length),
                    )
                    for tile in tiles
                ]
                overlaps[row].append((index.item_ids[item], coverage, spans))
    return pa.array(overlaps, pa.list_(OVERLAP_TYPE))
