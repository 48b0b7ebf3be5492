"""Bucketing for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash positions on
average, and sets with the same token at a sampled position go to the same child bucket. A pair at
the threshold therefore shares one child in expectation, while less similar pairs are pruned level
by level. A bucket becomes a leaf, compared by brute force, once splitting costs more than it saves.

Runs are repeated until the collision probability of a pair at the threshold reaches the target
recall, even for the deepest leaves.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from tripmart.llm.shingles import MINHASH_BYTES, NUM_MINHASHES
from tripmart.llm.tables import prepare_lookup
from tripmart.workspace import materialize

# Splitting stops paying off once a bucket's mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.9

# Number of sketch bytes used to estimate a bucket's mean similarity.
PROBED_TOKENS = 32

# Tree depth assumed when planning the first runs. Extra runs compensate for deeper trees.
PLANNED_DEPTH = 3
MAX_RUNS = 500

# Fraction of the false-negative budget allotted to sketch filtering. Bucketing gets the rest.
SKETCH_MISS_SHARE = 0.01

AGREEMENTS = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by Jaccard similarity over shingles of ``words`` words.

    Documents match at or above ``threshold``, with no false positives. A pair exactly at the
    threshold is found with probability at least ``recall``, and more similar pairs far more
    reliably. The other settings only control how work is partitioned: buckets of up to
    ``small_bucket`` sets are never split, and a block holds about ``block_sets`` sets or
    ``block_shingles`` shingles, whichever limit is reached first.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 1000
    block_sets: int = 500
    block_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def build_leaf_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and leaf bucket that it shares with other nodes.

    Each row has the bucket's ``path`` and its ``members`` and ``shingles`` counts. ``sets`` must be
    a materialized DataFrame with ``node``, ``size``, ``tokens`` and ``sketch`` columns.
    """
    threshold = similarity.threshold
    recall = similarity.recall
    miss_budget = (1 - recall) * (1 - SKETCH_MISS_SHARE)
    miss_probs, leaves, total_runs, depth = (
        _agreement_probabilities(threshold),
        [],
        0,
        PLANNED_DEPTH,
    )
    while miss_probs.sum() > miss_budget:
        miss_per_run = _miss_probabilities(threshold, depth)
        sufficient_runs = (
            n
            for n in range(1, MAX_RUNS)
            if (miss_probs * miss_per_run**n).sum() <= miss_budget
        )
        num_runs = next(sufficient_runs, None)
        if num_runs is None:
            raise ValueError(
                f"a recall of {recall} is out of reach at a threshold of {threshold}"
            )
        new_leaves, depth = _grow_trees(
            sets, range(total_runs, total_runs + num_runs), similarity
        )
        miss_probs = miss_probs * _miss_probabilities(threshold, depth) ** num_runs
        leaves += new_leaves
        total_runs += num_runs
    return reduce(DataFrame.unionByName, leaves)


def min_sketch_agreement(similarity: SimilarityConfig) -> int:
    """Return the number of equal sketch bytes a pair needs to qualify for exact comparison."""
    cdf = np.cumsum(_agreement_probabilities(similarity.threshold))
    return int(np.searchsorted(cdf, (1 - similarity.recall) * SKETCH_MISS_SHARE))


def _grow_trees(
    sets: DataFrame, runs: range, similarity: SimilarityConfig
) -> tuple[list[DataFrame], int]:
    """Build the trees for all ``runs`` together and return the leaves per level and the depth."""
    threshold = similarity.threshold
    small_bucket = similarity.small_bucket
    roots = explode(array(*(xxhash64(lit(run)) for run in runs)))
    members = _split_buckets(
        sets.withColumn("path", roots), "tokens", MINHASH_BYTES, threshold
    )
    leaves = []
    for depth in count(1):
        sizes = members.groupBy("path").agg(
            F.count("*").alias("members"), F.sum("size").alias("shingles")
        )
        buckets = materialize(
            members.join(prepare_lookup(sizes.where("members > 1")), "path")
        )
        large_buckets = buckets.where(col("members") > small_bucket)
        if large_buckets.isEmpty():
            return [*leaves, buckets], depth
        large_buckets = materialize(
            large_buckets.join(sets.select("node", "sketch"), "node")
        )
        # Splitting scales each member's comparison count by ``similarity / threshold``.
        comparisons_saved = F.count("*") * (
            1 - _mean_similarity() / (DENSE_SHARE * threshold)
        )
        savings = large_buckets.groupBy("path").agg(comparisons_saved.alias("saved"))
        paths_to_split = prepare_lookup(
            savings.where(col("saved") > small_bucket).select("path")
        )
        if paths_to_split.isEmpty():
            return [*leaves, buckets], depth
        leaves.append(buckets.join(paths_to_split, "path", "left_anti"))
        members = _split_buckets(
            large_buckets.join(paths_to_split, "path", "left_semi"),
            "sketch",
            1,
            threshold,
        )


def _split_buckets(
    members: DataFrame, tokens: str, token_bytes: int, threshold: float
) -> DataFrame:
    """Assign each member to child buckets by its tokens at the positions its bucket samples."""
    uniform_sample = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    branches = sequence(lit(1), floor(uniform_sample + 1 / threshold))
    position = pmod(xxhash64("path", "branch"), lit(NUM_MINHASHES))
    child_path = xxhash64(
        "path", "branch", substring(tokens, position * token_bytes + 1, token_bytes)
    )
    exploded = members.withColumn("branch", explode(branches))
    return exploded.select("node", "size", child_path.alias("path"))


def _mean_similarity() -> Column:
    """Estimate mean pairwise similarity by mapping tokens to random signs and squaring the mean."""
    signs = [
        when(substring("sketch", position, 1) < lit(b"\x80"), 1.0).otherwise(-1.0)
        for position in range(1, PROBED_TOKENS + 1)
    ]
    return sum(F.sum(sign) ** 2 for sign in signs) / (PROBED_TOKENS * F.count("*") ** 2)


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the matching token count for two sets of the given similarity."""
    return np.array(
        [
            math.comb(NUM_MINHASHES, k)
            * similarity**k
            * (1 - similarity) ** (NUM_MINHASHES - k)
            for k in range(NUM_MINHASHES + 1)
        ]
    )


def _miss_probabilities(threshold: float, depth: int) -> np.ndarray:
    """Return, per agreement level, the probability that one run misses a pair at ``depth``."""
    extra_branch_prob, num_branches = math.modf(1 / threshold)
    miss_probs = np.zeros(NUM_MINHASHES + 1)
    for _ in range(depth):
        branch_miss = 1 - AGREEMENTS * (1 - miss_probs)
        miss_probs = branch_miss**num_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss
        )
    return miss_probs
