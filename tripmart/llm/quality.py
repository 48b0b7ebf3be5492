"""A quality classifier: logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al., 2013). Examples
are hash-partitioned into shards of bounded size, each shard is trained in its own task, and the
weights are averaged. Scoring a text is a single sparse dot product and requires no shuffle.

N-grams are built from words, with runs of symbols as separate tokens, and from word shapes, which
capture all-caps text and repetition even for out-of-vocabulary words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from tripmart.llm.arrays import Ragged, mix64, sigmoid
from tripmart.llm.batches import map_groups, iter_text_chunks, make_text_udf
from tripmart.llm.words import (
    SymbolMode,
    Words,
    character_kinds,
    lower_cases,
    ngrams,
    split_words,
)
from tripmart.workspace import materialize

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_SIZES = (1, 2)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate and regularisation parameters, epoch count and shard size in characters."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    shard_characters: int = 16_000_000


@dataclass(frozen=True)
class QualityModel:
    """Sparse model of ``features`` with nonzero ``weights``. The intercept is at ``NUM_FEATURES``."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[str]) -> pa.Array:
        """Return the probability that each text is high quality."""
        features, values = hashed_ngrams(texts)
        products = np.add.reduceat(
            self._dense[features.values] * values, features.offsets[:-1]
        )
        return pa.array(sigmoid(products + self._dense[NUM_FEATURES]))

    @cached_property
    def _dense(self) -> np.ndarray:
        return np.bincount(self.features, self.weights, NUM_FEATURES + 1)


def train_quality_model(
    examples: DataFrame, learning: FtrlConfig = FtrlConfig()
) -> QualityModel:
    """Train on ``text`` and its binary ``quality`` label, dropping unlabelled rows.

    The model is independent of row order. With no training rows, it scores every text 0.5.
    """
    labelled = materialize(examples.select("text", "quality").dropna(subset="quality"))
    total_chars = (
        labelled.agg(F.sum(coalesce(length("text"), lit(0)) + 1)).first()[0] or 1
    )
    num_shards = math.ceil(total_chars / learning.shard_characters)
    sharded = labelled.withColumn("draw", xxhash64("text", "quality"))
    sharded = sharded.withColumn("shard", pmod("draw", lit(num_shards)))
    schema = "feature long, weight double, examples long"
    shard_weights = map_groups(
        sharded, "shard", "draw", partial(_train_shard, learning), schema
    )
    weighted_mean = F.sum(col("weight") * col("examples")) / max(labelled.count(), 1)
    # Collects at most one row per feature, regardless of the number of shards.
    weights = (
        shard_weights.groupBy("feature").agg(weighted_mean.alias("weight")).toArrow()
    )
    return QualityModel(weights["feature"].to_numpy(), weights["weight"].to_numpy())


def quality_score(documents: DataFrame, model: QualityModel) -> Column:
    """Score each row's full ``text`` from 0 to 1, treating null as empty."""
    return make_text_udf(documents.sparkSession, model.probabilities, "double")(
        documents["text"]
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return documents.where(quality_score(documents, model) >= threshold)


def hashed_ngrams(texts: Sequence[str]) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices and values, computed as sqrt(count / word count)."""
    words = split_words(texts, SymbolMode.SEPARATE)
    all_ngrams = [
        ngrams(tokens, size)
        for tokens in (words.hashes, _word_shapes(words))
        for size in NGRAM_SIZES
    ]
    keys = [
        grams.owners << FEATURE_BITS | grams.values.view(np.int64) % NUM_FEATURES
        for grams in all_ngrams
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    features = Ragged((keys % NUM_FEATURES).astype(np.int32), offsets)
    word_counts = np.repeat(np.maximum(words.hashes.lengths, 1), features.lengths)
    return features, np.sqrt(counts / word_counts).astype(np.float32)


def fit_ftrl(examples: Sequence[Example], learning: FtrlConfig) -> np.ndarray:
    """Run online FTRL updates over (features, values, label) examples and return dense weights."""
    z = np.zeros(NUM_FEATURES + 1)
    grad_sq_sums = np.zeros(NUM_FEATURES + 1)

    def compute_weights(z_values: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_values, -learning.l1, learning.l1) - z_values
        return soft_thresholded / (
            (learning.beta + grad_norm) / learning.alpha + learning.l2
        )

    for _ in range(learning.epochs):
        for features, values, label in examples:
            z_values, grad_sq_sum = z[features], grad_sq_sums[features]
            grad_norm = np.sqrt(grad_sq_sum)
            weights = compute_weights(z_values, grad_norm)
            gradient = (sigmoid(weights @ values) - label) * values
            grad_sq_sum += gradient**2
            z[features] = (
                z_values
                + gradient
                - (np.sqrt(grad_sq_sum) - grad_norm) / learning.alpha * weights
            )
            grad_sq_sums[features] = grad_sq_sum
    return compute_weights(z, np.sqrt(grad_sq_sums))


def _train_shard(learning: FtrlConfig, shard: pa.RecordBatch) -> Iterator[tuple]:
    labels = iter(shard["quality"].to_pylist())
    examples = []
    for (texts,) in iter_text_chunks(shard["text"]):
        features, values = hashed_ngrams(texts)
        ends, lengths = features.offsets[1:], features.lengths + 1
        with_intercept = np.insert(features.values, ends, NUM_FEATURES), np.insert(
            values, ends, 1
        )
        examples += zip(
            *(Ragged.of_lengths(array, lengths) for array in with_intercept), labels
        )
    weights = fit_ftrl(examples, learning)
    for feature in np.flatnonzero(weights).tolist():
        yield feature, weights[feature], len(examples)


def _word_shapes(words: Words) -> Ragged:
    """Hash each word's character class, first and last letter case, and adjacent-repeat flag."""
    hashes, first, last = (
        words.hashes,
        *words.codes.values[[words.starts, words.ends - 1]],
    )
    is_repeat = np.zeros(len(first) + 1, bool)
    is_repeat[1:-1] = hashes.values[1:] == hashes.values[:-1]
    is_repeat[hashes.offsets] = False
    shapes = character_kinds(SymbolMode.SEPARATE)[first].astype(np.uint64)
    for flag in (
        lower_cases()[first] != first,
        lower_cases()[last] != last,
        is_repeat[:-1],
    ):
        shapes = shapes << np.uint64(1) | flag
    return Ragged(mix64(shapes), hashes.offsets)
