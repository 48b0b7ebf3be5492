"""Utilities for sampling training examples and fitting small models."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, pmod, xxhash64

from tripmart.llm.tables import prepare_lookup

# Default maximum number of labelled documents used to train a model.
MAX_TRAINING_ROWS = 30_000

HOLDOUT_MODULUS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set, or null for a null id."""
    return crc32(doc_id.cast("string")) % HOLDOUT_MODULUS == 0


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the lowest hashes of ``keys``."""
    hash_fraction = pmod(xxhash64(*keys), lit(1 << 53)) / (1 << 53)
    # Pre-filter so that each partition doesn't send ``max_rows`` rows to the final task.
    candidates_df = df.where(hash_fraction < (2 * max_rows + 50) / max(df.count(), 1))
    return candidates_df.orderBy(hash_fraction, *keys).limit(max_rows)


def labelled_texts(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``text`` and the binary ``label_cols`` for up to ``max_rows`` labelled documents.

    Label rows with a null or no matching document are dropped. Examples are deduplicated by id,
    keeping the first text in sort order, and then by text, so duplicates get no extra weight.
    Conflicting labels resolve to 1.
    """
    max_labels = [F.max(name).alias(name) for name in label_cols]
    valid_labels_df = (
        labels_df.select("doc_id", *label_cols)
        .dropna()
        .groupBy("doc_id")
        .agg(*max_labels)
    )
    sampled_df = bounded_sample(valid_labels_df, ["doc_id"], max_rows)
    texts_df = documents_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    return (
        texts_df.join(prepare_lookup(sampled_df), "doc_id")
        .groupBy("doc_id", *label_cols)
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(*max_labels)
    )


def minimise_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    lower_bounds: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return weights that minimise a convex loss, given its gradient, subject to ``lower_bounds``.

    Uses resilient propagation (Rprop): a weight's step size grows while its gradient keeps the same
    sign and shrinks when it flips, so no learning rate is needed at any feature scale or sparsity.
    """
    weights = np.zeros(len(lower_bounds))
    prev_signs = np.zeros(len(lower_bounds))
    step_sizes = np.full(len(lower_bounds), 0.1)
    for _ in range(steps):
        signs = np.sign(gradient_fn(weights).round(9))
        sign_flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_flipped, signs * prev_signs > 0], [0.5, 1.2], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_flipped, 0.0, signs)
        weights = np.maximum(weights - prev_signs * step_sizes, lower_bounds)
    return weights
