"""Score toxicity with a classifier chain (Read et al., 2011).

Each category has a linear model over a text's terms and the probabilities of the preceding
categories. Later models are trained on out-of-fold probabilities from earlier ones, so they learn
how reliable those predictions are on unseen text.

Spark counts terms across all examples and keeps every informative one, with no vocabulary limit.
The binary document-term matrix stays on the executors during training, and scoring needs no
shuffle. Term weights are non-negative, so surrounding an insult with benign text doesn't mask it.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tripmart.llm.arrays import Ragged, mix64, find_sorted_indices, sigmoid, span_hashes
from tripmart.llm.batches import map_batches, make_text_udf
from tripmart.llm.training import MAX_TRAINING_ROWS, minimise_rprop
from tripmart.llm.words import SymbolMode, lower_cases, split_words
from tripmart.workspace import materialize

# Keywords used to assign categories to texts already labelled toxic.
CATEGORY_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# A term is a whole word or a fixed-length prefix of a longer word, shared by its inflections.
STEM_LENGTHS = (3, 5, 7)

# A term that reaches both this count and this fraction of a text's words adds a second,
# high-frequency feature. This distinguishes repeated use from an incidental mention in a long text.
FREQUENT_COUNT = 2
FREQUENT_SHARE = 0.003

# A document is toxic if its probability for the chain's last category is at least this value.
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training set size limit and hyperparameters for each classifier in the chain.

    A classifier uses terms whose likelihood-ratio statistic for its category is at least
    ``min_evidence``. ``part_entries`` is the target number of non-zero matrix entries per
    partition and does not affect the fitted weights.
    """

    max_rows: int = MAX_TRAINING_ROWS
    min_evidence: float = 12.0
    folds: int = 5
    l2: float = 0.02
    steps: int = 80
    part_entries: int = 2_000_000


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's logistic regression over terms and the preceding categories' probabilities."""

    terms: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probabilities(self, terms: Ragged, prev_probs: np.ndarray) -> np.ndarray:
        """Predict each row's probability from its term indices and preceding probabilities."""
        term_scores = np.bincount(terms.owners, self.terms[terms.values], len(terms))
        return sigmoid(
            term_scores + (prev_probs * self.earlier).sum(axis=1) + self.intercept
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: the sorted term hashes and one classifier per category, in chain order."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def probabilities(self, texts: list[str]) -> pa.Array:
        """Return a struct of category probabilities for each text."""
        probs = _predict_chain(
            self.links.values(), _lookup_terms(self.vocabulary, texts)
        )
        return pa.StructArray.from_arrays(list(probs.T), list(self.links))


@dataclass(frozen=True)
class TrainingBlock:
    """Term indices and per-category labels for a block of examples from one fold."""

    fold: int
    terms: Ragged
    labels: np.ndarray


# Applies a function to every block, locally or on the executors, and sums the results.
BlockAggregator = Callable[[Callable[[TrainingBlock], np.ndarray]], np.ndarray]


def with_weak_labels(
    examples_df: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_WORDS
) -> DataFrame:
    """Add a weak label per category: 1 if the example is ``toxic`` and has a category keyword.

    A toxic text that matches no keyword, such as one in another language, is uncategorized. Its
    labels are imputed with the means over the categorized texts, so its terms still contribute.
    """

    def build_label(words: Sequence[str]) -> Column:
        pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
        return when((col("toxic") == 1) & col("text").rlike(pattern), 1).otherwise(0)

    labelled_df = materialize(
        examples_df.withColumns(
            {name: build_label(keywords[name]) for name in keywords}
        )
    )
    has_category = sum(map(col, keywords), lit(0)) > 0
    category_rates = labelled_df.where(has_category).select(*map(avg, keywords)).first()
    needs_imputation = (col("toxic") == 1) & ~has_category
    return labelled_df.withColumns(
        {
            name: when(needs_imputation, rate or 0.0).otherwise(col(name))
            for name, rate in zip(keywords, category_rates)
        }
    )


def train_chain(
    examples_df: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ToxicityChain:
    """Train a chain that predicts the ``categories`` columns, in order, from ``text``.

    List the overall category last. Labels are 0, 1 or a probability. Rows with a null label are
    dropped, and a ``ValueError`` is raised if more than ``max_rows`` remain. Duplicate texts share
    a fold. With no examples, or no toxic ones, the chain classifies nothing as toxic.
    """
    spark = examples_df.sparkSession
    labels = array(*(col(name).cast("double") for name in categories)).alias("labels")
    fold = pmod(xxhash64("text"), lit(config.folds)).alias("fold")
    labelled_df = materialize(
        examples_df.dropna(subset=categories).select("text", labels, fold)
    )
    if labelled_df.count() > config.max_rows:
        raise ValueError(f"a chain is fitted on at most {config.max_rows} examples")

    vocabulary = _select_informative_terms(labelled_df, len(categories), config)
    term_indices_udf = make_text_udf(
        spark, partial(_term_indices, vocabulary), "array<long>"
    )
    features_df = materialize(
        labelled_df.select(term_indices_udf("text").alias("terms"), "labels", "fold")
    )
    classifiers = _fit_on_executors(
        features_df, len(categories), len(vocabulary), config
    )
    return ToxicityChain(vocabulary, dict(zip(categories, classifiers)))


def toxicity(documents_df: DataFrame, chain: ToxicityChain) -> Column:
    """Return a struct of category probabilities for the full ``text``, treating null as empty."""
    return_schema = ", ".join(f"`{category}` double" for category in chain.links)
    return make_text_udf(documents_df.sparkSession, chain.probabilities, return_schema)(
        documents_df["text"]
    )


def drop_toxic(
    documents_df: DataFrame, chain: ToxicityChain, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold`` in the last category, preserving all columns."""
    return documents_df.where(
        toxicity(documents_df, chain)[list(chain.links)[-1]] < threshold
    )


def fit_classifiers(
    terms: Ragged,
    labels: np.ndarray,
    folds: np.ndarray,
    n_terms: int,
    config: ChainTrainingConfig,
) -> list[CategoryClassifier]:
    """Fit a classifier per ``labels`` column, using its predecessors' out-of-fold probabilities."""
    blocks = _blocks(terms, labels, folds, config.folds)
    return _fit_chain(lambda func: sum(map(func, blocks)), n_terms, config)


def _fit_on_executors(
    features_df: DataFrame, n_categories: int, n_terms: int, config: ChainTrainingConfig
) -> list[CategoryClassifier]:
    """Distributed ``fit_classifiers`` for any input size. Each step sums partition gradients."""

    def fit_locally(rows: Iterable[Row]) -> list[CategoryClassifier]:
        return fit_classifiers(*_to_arrays(rows, n_categories), n_terms, config)

    n_entries = features_df.agg(F.sum(size("terms") + 1)).first()[0]
    if not n_entries:
        return fit_locally([])
    features_rdd = features_df.repartition(
        math.ceil(n_entries / config.part_entries)
    ).rdd
    # With a single partition, run all steps in one task instead of launching a job per step.
    if n_entries <= config.part_entries:
        return features_rdd.mapPartitions(fit_locally).collect()
    blocks_rdd = features_rdd.mapPartitions(
        lambda rows: _blocks(*_to_arrays(rows, n_categories), config.folds)
    )
    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_chain(
            lambda func: blocks_rdd.map(func).treeReduce(np.add), n_terms, config
        )
    finally:
        blocks_rdd.unpersist()


def _to_arrays(
    rows: Iterable[Row], n_categories: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Convert feature rows to arrays of term indices, labels and folds."""
    rows = list(rows)
    indices = np.fromiter((idx for row in rows for idx in row.terms), np.int64)
    return (
        Ragged.of_lengths(indices, [len(row.terms) for row in rows]),
        np.array([row.labels for row in rows]).reshape(-1, n_categories),
        np.array([row.fold for row in rows]),
    )


def _blocks(
    terms: Ragged, labels: np.ndarray, folds: np.ndarray, n_folds: int
) -> list[TrainingBlock]:
    def build_block(fold: int) -> TrainingBlock:
        in_fold = folds == fold
        fold_terms = Ragged.of_lengths(
            terms.values[in_fold[terms.owners]], terms.lengths[in_fold]
        )
        return TrainingBlock(fold, fold_terms, labels[in_fold])

    return [build_block(fold) for fold in range(n_folds)]


def _fit_chain(
    sum_blocks: BlockAggregator, n_terms: int, config: ChainTrainingConfig
) -> list[CategoryClassifier]:
    """Fit one chain per held-out fold plus a final chain on all examples, and return the latter."""
    counts = sum_blocks(partial(_count_terms, n_terms, config.folds))
    rates = _positive_rates(counts[-1])
    is_informative = _informative_term_mask(counts[:-1], rates, config.min_evidence)
    chains = [[] for _ in rates]
    n_categories = rates.shape[1]
    for category in range(n_categories):
        # No classifier consumes the last category's out-of-fold probabilities, so skip those fits.
        chain_indices = (
            list(range(len(chains))) if category < n_categories - 1 else [config.folds]
        )
        classifiers = _fit_category(
            sum_blocks,
            chains,
            chain_indices,
            is_informative[..., category].T,
            rates[:, category],
            config,
        )
        for chain_idx, classifier in classifiers.items():
            chains[chain_idx].append(classifier)
    return chains[-1]


def _fit_category(
    sum_blocks: BlockAggregator,
    chains: list[list[CategoryClassifier]],
    chain_indices: list[int],
    is_informative: np.ndarray,
    rates: np.ndarray,
    config: ChainTrainingConfig,
) -> dict[int, CategoryClassifier]:
    """Fit each selected chain's next logistic regression on its examples and informative terms."""
    n_terms = is_informative.shape[1]
    n_extra_weights = len(chains[-1]) + 1
    prior_log_odds = np.log(rates / (1 - rates))
    is_trainable = np.pad(
        is_informative[chain_indices],
        [(0, 0), (0, n_extra_weights)],
        constant_values=True,
    )

    def build_classifiers(weights: np.ndarray) -> dict[int, CategoryClassifier]:
        return {
            chain_idx: CategoryClassifier(
                coefs[:n_terms],
                coefs[n_terms:-1],
                prior_log_odds[chain_idx] + coefs[-1],
            )
            for chain_idx, coefs in zip(
                chain_indices, weights.reshape(is_trainable.shape)
            )
        }

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        gradients = sum_blocks(
            partial(_compute_gradients, chains, build_classifiers(weights))
        )
        return (gradients * is_trainable).ravel() + config.l2 * weights

    lower_bounds = np.append(np.zeros(n_terms), np.full(n_extra_weights, -np.inf))
    return build_classifiers(
        minimise_rprop(
            compute_gradient, np.tile(lower_bounds, len(chain_indices)), config.steps
        )
    )


def _compute_gradients(
    chains: list[list[CategoryClassifier]],
    links: dict[int, CategoryClassifier],
    block: TrainingBlock,
) -> np.ndarray:
    """Compute a block's gradient for each chain's next classifier; zero if its fold is held out."""
    terms = block.terms
    prev_probs = _predict_chain(chains[block.fold], block.terms)
    labels = block.labels[:, prev_probs.shape[1]]

    def compute_gradient(chain_idx: int, classifier: CategoryClassifier) -> np.ndarray:
        errors = (classifier.probabilities(terms, prev_probs) - labels) * (
            chain_idx != block.fold
        )
        term_gradients = np.bincount(
            terms.values, np.repeat(errors, terms.lengths), len(classifier.terms)
        )
        return np.concatenate([term_gradients, errors @ prev_probs, [errors.sum()]])

    return np.array(
        [
            compute_gradient(chain_idx, classifier)
            for chain_idx, classifier in links.items()
        ]
    )


def _predict_chain(links: Iterable[CategoryClassifier], terms: Ragged) -> np.ndarray:
    """Predict one probability column per classifier, using the preceding columns as features."""
    probs = np.zeros((len(terms), 0))
    for classifier in links:
        probs = np.column_stack([probs, classifier.probabilities(terms, probs)])
    return probs


def _count_terms(n_terms: int, n_folds: int, block: TrainingBlock) -> np.ndarray:
    """Count texts and per-category positives by term and fold. The last row covers all texts."""
    terms = block.terms
    counts = np.zeros((n_terms + 1, n_folds, block.labels.shape[1] + 1))
    for idx, measure in enumerate([np.ones(len(terms)), *block.labels.T]):
        term_counts = np.bincount(terms.values, measure[terms.owners], n_terms)
        counts[:, block.fold, idx] = np.append(term_counts, measure.sum())
    return counts


def _counts_by_chain(fold_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positive and text counts with each fold held out, followed by the overall counts."""
    totals = fold_counts.sum(axis=-2, keepdims=True)
    train_counts = np.concatenate([totals - fold_counts, totals], axis=-2)
    return train_counts[..., 1:], train_counts[..., :1]


def _positive_rates(fold_counts: np.ndarray) -> np.ndarray:
    """Return the positive rate by chain and category, smoothed to avoid 0 and 1."""
    positives, counts = _counts_by_chain(fold_counts)
    return (positives + 0.1) / (counts + 1)


def _informative_term_mask(
    fold_counts: np.ndarray, rates: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return the feature selection mask, indexed by term, chain and category."""
    return _likelihood_ratio(*_counts_by_chain(fold_counts), rates) >= min_evidence


def _likelihood_ratio(
    positives: np.ndarray, counts: np.ndarray, base_rate: np.ndarray
) -> np.ndarray:
    """Compute the likelihood-ratio statistic for a term's positive rate exceeding ``base_rate``."""
    rate = np.clip(positives / np.maximum(counts, 1), base_rate, 1 - 1e-12)
    divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return 2 * counts * divergence


def _select_informative_terms(
    labelled_df: DataFrame, n_categories: int, config: ChainTrainingConfig
) -> np.ndarray:
    """Return the sorted hashes of the terms used by any per-fold or final classifier."""
    shape = (config.folds, n_categories + 1)
    measures = [lit(1.0), *(col("labels")[idx] for idx in range(n_categories))]
    sums = [
        coalesce(F.sum(when(col("fold") == fold, measure)), lit(0.0))
        for fold in range(config.folds)
        for measure in measures
    ]
    counts_expr = array(*sums).alias("tallies")
    rates = _positive_rates(np.reshape(labelled_df.agg(counts_expr).first()[0], shape))

    def filter_informative(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            fold_counts = batch["tallies"].flatten().to_numpy().reshape(-1, *shape)
            is_informative = _informative_term_mask(
                fold_counts, rates, config.min_evidence
            ).any(axis=(1, 2))
            yield from zip(batch["term"].filter(is_informative).to_pylist())

    term_hashes_udf = make_text_udf(
        labelled_df.sparkSession, _term_hashes, "array<long>"
    )
    occurrences_df = labelled_df.select(
        "labels", "fold", explode(term_hashes_udf("text")).alias("term")
    )
    terms_df = map_batches(
        occurrences_df.groupBy("term").agg(counts_expr), filter_informative, "term long"
    )
    return np.sort(terms_df.toArrow()["term"].to_numpy().view(np.uint64))


def _extract_terms(texts: list[str]) -> Ragged:
    """Return each text's distinct word and stem hashes, plus an extra hash per frequent term."""
    occurrences, n_words = _hash_words_and_stems(texts)
    terms, counts = occurrences.counted()
    min_counts = np.maximum(FREQUENT_SHARE * n_words, FREQUENT_COUNT)[terms.owners]
    forms = [(terms.values, counts > 0), (mix64(terms.values), counts >= min_counts)]
    return _interleave_forms(forms, terms.offsets)


def _hash_words_and_stems(texts: list[str]) -> tuple[Ragged, np.ndarray]:
    """Return each text's word and stem hashes, and its word count."""
    words = split_words(texts, SymbolMode.DROPPED)
    stem_lengths = np.array(STEM_LENGTHS)[:, None]
    lengths = words.ends - words.starts
    stems = ~span_hashes(
        words.codes.values,
        words.starts,
        words.starts + np.minimum(lengths, stem_lengths),
        lower_cases(),
    )
    forms = [(words.hashes.values, lengths > 0), *zip(stems, lengths > stem_lengths)]
    return _interleave_forms(forms, words.hashes.offsets), words.hashes.lengths


def _interleave_forms(
    forms: list[tuple[np.ndarray, np.ndarray]], offsets: np.ndarray
) -> Ragged:
    """Interleave (values, mask) pairs into ragged rows, keeping values where the mask is true."""
    values, mask = (np.column_stack(columns).ravel() for columns in zip(*forms))
    return Ragged(values, len(forms) * offsets).where(mask)


def _lookup_terms(vocabulary: np.ndarray, texts: list[str]) -> Ragged:
    terms = _extract_terms(texts)
    indices = find_sorted_indices(vocabulary, terms.values)
    return Ragged(indices, terms.offsets).where(indices >= 0)


def _term_hashes(texts: list[str]) -> pa.Array:
    return _extract_terms(texts).to_arrow()


def _term_indices(vocabulary: np.ndarray, texts: list[str]) -> pa.Array:
    return _lookup_terms(vocabulary, texts).to_arrow()
