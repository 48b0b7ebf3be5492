import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tripmart.llm import quality, queries, toxicity
from tripmart.llm.arrays import Ragged
from tripmart.llm.quality import FtrlConfig
from tripmart.llm.tables import read_table
from tripmart.llm.toxicity import ChainTrainingConfig
from tripmart.llm.training import is_held_out, labelled_texts
from tripmart.sources.tables import create_small_dataframe

# Synthetic examples: high-quality texts, and low-quality ones that are all caps or repeat one word.
LABELED_TEXTS = [
    *((generate_text(seed, 40), 1) for seed in range(60)),
    *(
        (generate_text(seed, 40).upper().replace(" ", "!! "), 0)
        for seed in range(60, 80)
    ),
    *((f"{generate_text(seed, 1)} " * 40, 0) for seed in range(80, 100)),
]


def shares(rows) -> tuple[float, float]:
    """Return the recall for label 1 and for label 0 (sensitivity and specificity)."""
    rows = rows.collect()
    return tuple(
        np.mean(
            [predicted == label for label, predicted in rows if label == target_label]
        )
        for target_label in (1, 0)
    )


def test_training_examples_are_cleaned_and_capped(spark):
    documents = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *((n, f"text {n}") for n in range(300))]
    )
    edge_case_labels = [
        (900, 1),
        (901, 0),
        (903, None),
        (906, 0),
        (906, 0),
        (None, 1),
        (5000, 1),
    ]
    labels = with_conflicting_columns(
        create_small_dataframe(spark, edge_case_labels, "doc_id long, toxic int")
    )
    assert to_sorted_tuples(labelled_texts(documents, labels, ["toxic"])) == [
        ("", 1),
        ("a row that comes twice in the table", 0),
    ]
    many_labels = spark.range(300).selectExpr("id AS doc_id", "1 AS toxic")
    sampled = to_sorted_tuples(
        labelled_texts(documents, many_labels, ["toxic"], max_rows=20)
    )
    assert len(sampled) == 20
    assert sampled == to_sorted_tuples(
        labelled_texts(documents, many_labels.repartition(3), ["toxic"], max_rows=20)
    )


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(1)
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=2)
    examples = [
        (
            np.array(rng.sample(range(30), 4)),
            np.array([1.0, 0.5, 2.0, 0.1]),
            rng.randrange(2),
        )
        for _ in range(25)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for features, values, label in examples * config.epochs:
        p = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            g = (p - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += g * g
    expected = [compute_weight(i) for i in range(30)]
    assert 0.0 in expected
    assert quality.fit_ftrl(examples, config)[:30] == pytest.approx(expected)


def test_quality_is_predicted_for_held_out_documents(spark, samples):
    data_dir = f"{samples}/sf0.1"
    scored = queries.quality_scores(spark, data_dir)
    assert (
        "Exchange" not in get_executed_plan(scored)
        and get_executed_plan(scored).count("ArrowEvalPython") == 1
    )
    rows = scored.collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    test_df = scored.where("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert min(shares(test_df.select("quality", "predicted"))) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, samples, tmp_path):
    data_dir = f"{samples}/sf0.001"
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = read_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    scores = [
        to_sorted_tuples(queries.quality_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_shard_averaged_model_handles_unseen_words_and_edge_cases(spark):
    examples = create_small_dataframe(
        spark, [*LABELED_TEXTS, (None, 0), ("x", None)], "text string, quality int"
    )
    model = quality.train_quality_model(
        with_conflicting_columns(examples), FtrlConfig(shard_characters=8000)
    )
    test_rows = [
        (1, generate_text(500, 40)),
        (2, "novel " * 40),
        (3, "BUY!! THIS!! NOW!! OR!! NEVER!!"),
    ]
    documents = make_documents_df(spark, [*test_rows, *EDGE_CASE_DOCUMENTS])
    scores = documents.select(
        "doc_id", quality.quality_score(documents, model)
    ).collect()
    assert len(scores) == documents.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901]
    filtered_df = quality.filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, 3, 905} == {1}


def test_models_trained_on_empty_data_keep_all_documents(spark):
    empty_df = create_small_dataframe(
        spark, [], "text string, quality int, insult int, toxic int"
    )
    model = quality.train_quality_model(empty_df)
    chain = toxicity.train_chain(empty_df, ["insult", "toxic"])
    for rows in (EDGE_CASE_DOCUMENTS, []):
        filtered_df = toxicity.drop_toxic(
            quality.filter_by_quality(make_documents_df(spark, rows), model), chain
        )
        assert filtered_df.count() == len(rows)


def test_toxicity_is_predicted_for_held_out_documents(spark, samples):
    documents, labels = (
        read_table(spark, f"{samples}/sf0.1", t) for t in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    train_df = labelled_texts(documents, labels.where(~held_out), ["toxic"])
    examples = toxicity.with_weak_labels(train_df)
    chain = toxicity.train_chain(examples, [*toxicity.CATEGORY_WORDS, "toxic"])
    test_df = documents.join(labels.where(held_out), "doc_id")
    predictions = test_df.withColumn(
        "predicted", toxicity.toxicity(test_df, chain).toxic >= 0.5
    )
    recall, specificity = shares(predictions.select("toxic", "predicted"))
    assert recall > 0.9 and specificity > 0.99
    # Some low-quality texts are labelled toxic but have no toxic words left. High-quality ones aren't.
    recall, specificity = shares(
        predictions.where("quality = 1").select("toxic", "predicted")
    )
    assert recall > 0.97 and specificity > 0.99


def test_chain_distinguishes_categories_and_is_robust_to_padding(spark):
    # Synthetic toxic examples.
    suffix_labels = {"you idiot": 1, "such trash": 1, "take out the rubbish": 0, "": 0}
    rows = [
        (f"{generate_text(seed, 30)} {suffix}", suffix_labels[suffix])
        for seed in range(40)
        for suffix in suffix_labels
    ]
    examples = create_small_dataframe(
        spark, [*rows, (None, 0), ("x", None)], "text string, toxic int"
    )
    examples = with_conflicting_columns(toxicity.with_weak_labels(examples))
    chain = toxicity.train_chain(examples, ["insult", "contempt", "toxic"])

    test_rows = [
        (1, "YOU IDIOT!"),
        (2, f"{generate_text(99, 20_000)} such trash"),
        (3, generate_text(98, 20_000)),
    ]
    documents = make_documents_df(spark, [*test_rows, *EDGE_CASE_DOCUMENTS])
    actual = dict(
        documents.select("doc_id", toxicity.toxicity(documents, chain)).collect()
    )
    assert [[round(p) for p in actual[doc_id]] for doc_id in (1, 2, 3, 900)] == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]
    assert (chain.links["toxic"].earlier > 0).all()
    filtered_df = toxicity.drop_toxic(documents, chain)
    assert filtered_df.columns == documents.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        [test_rows[2], *EDGE_CASE_DOCUMENTS]
    )
    with pytest.raises(ValueError, match="at most 10"):
        toxicity.train_chain(examples, ["toxic"], ChainTrainingConfig(max_rows=10))


def test_toxic_text_without_keywords_is_not_a_negative_category_example(spark):
    # Synthetic toxic examples.
    suffix_labels = {
        "you idiot": 1,
        "you moron": 1,
        "you fool": 1,
        "such trash": 1,
        "du Depp": 1,
        "": 0,
    }
    rows = [
        (f"{generate_text(seed, 30)} {suffix}", suffix_labels[suffix])
        for seed in range(40)
        for suffix in suffix_labels
    ]
    rows += [(generate_text(seed, 30), 0) for seed in range(40, 600)]
    examples = toxicity.with_weak_labels(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    chain = toxicity.train_chain(examples, ["insult", "contempt", "toxic"])
    expected = {"du Depp": [0.75, 0.25, 1], "you idiot": [1, 0, 1], "": [0, 0, 0]}
    actual = chain.probabilities(
        [f"{generate_text(999, 30)} {suffix}" for suffix in expected]
    ).to_pylist()
    for probabilities, expected_probabilities in zip(actual, expected.values()):
        assert list(probabilities.values()) == pytest.approx(
            expected_probabilities, abs=0.1
        )


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    # Synthetic toxic examples.
    toxic_text = " ".join(f"r{i}" for i in range(3000))
    rows = [
        *((replace_random_words(toxic_text, seed, 1), 1) for seed in range(300)),
        *((f"{generate_text(seed, 30)} you idiot", 1) for seed in range(40)),
        *((generate_text(seed, 30), 0) for seed in range(1000)),
    ]
    chain = toxicity.train_chain(
        create_small_dataframe(spark, rows, "text string, toxic int"), ["toxic"]
    )
    test_rows = [
        (1, f"{generate_text(2000, 30)} you idiot"),
        (2, replace_random_words(toxic_text, 2000, 5)),
        (3, generate_text(2001, 30)),
    ]
    filtered_df = toxicity.drop_toxic(make_documents_df(spark, test_rows), chain)
    assert to_sorted_tuples(filtered_df.select("doc_id")) == [(3,)]
    assert len(chain.vocabulary) > 3000


def test_weakly_predictive_term_is_learned_with_enough_evidence(spark):
    row_counts = {("hint", 1): 150, ("hint", 0): 100, ("", 1): 250, ("", 0): 700}
    rows = [row for row, count in row_counts.items() for _ in range(count)]
    chain = toxicity.train_chain(
        create_small_dataframe(spark, rows, "text string, toxic int"), ["toxic"]
    )
    actual = chain.probabilities(["hint", ""]).field("toxic").to_pylist()
    assert actual == pytest.approx([150 / 250, 250 / 950], abs=0.01)


def test_chunked_feature_matrix_produces_same_chain(spark):
    # Synthetic toxic examples.
    suffix_labels = {"you idiot": 1, "such trash": 1, "take out the trash": 0, "": 0}
    rows = [
        (f"{generate_text(seed, 30)} {suffix}", suffix_labels[suffix])
        for seed in range(40)
        for suffix in suffix_labels
    ]
    examples = toxicity.with_weak_labels(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    baseline_chain, chunked_chain = (
        toxicity.train_chain(examples, ["insult", "contempt", "toxic"], config)
        for config in (
            ChainTrainingConfig(steps=12),
            ChainTrainingConfig(steps=12, part_entries=150),
        )
    )
    assert chunked_chain.vocabulary.tolist() == baseline_chain.vocabulary.tolist()
    for actual, expected in zip(
        chunked_chain.links.values(), baseline_chain.links.values()
    ):
        assert expected.terms.any() and actual.terms == pytest.approx(expected.terms)
        assert actual.earlier == pytest.approx(expected.earlier)
        assert actual.intercept == pytest.approx(expected.intercept)


def test_overfitted_classifier_gets_low_downstream_weight():
    """Each example has a unique term, so the first classifier only fits its training data."""
    terms = Ragged.of_lengths(np.arange(400), np.ones(400, int))
    labels = (np.arange(400) // 5 % 2).astype(float)
    config = ChainTrainingConfig(min_evidence=0)
    folds = np.arange(400) % 5
    first, second = toxicity.fit_classifiers(
        terms, np.column_stack([labels, labels]), folds, 400, config
    )
    assert (first.probabilities(terms, np.zeros((400, 0))).round() == labels).all()
    assert second.earlier[0] < 0.5
