import random
from itertools import combinations

import pytest
from pyspark.sql.functions import count, count_distinct

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_documents,
    to_sorted_tuples,
)
from tripmart.llm import chosen_path, queries
from tripmart.llm.brute_force import BruteForceMatcher
from tripmart.llm.chosen_path import SimilarityConfig
from tripmart.llm.components import connected_components
from tripmart.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_documents,
)
from tripmart.sources.tables import create_small_dataframe


def reference_similar_pairs(rows: list[tuple]) -> dict[tuple[int, int], float]:
    """Return all pairwise Jaccard similarities of at least 0.8, keyed by row index pair."""
    shingle_sets = []
    for words in ((text or "").lower().split() for _, text in rows):
        shingle_sets.append(
            set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}
        )
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if 5 * overlap >= 4 * (union_size := len(left) + len(right) - overlap):
                similarities[i, j] = overlap / union_size
    return similarities


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in reference_similar_pairs(rows):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        if clusters[i] is not clusters[j]:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    member_ids = [[rows[member][0] for member in members] for members in clusters]
    min_ids = [
        min((x for x in ids if x is not None), default=None) for ids in member_ids
    ]
    return to_sorted_tuples(zip((doc_id for doc_id, _ in rows), min_ids, degrees))


def test_sample_clusters_and_degrees_match_brute_force(spark, samples):
    data_dir = f"{samples}/sf0.01"
    expected = reference_clusters(read_sample_documents(data_dir))
    assert to_sorted_tuples(queries.near_duplicate_classes(spark, data_dir)) == expected


def test_deep_splits_and_tiled_buckets_count_each_pair_once(
    spark, no_broadcasts, monkeypatch
):
    template = generate_text(1, 150)
    passage = generate_text(2, 60)
    depths = []
    texts = [replace_random_words(template, seed, seed % 4) for seed in range(120)]
    texts += [f"{passage} {generate_text(seed, 50)}" for seed in range(1000, 1150)]
    texts += [f"{text} more" for text in texts[-20:]]
    original_grow_trees = chosen_path._grow_trees

    def grow_trees_spy(*args):
        leaves, depth = original_grow_trees(*args)
        depths.append(depth)
        return leaves, depth

    monkeypatch.setattr(chosen_path, "_grow_trees", grow_trees_spy)
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 1)
    rows = list(enumerate(texts))
    config = SimilarityConfig(small_bucket=40, block_sets=30)
    assert to_sorted_tuples(
        cluster_documents(make_documents_df(spark, rows), config)
    ) == reference_clusters(rows)
    assert (
        depths[0] > 1 and len(depths) > 1
    ), "deeper trees must be made up for by more runs"


def test_large_near_duplicate_cluster_is_counted_without_pairwise_tiling(
    spark, monkeypatch
):
    template = generate_text(1, 200)
    tile_dfs = []
    original_tiles = BruteForceMatcher._tiles
    texts = [f"{template} visitor {i % 390}" for i in range(400)]
    texts += [
        replace_random_words(template, seed, edits)
        for seed, edits in enumerate((2, 3, 4, 5, 6, 30))
    ]

    def tiles_spy(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(BruteForceMatcher, "_tiles", tiles_spy)
    rows = list(enumerate(texts))
    config = SimilarityConfig(block_sets=20)
    expected = reference_clusters(rows)
    assert (
        to_sorted_tuples(cluster_documents(make_documents_df(spark, rows), config))
        == expected
    )
    assert tile_dfs[0].count() < 30 * len(rows)
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), config)
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        {(cluster_id,) for _, cluster_id, _ in expected}
    )


def test_includes_pairs_at_threshold_and_excludes_pairs_just_below(spark):
    texts = []
    for seed in range(150):
        words = generate_text(seed, 104, vocabulary=10**6).split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = list(enumerate(texts))
    expected = [
        (i, j, jaccard) for (i, j), jaccard in reference_similar_pairs(rows).items()
    ]
    assert len(expected) == 150 and {jaccard for _, _, jaccard in expected} == {0.8}
    assert to_sorted_tuples(
        find_similar_pairs(make_documents_df(spark, rows))
    ) == to_sorted_tuples(expected)


def test_deduplicates_edge_cases_and_transitive_matches(spark):
    words = generate_text(5, 300).split()
    chain = [
        (50 - step, " ".join(words[8 * step :][:100]).upper()) for step in range(20)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *chain, (None, "ONE")]
    documents_df = make_documents_df(spark, rows)
    assert to_sorted_tuples(cluster_documents(documents_df)) == reference_clusters(rows)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {*EDGE_CASE_DOCUMENTS, chain[-1]} - {(901, ""), (902, " \t\n ")}
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1.0)


def test_connected_components_on_long_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(1, 200), 120)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    sizes_df = components_df.groupBy("root").agg(count_distinct("node"), count("*"))
    assert sorted(map(tuple, sizes_df.collect())) == [
        (min(nodes), 119, 119),
        (1000, 100, 100),
    ]
