import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_documents,
    read_sample_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tripmart.llm import queries
from tripmart.llm.arrays import mix64
from tripmart.llm.decontamination import (
    MatchConfig,
    contamination_report,
    decontaminate,
    find_overlaps,
)
from tripmart.llm.tiling import greedy_tiles
from tripmart.sources.tables import create_small_dataframe

BENCHMARK_WORDS = generate_text(1, 40).split()
SEQUENCES = st.lists(st.integers(2, 4), max_size=30)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    """Run greedy string tiling by brute force, trying every pair of positions for each tile."""
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_match:
            return sorted(tiles)
        item[i : i + n], text[j : j + n] = ["in item"] * n, ["in text"] * n
        tiles.append(longest_match)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_running_karp_rabin_matches_brute_force_tiling(item, text, min_match):
    hashed = [mix64(np.array(words, np.uint64)) for words in (item, text)]
    assert greedy_tiles(*hashed, min_match) == reference_tiles(item, text, min_match)


def test_seed_join_finds_all_pairs_regardless_of_block_size(spark):
    items = [(i, generate_text(i, 12, vocabulary=5)) for i in range(12)]
    texts = [(i, generate_text(100 + i, 30, vocabulary=5)) for i in range(25)]
    coverage_rows = [
        (
            doc_id,
            item_id,
            sum(n for _, _, n in reference_tiles(item.split(), text.split(), 3)) / 12,
        )
        for doc_id, text in texts
        for item_id, item in items
    ]
    expected = to_sorted_tuples(row for row in coverage_rows if row[2] >= 0.5)
    assert 20 < len(expected) < 200
    for block_characters in (10**6, 150):
        config = MatchConfig(3, 0.5, block_characters)
        actual = find_overlaps(
            make_documents_df(spark, texts), make_benchmark_df(spark, items), config
        )
        assert (
            to_sorted_tuples(actual.select("key.doc_id", "item_id", "coverage"))
            == expected
        )
        assert "Exchange" not in get_executed_plan(actual)


def test_detects_reordered_and_reformatted_items_with_offsets(spark):
    chunks = [
        " ".join(BENCHMARK_WORDS[start : start + 10]) for start in (30, 10, 0, 20)
    ]
    rows = [
        (
            1,
            f"Ärger \U0001f600 {' ... filler ... '.join(chunks)} {generate_text(2, 50)}",
        ),
        (2, ", ".join(BENCHMARK_WORDS).upper()),
        (3, " ".join(BENCHMARK_WORDS[:20])),
        (4, " ".join(BENCHMARK_WORDS[:19] * 5)),
        (5, " ".join(reversed(BENCHMARK_WORDS))),
    ]
    documents = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, [(7, " ".join(BENCHMARK_WORDS))])
    assert to_sorted_tuples(contamination_report(documents, benchmark)) == [
        (1, True, 1, 7, 1.0, 4),
        (2, True, 1, 7, 1.0, 1),
        (3, True, 1, 7, 0.5, 1),
        (4, False, 0, None, 0.0, 0),
        (5, False, 0, None, 0.0, 0),
    ]
    tiles = find_overlaps(documents, benchmark).where("key.doc_id = 1").first().tiles
    assert [rows[0][1][tile.start : tile.end].split() for tile in tiles] == [
        BENCHMARK_WORDS[start : start + 10] for start in (0, 10, 20, 30)
    ]


def test_edge_case_documents_and_benchmark_items(spark, no_broadcasts):
    leaked_text = " ".join(BENCHMARK_WORDS)
    items = [
        (3, leaked_text),
        (3, leaked_text),
        (2, leaked_text),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, "again " * 30),
    ]
    documents = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (906, leaked_text),
            (None, leaked_text),
            (None, leaked_text),
        ],
    )
    report = contamination_report(documents, make_benchmark_df(spark, items))
    assert report.count() == len(EDGE_CASE_DOCUMENTS) + 3
    assert to_sorted_tuples(
        report.where("contaminated").select("doc_id", "n_items", "item_id")
    ) == [
        (905, 1, None),
        (906, 2, 2),
        (None, 2, 2),
        (None, 2, 2),
    ]
    clean_df = decontaminate(documents, make_benchmark_df(spark, items))
    assert clean_df.columns == documents.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        r for r in EDGE_CASE_DOCUMENTS if r[0] != 905
    )


def test_empty_tables(spark):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    empty_benchmark = make_benchmark_df(spark, [])
    assert decontaminate(documents, empty_benchmark).count() == len(EDGE_CASE_DOCUMENTS)
    assert (
        contamination_report(
            documents.limit(0), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, samples):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    data_dir = f"{samples}/sf0.01"
    items = [
        normalize_text(row["text"]) for row in read_sample_rows(data_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize_text(text) for doc_id, text in read_sample_documents(data_dir)
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, data_dir).where(
        "contaminated"
    )
    assert (
        expected_ids
        and {row.doc_id for row in contaminated_df.collect()} == expected_ids
    )
