import re
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tripmart.llm.arrays import Ragged, RollingHash
from tripmart.llm.batches import CHUNK_BYTES, map_groups, iter_text_chunks
from tripmart.llm.words import SymbolMode, ngrams, split_words
from tripmart.session import temporary_settings

TEXTS = st.lists(st.text("abAB1é É.,-\n\u00a0", max_size=25), min_size=1, max_size=5)
PATTERNS = {
    SymbolMode.DROPPED: r"\w+",
    SymbolMode.ATTACHED: r"\S+",
    SymbolMode.SEPARATE: r"\w+|[^\w\s]+",
}


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@pytest.mark.parametrize("symbols", SymbolMode)
@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regex(symbols, texts):
    words = split_words(texts, symbols)
    matches = [list(re.finditer(PATTERNS[symbols], text)) for text in texts]
    assert_one_to_one(
        [match[0].lower() for row in matches for match in row], words.hashes.values
    )
    for row_index, row_matches in enumerate(matches):
        assert [
            words.span(row_index, position, 1) for position in range(len(row_matches))
        ] == [match.span() for match in row_matches]


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_respect_text_boundaries_and_short_text_yields_one_ngram(texts):
    expected_ngrams = []
    for words in (text.lower().split() for text in texts):
        expected_ngrams += list(zip(words, words[1:], words[2:])) or [tuple(words)]
    assert_one_to_one(
        expected_ngrams,
        ngrams(split_words(texts, SymbolMode.ATTACHED).hashes, 3).values,
    )


@given(st.lists(st.lists(st.integers(0, 4), max_size=6), min_size=1, max_size=5))
def test_value_counts_are_computed_per_row(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    distinct, counts = Ragged.of_lengths(values, [len(row) for row in rows]).counted()
    assert [row.tolist() for row in distinct] == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]


def test_window_hashes_match_span_hashes():
    rolling_hash = RollingHash(np.arange(9, dtype=np.uint32) % 3)
    starts = np.arange(6)
    assert (rolling_hash.windows(4) == rolling_hash.spans(starts, starts + 4)).all()
    assert len(set(rolling_hash.windows(4))) == 3
    assert len(rolling_hash.windows(10)) == 0


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_word_and_ngram_hashes_are_independent_of_slice_size(texts, slice_size):
    def compute_hashes() -> list[list[int]]:
        word_hashes = split_words(texts, SymbolMode.SEPARATE).hashes
        return [
            row.tolist()
            for rows in (word_hashes, ngrams(word_hashes, 3))
            for row in rows
        ]

    expected = compute_hashes()
    with patch("tripmart.llm.arrays.SLICE_VALUES", slice_size):
        assert compute_hashes() == expected


def test_peak_memory_per_character_is_bounded_for_long_text():
    text = f"{generate_text(1, 1000)} " * 1000
    split_words(["The lookup tables are built on first use."], SymbolMode.DROPPED)
    tracemalloc.start()
    words = split_words([text], SymbolMode.DROPPED)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(words.starts) == 10**6
    assert peak_bytes < 16 * len(text)


def test_chunking_does_not_split_texts():
    texts = ["a" * (3 * CHUNK_BYTES), None, *["b" * 1000] * 300]
    chunks = [chunk for (chunk,) in iter_text_chunks(pa.array(texts))]
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


def test_map_groups_reassembles_groups_across_arrow_batches(spark):
    def collect_ids(group):
        yield group["key"][0].as_py(), group["id"].to_pylist()

    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        ids_by_key = dict(
            map_groups(
                df, "key", "id", collect_ids, "key long, ids array<long>"
            ).collect()
        )
    assert ids_by_key == {key: list(range(key, 100, 7)) for key in range(7)}
