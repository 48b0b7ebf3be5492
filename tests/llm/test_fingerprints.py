from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tripmart.llm import fingerprints
from tripmart.llm.arrays import RollingHash
from tripmart.llm.fingerprints import SyncmerConfig
from tripmart.sources.tables import create_small_dataframe

SMALL_SYNCMERS = SyncmerConfig(k=7, s=3)
TEXT = st.text("abcé\U0001f600 ", max_size=60)


def reference_positions(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        return RollingHash(np.array([ord(char) for char in smer], np.uint32)).windows(
            s
        )[0]

    smer_hashes = [
        hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = [
        smer_hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)
    ]
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@settings(deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_batched_anchors_match_closed_syncmers_of_each_text(texts):
    positions, hashes = SMALL_SYNCMERS.anchors(texts)
    for text, actual_positions, actual_hashes in zip(texts, positions, hashes):
        assert actual_positions.tolist() == (
            reference_positions(text, SMALL_SYNCMERS.k, SMALL_SYNCMERS.s) or [0]
        )
        assert (
            actual_hashes.tolist() == SMALL_SYNCMERS.anchors([text])[1].values.tolist()
        )


@settings(deadline=None)
@given(
    TEXT,
    st.text("abcd ", min_size=2 * SMALL_SYNCMERS.k - SMALL_SYNCMERS.s - 1, max_size=40),
    TEXT,
)
def test_passage_anchors_are_context_independent(prefix, passage, suffix):
    positions, hashes = SMALL_SYNCMERS.anchors([passage, prefix + passage + suffix])
    assert reference_positions(passage, SMALL_SYNCMERS.k, SMALL_SYNCMERS.s)
    assert set(zip(positions[0] + len(prefix), hashes[0])) <= set(
        zip(positions[1], hashes[1])
    )


@settings(deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4), st.integers(1, 20))
def test_anchors_are_independent_of_slice_size(texts, slice_size):
    def compute_anchors() -> list[list[int]]:
        return [row.tolist() for rows in SMALL_SYNCMERS.anchors(texts) for row in rows]

    expected = compute_anchors()
    with patch("tripmart.llm.arrays.SLICE_VALUES", slice_size):
        assert compute_anchors() == expected


def test_anchor_density_and_max_gap_match_theory():
    syncmers = SyncmerConfig()
    text = generate_text(1, 20_000)
    positions = syncmers.anchors([text])[0].values
    assert len(positions) / len(text) == pytest.approx(
        2 / (syncmers.k - syncmers.s + 1), rel=0.05
    )
    assert np.diff(positions).max() <= syncmers.k - syncmers.s


def test_similarity_reflects_overlap_and_shared_passages_are_located(spark):
    first, second, third = (f"<{generate_text(seed, 300)}>" for seed in (1, 2, 3))
    text = f"{first}-{second}"
    candidates = [text, f"é{second}+{first}", f"{first}+{third}", third, None]
    pairs = create_small_dataframe(
        spark, [(text, candidate) for candidate in candidates], "a string, b string"
    )
    a, b = col("a"), col("b")
    actual = pairs.select(
        fingerprints.likeness(
            spark, *(fingerprints.fingerprint(spark, column) for column in (a, b))
        ),
        fingerprints.compared(spark, a, b)[1]["likeness"],
        fingerprints.shared_passages(spark, a, b),
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([1, 0.97, 1 / 3, 0, 0], abs=0.04)
    assert [row[0] for row in actual] == [row[1] for row in actual]
    assert [[tuple(passage) for passage in row[2]] for row in actual] == [
        [(0, 0, len(text))],
        [(0, len(second) + 2, len(first)), (len(first) + 1, 1, len(second))],
        [(0, 0, len(first))],
        [],
        [],
    ]


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    text_col = col("text")
    fingerprint_col = fingerprints.fingerprint(spark, text_col)
    columns = [
        text_col,
        fingerprint_col,
        fingerprints.likeness(spark, fingerprint_col, fingerprint_col),
    ]
    rows = documents.select(
        *columns, size(fingerprints.anchors(spark, text_col))
    ).collect()
    distinct_pairs = {(text or "", fingerprint) for text, fingerprint, _, _ in rows}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len(set(dict(distinct_pairs).values()))
    )
    assert all(
        similarity == 1 and num_anchors > 0 for _, _, similarity, num_anchors in rows
    )
    assert documents.limit(0).select(*columns).collect() == []
