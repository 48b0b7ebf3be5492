"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer, a substring of ``k`` code points, is an anchor if its minimum-hash s-mer is at its start or
end. Selection depends only on the k-mer, so a passage has the same anchors in every text,
regardless of context. On average one in ``(k - s + 1) / 2`` k-mers is an anchor. Any ``k - s``
consecutive k-mers include one, so every shared passage of ``2k - s - 1`` code points shares one.

Texts are not truncated or normalized, and null is treated as empty. A text too short for an anchor
uses the whole text as its only anchor. All functions operate row by row without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tripmart.llm.arrays import (
    Ragged,
    RollingHash,
    find_sorted_indices,
    iter_slices,
    span_hashes,
)
from tripmart.llm.batches import make_text_udf
from tripmart.llm.words import code_points

COMPARISON_TYPE = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)

# Number of code points compared per step when extending a match.
EXTENSION_STEP = 1024


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters: anchor length ``k`` and the s-mer length ``s`` used for selection."""

    k: int = 24
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, texts: list[str]) -> tuple[Ragged, Ragged]:
        """Return the positions and 64-bit hashes of each text's anchors, ordered by position."""
        codes = code_points(texts)
        by_slice = [
            self._closed(*chunk)
            for chunk in iter_slices(codes.values, overlap=self.k - 1)
        ]
        starts, hashes = map(np.concatenate, zip(*by_slice))
        selected = Ragged(starts, np.searchsorted(starts, codes.offsets))
        within_text = starts + self.k <= codes.offsets[1:][selected.owners]
        selected = selected.where(within_text)

        short_rows = np.flatnonzero(selected.lengths == 0)
        short_codes = code_points([texts[row] for row in short_rows])
        fallback_hashes = span_hashes(
            short_codes.values, short_codes.offsets[:-1], short_codes.offsets[1:]
        )
        insert_at = selected.offsets[short_rows]
        counts = np.maximum(selected.lengths, 1)
        positions = np.insert(
            selected.values - codes.offsets[selected.owners], insert_at, 0
        )
        hashes = np.insert(hashes[within_text], insert_at, fallback_hashes)
        return Ragged.of_lengths(positions, counts), Ragged.of_lengths(hashes, counts)

    def _closed(self, offset: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the closed syncmers in a slice at ``offset``."""
        rolling = RollingHash(codes)
        smers = rolling.windows(self.s)
        minima = _window_minima(smers, self.k - self.s + 1)
        at_start = smers[: len(minima)] == minima
        at_end = smers[self.k - self.s :] == minima
        starts = np.flatnonzero(at_start | at_end)
        return offset + starts, rolling.spans(starts, starts + self.k)


def anchors(
    spark: SparkSession, text: Column, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return each anchor's ``position`` and ``hash``. Explode the result to index the texts."""
    return_type = "array<struct<position: long, hash: long>>"
    return make_text_udf(spark, partial(_extract_anchor_lists, syncmers), return_type)(
        text
    )


def fingerprint(
    spark: SparkSession, text: Column, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Encode a text's anchor set as a string of 8 hex digits per anchor, in ascending order."""
    return make_text_udf(spark, partial(_compute_fingerprints, syncmers), "string")(
        text
    )


def likeness(spark: SparkSession, left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if equal, 0 if either is null."""
    return make_text_udf(spark, _compute_similarities, "double")(left, right)


def compared(
    spark: SparkSession, *texts: Column, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute each text's ``fingerprint`` and its ``likeness`` to the first text in one pass."""
    return_type = "array<struct<fingerprint: string, likeness: double>>"
    return make_text_udf(spark, partial(_compute_comparisons, syncmers), return_type)(
        *texts
    )


def shared_passages(
    spark: SparkSession,
    text: Column,
    other: Column,
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> Column:
    """Return the ``start``, ``other_start`` and ``length`` of passages common to both texts.

    Uses seed-and-extend: each shared anchor not yet covered by a passage is matched to its first
    occurrence in ``other`` and extended in both directions until the texts differ.
    """
    return_type = "array<struct<start: long, other_start: long, length: long>>"
    return make_text_udf(spark, partial(_find_batch_passages, syncmers), return_type)(
        text, other
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window minima over ``width`` values by repeatedly doubling the window."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_anchor_lists(syncmers: SyncmerConfig, texts: list[str]) -> pa.Array:
    positions, hashes = syncmers.anchors(texts)
    fields = pa.record_batch(
        {"position": positions.values, "hash": hashes.values.view(np.int64)}
    )
    return pa.ListArray.from_arrays(
        pa.array(hashes.offsets, pa.int32()), fields.to_struct_array()
    )


def _extract_anchor_sets(syncmers: SyncmerConfig, texts: list[str]) -> Ragged:
    _, hashes = syncmers.anchors(texts)
    return Ragged(hashes.values.astype(np.uint32), hashes.offsets).distinct()


def _to_hex(anchor_set: np.ndarray) -> str:
    return anchor_set.astype(">u4").tobytes().hex()


def _jaccard(*anchor_sets: np.ndarray) -> float:
    merged = np.sort(np.concatenate(anchor_sets))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / max(len(merged) - intersection_size, 1)


def _compute_fingerprints(syncmers: SyncmerConfig, texts: list[str]) -> pa.Array:
    return pa.array(map(_to_hex, _extract_anchor_sets(syncmers, texts)), pa.string())


def _compute_similarities(*columns: list[str]) -> pa.Array:
    sets = [
        [np.frombuffer(bytes.fromhex(row), np.uint32) for row in rows]
        for rows in columns
    ]
    return pa.array(map(_jaccard, *sets), pa.float64())


def _compute_comparisons(syncmers: SyncmerConfig, *columns: list[str]) -> pa.Array:
    rows = zip(*(_extract_anchor_sets(syncmers, texts) for texts in columns))
    results = [
        [(_to_hex(hashes), _jaccard(sets[0], hashes)) for hashes in sets]
        for sets in rows
    ]
    return pa.array(results, pa.list_(COMPARISON_TYPE))


def _find_batch_passages(
    syncmers: SyncmerConfig, texts: list[str], others: list[str]
) -> pa.Array:
    sides = [(code_points(side), *syncmers.anchors(side)) for side in (texts, others)]
    passages = [_find_passages(syncmers.k, *row) for row in zip(*sides[0], *sides[1])]
    return pa.array(passages, pa.list_(PASSAGE_TYPE))


def _find_passages(
    k: int,
    codes: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    other_codes: np.ndarray,
    other_positions: np.ndarray,
    other_hashes: np.ndarray,
) -> list[tuple[int, int, int]]:
    order = np.argsort(other_hashes, kind="stable")
    indices = find_sorted_indices(other_hashes[order], hashes)
    seeds = zip(positions[indices >= 0], other_positions[order[indices[indices >= 0]]])
    passages, covered_end = [], 0
    for pos, other_pos in seeds:
        if pos + k > covered_end and (
            right_len := _common_prefix_length(codes[pos:], other_codes[other_pos:])
        ):
            left_len = _common_prefix_length(
                codes[:pos][::-1], other_codes[:other_pos][::-1]
            )
            passages.append(
                (pos - left_len, other_pos - left_len, left_len + right_len)
            )
            covered_end = pos + right_len
    return passages


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    max_length = min(len(left), len(right))
    for start in range(0, max_length, EXTENSION_STEP):
        chunk = slice(start, min(start + EXTENSION_STEP, max_length))
        mismatches = left[chunk] != right[chunk]
        if mismatches.any():
            return start + int(mismatches.argmax())
    return max_length
