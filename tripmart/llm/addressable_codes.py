"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first, and level ``k`` stores the ``k``-th
chunk of every value that has one. A continuation bitmap marks the values with more chunks, and a
value's rank (the number of set bits before it) is its index in the next level. A rank directory
provides this in constant time, so random access reads a few words per level without decoding
neighbouring values.
"""

from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")
WORD_BITS = 64

# Number of bitmap words per rank directory entry.
RANK_WORDS = 8


@dataclass(frozen=True)
class Level:
    """Packed ``width``-bit chunks that never span words. The last level has an empty bitmap."""

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        word, slot = np.divmod(indices, WORD_BITS // self.width)
        return self.chunks[word] >> (slot * self.width).astype(WORD) & _mask(self.width)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the value at each index has a chunk in the next level."""
        word, bit = np.divmod(indices, WORD_BITS)
        return (self.continues[word] >> bit.astype(WORD) & _mask(1)).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        word, bit = np.divmod(indices, WORD_BITS)
        block, word_offset = np.divmod(word, RANK_WORDS)
        lower_mask = (np.uint64(1) << bit.astype(WORD)) - np.uint64(1)
        count = self.ranks[block] + np.bitwise_count(self.continues[word] & lower_mask)
        for i in range(RANK_WORDS - 1):
            popcount = np.bitwise_count(self.continues[block * RANK_WORDS + i])
            count += popcount * (i < word_offset)
        return count.astype(np.int64)


def encode(values: np.ndarray, widths: list[int]) -> list[Level]:
    """Encode unsigned 32-bit ``values`` into levels. Each must fit in ``sum(widths)`` bits."""
    levels = []
    for depth, width in enumerate(widths, 1):
        high_bits = values >> np.uint32(width)
        has_next = high_bits > 0 if depth < len(widths) else np.zeros(0, bool)
        bitmap = np.packbits(
            _pad_to_multiple(has_next, WORD_BITS * RANK_WORDS), bitorder="little"
        ).view(WORD)
        counts = (
            np.bitwise_count(bitmap).reshape(-1, RANK_WORDS).sum(axis=1, dtype=WORD)
        )
        levels.append(
            Level(width, _pack_bits(values, width), bitmap, np.cumsum(counts) - counts)
        )
        values = np.compress(has_next, high_bits)
    return levels


def decode_at(levels: list[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at arbitrary indices using the rank directories."""
    values = np.zeros(len(indices), WORD)
    active_rows = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[active_rows] |= level.chunks_at(indices) << np.uint64(shift)
        shift += level.width
        if len(level.continues):
            has_next = level.continues_at(indices)
            active_rows = active_rows[has_next]
            indices = level.rank(indices[has_next])
    return values


def decode(levels: list[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values sequentially, which requires no rank lookups."""
    level, *remaining_levels = levels
    slots = np.empty((len(level.chunks), WORD_BITS // level.width), np.uint32)
    for slot in range(slots.shape[1]):
        slots[:, slot] = level.chunks >> np.uint64(slot * level.width) & _mask(
            level.width
        )
    values = slots.ravel()[:count]
    if remaining_levels:
        bits = np.unpackbits(level.continues.view(np.uint8), bitorder="little")
        continued_indices = np.flatnonzero(bits.view(bool))
        values[continued_indices] |= decode(
            remaining_levels, len(continued_indices)
        ) << np.uint32(level.width)
    return values


def find_optimal_widths(counts: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size when ``n`` occurs ``counts[n]`` times."""
    max_bits = max(len(counts) - 1, 1).bit_length()
    best_by_start_bit = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = int(counts[1 << low if low else 0 :].sum())
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits_per_chunk = WORD_BITS / (WORD_BITS // (high - low)) + (
                high < max_bits
            ) * (1 + 1 / RANK_WORDS)
            cost, widths = best_by_start_bit[high]
            candidates.append(
                (cost + num_chunks * bits_per_chunk, [high - low, *widths])
            )
        best_by_start_bit[low] = min(candidates)
    return best_by_start_bit[0][1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = WORD_BITS // width
    slots = _pad_to_multiple(values, chunks_per_word).reshape(-1, chunks_per_word)
    words = np.zeros(len(slots), WORD)
    for slot in range(chunks_per_word):
        words |= (slots[:, slot] & _mask(width)) << np.uint64(slot * width)
    return words


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _mask(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)
