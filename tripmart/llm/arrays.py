"""NumPy helpers for vectorized processing of a batch of texts as a single array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The base is odd so that it is invertible modulo 2**64. The multipliers come from SplitMix64.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Prefix sums use 32 bytes per value, so long sequences are hashed in slices of this length.
SLICE_VALUES = 1 << 18
NUM_CACHED_POWERS = 2 * SLICE_VALUES


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        """Build a ragged array from an Arrow list array that contains no nulls."""
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes become signed, as Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def distinct(self) -> "Ragged":
        """Return each row's sorted distinct values."""
        return self.counted()[0]


class RollingHash:
    """Karp-Rabin prefix sums over a sequence, which give the hash of any span in constant time."""

    def __init__(self, values: np.ndarray):
        fits_cache = len(values) < NUM_CACHED_POWERS
        powers, self._inverse_powers = (
            _get_cached_powers() if fits_cache else _compute_powers(len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 64-bit hash of each span, which depends only on the span's content."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        return mix64(sums + (ends - starts).astype(np.uint64) * MIX_MULTIPLIERS[0])

    def windows(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` values in order, consistently with ``spans``."""
        num_windows = max(len(self._sums) - size, 0)
        sums = (self._sums[size:] - self._sums[:num_windows]) * self._inverse_powers[
            :num_windows
        ]
        return mix64(sums + np.uint64(size * int(MIX_MULTIPLIERS[0]) % 2**64))


def span_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lookup_table: np.ndarray | None = None,
) -> np.ndarray:
    """Compute ``RollingHash.spans`` one slice at a time. ``starts`` must be in ascending order.

    ``ends`` may have multiple rows, to hash several spans from each start. If ``lookup_table`` is
    given, values are mapped through it before hashing.
    """
    hashes = np.empty(ends.shape, np.uint64)
    boundaries = np.searchsorted(starts, slice_offsets(values)).tolist()
    for low, high in pairwise([*boundaries, len(starts)]):
        if low < high:
            offset = starts[low]
            slice_ends = ends[..., low:high]
            slice_values = values[offset : slice_ends.max()]
            hasher = RollingHash(
                slice_values
                if lookup_table is None
                else lookup_table.take(slice_values)
            )
            hashes[..., low:high] = hasher.spans(
                starts[low:high] - offset, slice_ends - offset
            )
    return hashes


def iter_slices(
    values: np.ndarray, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each slice's offset and values, extended by ``overlap``. Always yields at least one."""
    for offset in slice_offsets(values):
        yield offset, values[offset : offset + SLICE_VALUES + overlap]


def slice_offsets(values: np.ndarray) -> range:
    """Return the start offset of each slice of a sequence."""
    return range(0, max(len(values), 1), SLICE_VALUES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that makes every bit look random."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in an ascending array, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its modular inverse."""
    bases = (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(NUM_CACHED_POWERS)
