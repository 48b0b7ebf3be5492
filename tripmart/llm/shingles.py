"""Word shingle sets, their MinHash sketches, and exact intersections within small groups."""

import numpy as np
import pyarrow as pa
import xxhash

from tripmart.llm.arrays import Ragged, mix64
from tripmart.llm.batches import iter_text_chunks
from tripmart.llm.words import SymbolMode, ngrams, split_words

# MinHash signature length and bytes per hash. The sketch keeps one byte of each hash.
NUM_MINHASHES = 128
MINHASH_BYTES = 4
PERMUTATIONS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)

# Number of incidence matrix cells per block in the blocked multiplication.
MATRIX_CELLS = 1 << 21

SKETCH_SCHEMA = "digest binary, size long, tokens binary, sketch binary"


def shingle_sets(texts: list[str], words: int) -> Ragged:
    """Return each text's distinct 64-bit hashes of lowercased, whitespace-split word n-grams."""
    return ngrams(split_words(texts, SymbolMode.ATTACHED).hashes, words).distinct()


def sketch_texts(words: int, texts: list[str]) -> pa.Array:
    """Compute each shingle set's 128-bit ``digest``, ``size``, MinHash ``tokens`` and ``sketch``."""
    sets = shingle_sets(texts, words)
    starts = sets.offsets[:-1]
    minima = [
        np.minimum.reduceat(sets.values * factor, starts) for factor in PERMUTATIONS
    ]
    signatures = mix64(np.stack(minima, axis=1))
    columns = {
        "digest": pa.array([xxhash.xxh3_128_digest(row) for row in sets], pa.binary()),
        "size": pa.array(sets.lengths),
        "tokens": pa.array(
            [row.tobytes() for row in signatures.astype("<u4")], pa.binary()
        ),
        "sketch": pa.array(
            [row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def jaccard_matrix(texts: pa.Array, words: int) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix. Only off-diagonal entries are valid."""
    sets = Ragged.joined(
        [shingle_sets(*chunk, words) for chunk in iter_text_chunks(texts)]
    )
    intersections = intersection_sizes(sets)
    return intersections / (np.add.outer(sets.lengths, sets.lengths) - intersections)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Count the values shared by each pair of different sets using incidence matrix products."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = values[1:] == values[:-1]
    is_shared = is_repeat[1:] | is_repeat[:-1]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    width = columns.max(initial=-1) + 1
    step = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, width, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((len(sets), min(step, width - start)), np.float32)
        matrix[rows[cells], columns[cells] - start] = 1
        counts += matrix @ matrix.T
    return counts
