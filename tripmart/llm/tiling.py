"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripmart.llm.arrays import RollingHash

# Sentinels that replace the hashes of tiled words. They differ so that marked words never match.
ITEM_MARK, TEXT_MARK = np.uint64(0), np.uint64(1)


class Tile(NamedTuple):
    """A match of ``length`` words starting at indices ``item_word`` and ``text_word``."""

    item_word: int
    text_word: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two sequences of word hashes with non-overlapping matches, longest first.

    Ties are broken by the earliest start in ``item``, then in ``text``. The search length starts
    high and is halved each round, so long matches are marked before short windows are compared.
    """
    item, text, tiles = item.copy(), text.copy(), []
    search_length = max(min(len(item), len(text)) // 2, min_match)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(item, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            item_span = item[match.item_word : match.item_word + match.length]
            text_span = text[match.text_word : match.text_word + match.length]
            is_unmarked = item_span == text_span
            if is_unmarked.all():
                item_span[:], text_span[:] = ITEM_MARK, TEXT_MARK
                tiles.append(match)
            else:
                for segment in _unmatched_segments(match, is_unmarked, search_length):
                    heapq.heappush(queue, (-segment.length, segment))
        if search_length == min_match or (item == ITEM_MARK).all():
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` words that cannot be extended at either end."""
    item_windows, text_windows = (
        RollingHash(words).windows(min_length) for words in (item, text)
    )
    for item_word in np.flatnonzero(np.isin(item_windows, text_windows)).tolist():
        starts = np.flatnonzero(text_windows == item_windows[item_word])
        if item_word:
            starts = starts[(starts == 0) | (text[starts - 1] != item[item_word - 1])]
        for text_word in starts.tolist():
            max_length = min(len(item) - item_word, len(text) - text_word)
            mismatches = (
                item[item_word : item_word + max_length]
                != text[text_word : text_word + max_length]
            )
            length = int(mismatches.argmax()) if mismatches.any() else max_length
            if length >= min_length:
                yield Tile(item_word, text_word, length)


def _unmatched_segments(
    match: Tile, is_unmarked: np.ndarray, min_length: int
) -> Iterator[Tile]:
    boundaries = np.flatnonzero(
        np.diff(is_unmarked, prepend=False, append=False)
    ).tolist()
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if end - start >= min_length:
            yield Tile(match.item_word + start, match.text_word + start, end - start)
