"""Locally consistent parsing: identical passages get the same interior symbols at any position.

Two steps alternate, as in Jeż's recompression. Run compression replaces each run of equal symbols
with a new symbol. Pair compression partitions symbols into left and right sets and merges each left
symbol with the right symbol that follows it. Symbol names and sides are content hashes, so all
tasks agree on them without sharing a dictionary.

Each symbol also has a *context*: the range of words examined to produce it. The same symbol is
produced wherever those words recur. A window of words can therefore select an *anchor* among the
symbols whose context it contains, and every other occurrence of that window selects the same one.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from changeloom.llm.words import hash_pairs, run_starts, mix64

_INDEX_BITS = 32


class Symbols(NamedTuple):
    """Symbols in text order, as parallel arrays of hashes, word ranges and context ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def select_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate symbol hashes and, for each window position, the index of its anchor.

    Symbols long enough to be rare are preferred, and among them those with a short context, which
    many adjacent windows can share. Ties are broken by hash, then by text order.
    """
    symbols = Symbols(*map(np.concatenate, zip(*_iter_symbol_rounds(words, window))))
    length = np.minimum(symbols.end - symbols.start, min(window // 5 + 1, 255))
    n_windows = window + 1 - (symbols.context_end - symbols.context_start)
    scores = (
        length.astype(np.uint64) << 8 | np.minimum(n_windows, 255).astype(np.uint64)
    ) << 16
    ranks = (scores | symbols.name >> 48) << _INDEX_BITS | np.arange(
        len(scores), dtype=np.uint64
    )
    # Index windows by their last word so that no range starts before the text.
    max_ranks = _range_maxima(
        symbols.context_end - 1, n_windows, ranks, len(words) + window
    )
    return symbols.name, (
        max_ranks[window - 1 : len(words)] & (2**_INDEX_BITS - 1)
    ).astype(np.int64)


def _iter_symbol_rounds(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context fits in a window."""
    positions = np.arange(len(words) + 1, dtype=np.int32)
    level = Symbols(words, positions[:-1], positions[1:], positions[:-1], positions[1:])
    yield level
    # Pair compression leaves about 3/4 of the symbols; stop once their length exceeds the window.
    for round_idx in count():
        if (4 / 3) ** round_idx > window or not len(words):
            return
        level, runs = _compress_runs(level, words, window)
        level, pairs = _compress_pairs(level, round_idx, window)
        for symbols in runs, pairs:
            yield symbols.take(
                np.flatnonzero(symbols.context_end - symbols.context_start <= window)
            )


def _get_border_contexts(level: Symbols, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context of the two symbols at each border.

    The contexts of the first and last borders never fit in a window.
    """
    starts = np.concatenate(
        [[-window], level.context_start, level.end[-1:]], dtype=np.int32
    )
    ends = np.concatenate(
        [[0], level.context_end, level.end[-1:] + window], dtype=np.int32
    )
    return np.minimum(starts[:-1], starts[1:]), np.maximum(ends[:-1], ends[1:])


def _compress_runs(
    level: Symbols, words: np.ndarray, window: int
) -> tuple[Symbols, Symbols]:
    """Merge runs of equal symbols and return the next level and its new symbols."""
    start_idx = run_starts(level.name)
    end_idx = np.append(start_idx[1:], len(level.name))
    start = level.start[start_idx]
    end = level.end[end_idx - 1]
    context_start = np.minimum(level.context_start[start_idx], start - 1)
    context_end = np.maximum(level.context_end[start_idx], end + 1)
    hashes = level.name[start_idx]
    runs = np.flatnonzero(end_idx - start_idx > 1)
    if len(runs):
        bounds = np.column_stack([start_idx[runs], end_idx[runs]]).ravel()
        bounds = bounds[bounds < len(level.name)]
        inner_start = np.minimum.reduceat(level.context_start, bounds)[::2]
        inner_end = np.maximum.reduceat(level.context_end, bounds)[::2]
        context_start[runs] = np.minimum(context_start[runs], inner_start)
        context_end[runs] = np.maximum(context_end[runs], inner_end)
        hashes[runs] = hash_pairs(hashes[runs], end_idx[runs] - start_idx[runs])

    # One adjacent word usually confirms a run's boundary. Otherwise, include the neighbour's context.
    border_start, border_end = _get_border_contexts(level, window)
    for border, outer_pos, inner_pos in (start_idx, start - 1, end - 1), (
        end_idx,
        end,
        start,
    ):
        ambiguous = np.flatnonzero(
            words.take(outer_pos, mode="clip") == words[inner_pos]
        )
        context_start[ambiguous] = np.minimum(
            context_start[ambiguous], border_start[border[ambiguous]]
        )
        context_end[ambiguous] = np.maximum(
            context_end[ambiguous], border_end[border[ambiguous]]
        )
    merged = Symbols(hashes, start, end, context_start, context_end)
    return merged, merged.take(runs)


def _compress_pairs(
    level: Symbols, round_idx: int, window: int
) -> tuple[Symbols, Symbols]:
    """Merge adjacent left-right pairs and return the next level and its new symbols."""
    is_left = mix64(level.name + round_idx) >= 2**63
    is_joined = np.zeros(len(is_left) + 1, bool)
    is_joined[1:-1] = is_left[:-1] & ~is_left[1:]
    start_idx = np.flatnonzero(~is_joined[:-1])
    is_pair = is_joined[start_idx + 1]
    hashes = level.name[start_idx]
    pairs = np.flatnonzero(is_pair)
    hashes[pairs] = hash_pairs(hashes[pairs], level.name[start_idx[pairs] + 1])

    # Even when unpaired, a left symbol depends on the next symbol and a right one on the previous.
    border_start, border_end = _get_border_contexts(level, window)
    border = start_idx + is_left[start_idx]
    start = level.start[start_idx]
    end = level.end[start_idx + is_pair]
    merged = Symbols(hashes, start, end, border_start[border], border_end[border])
    return merged, merged.take(pairs)


def _range_maxima(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that cover it.

    Uses a reverse sparse table: each range is covered by two overlapping power-of-two blocks, and
    each block's maximum is propagated to its two halves.
    """
    maxima = np.zeros(size, np.uint64)
    for bit in reversed(range(int(lengths.max(initial=0)).bit_length())):
        width = 2**bit
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        range_idx = np.flatnonzero(lengths >> bit == 1)
        np.maximum.at(maxima, starts[range_idx], values[range_idx])
        np.maximum.at(
            maxima, starts[range_idx] + lengths[range_idx] - width, values[range_idx]
        )
    return maxima
