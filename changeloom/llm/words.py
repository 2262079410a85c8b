"""Vectorized word splitting and 64-bit hashing of words and n-grams with NumPy.

A word is a run of characters other than ASCII whitespace. Hashes depend only on content, so every
task computes the same hash for the same words without a shared vocabulary.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bytes of text processed at a time, sized so the working arrays fit in the CPU cache.
_SLICE_BYTES = 256 * 1024
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs, where ``left`` holds hashes and ``right`` holds hashes or counts."""
    return mix64(left * _STEP + right.astype(np.uint64, copy=False))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive hashes by repeatedly doubling the span covered."""
    span = 1
    while span < n:
        shift = min(span, n - span)
        hashes = hash_pairs(hashes[:-shift], hashes[shift:])
        span += shift
    return hashes


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class Words(NamedTuple):
    """Word boundaries for a batch of texts, which are joined with spaces in ``data``.

    Attributes:
        starts, ends: Byte offsets of each word in ``data``.
        firsts: Index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in bounds]

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = hash_pairs(self._eight_bytes(self.starts, lengths), lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, hash_pairs(chunks, offsets))
        return mix64(hashes)

    def _eight_bytes(self, offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(
            windows[offsets] << (64 - 8 * np.minimum(n_remaining, 8)).astype(np.uint64)
        )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Split texts into words, lowercasing ASCII letters if ``lower`` is set."""
    data = b" ".join([b"", *texts, b" " * 8])
    is_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    starts, ends = (
        (np.flatnonzero(is_word[1:] != is_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(
        data.lower() if lower else data, starts, ends, starts.searchsorted(text_starts)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of roughly ``_SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )
