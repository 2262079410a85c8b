"""Hash, rank and compare the word shingle sets of a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from changeloom.llm.words import (
    Words,
    hash_ngrams,
    concat_ranges,
    run_starts,
    split_words,
    to_utf8_bytes,
)

# Number of slots for counting shingles, indexed by the low bits of the shingle hash.
N_SLOTS = 2**24
# The top byte of a ranked hash stores its rank. Ranks of COMMON_RANK and above mark common
# shingles, where rank - COMMON_RANK is the logarithm of the count.
RANK_SHIFT, COMMON_RANK = 56, 128

_MATRIX_CELLS = 2**21


def _hash_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text.

    A non-empty text with fewer than ``n`` words produces a single shingle.
    """
    word_counts = words.counts
    padded_offsets = words.firsts + (n - 1) * np.arange(len(words.firsts))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.names()
    n_shingles = np.maximum(word_counts - n + 1, word_counts > 0)
    return (
        hash_ngrams(padded, n)[concat_ranges(padded_offsets[:-1], n_shingles)],
        n_shingles,
    )


def _iter_sorted_sets(hashes: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
        yield text_hashes[run_starts(text_hashes)]


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, after lowercasing ASCII letters."""
    return list(
        _iter_sorted_sets(
            *_hash_shingles(split_words(to_utf8_bytes(texts), lower=True), n)
        )
    )


def build_ranked_shingle_sets(
    words: Words, n: int, common_ranks: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles in a global order of ascending estimated frequency.

    ``common_ranks`` holds the rank of each slot containing a common shingle, and 0 elsewhere. The
    other shingles sort first, by descending byte length, since long words are rare.
    """
    hashes, counts = _hash_shingles(words, n)
    byte_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    starts = concat_ranges(words.firsts[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, n), counts)
    length_ranks = np.maximum(
        COMMON_RANK - (byte_offsets[ends] - byte_offsets[starts]), 0
    )
    ranks = np.maximum(length_ranks, common_ranks[hashes & (N_SLOTS - 1)]).astype(
        np.uint64
    )
    return list(
        _iter_sorted_sets(ranks << RANK_SHIFT | hashes >> (64 - RANK_SHIFT), counts)
    )


def build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of two to four bits per element, each the parity of a hash bucket's count."""
    n_bits = max(64, 2 << len(hashes).bit_length())
    counts = np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def symmetric_difference_lower_bounds(
    bitmaps: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each ``left`` and ``right`` pair.

    Each bit that differs between two parity bitmaps implies an element in only one of the sets.
    This still holds after XOR-folding longer bitmaps to the length of the shortest.
    """
    n_words = min(map(len, bitmaps)) // 8
    chunked = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    folded = np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked])
    right_bits = folded[right]
    return np.array(
        [
            np.bitwise_count(left_bits ^ right_bits).sum(1, np.int64)
            for left_bits in folded[left]
        ]
    )


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set.

    Builds an inverted index over the sets. Posting lists with multiple entries are processed in
    batches as a binary incidence matrix, whose product with its transpose counts shared elements.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    postings = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    starts = run_starts(elements[order])
    lengths = np.diff(starts, append=len(elements))
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(1, _MATRIX_CELLS // len(sets))
    for i in range(0, len(starts), batch_size):
        offsets = starts[i : i + batch_size]
        sizes = lengths[i : i + batch_size]
        incidence = np.zeros((len(sets), len(sizes)), np.float32)
        incidence[
            postings[concat_ranges(offsets, sizes)],
            np.repeat(np.arange(len(sizes)), sizes),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
