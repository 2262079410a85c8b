"""Score toxicity by how much better a text compresses with a dictionary learned from toxic text.

Two zstandard dictionaries are trained. The toxic dictionary holds the words that distinguish toxic
examples. The ordinary dictionary holds similar words from non-toxic examples, and the toxic one
extends it, so non-toxic text compresses to the same size with both. Each text is split into windows
of a few words, and a window's *gain* is the number of bytes saved by the toxic dictionary. The
features count the windows in the text's most toxic passage that reach each gain threshold. They are
weighted by a logistic regression fitted on out-of-fold features.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from changeloom.llm.words import (
    Words,
    concat_ranges,
    split_words,
    iter_text_slices,
    to_utf8_bytes,
)

# Windows are short enough that zstandard skips entropy coding, which is slow and distorts the gain.
_WINDOW_WORDS = 4
_PASSAGE_WINDOWS = 256
_MAX_GAIN = 10
_DICTIONARY_BYTES = 2**16
_MIN_MATCH, _SEAL_BYTES = 6, 4
_STEM_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio and frequency lift. A term must reach both to be selected as toxic.
_LEAST_EVIDENCE, _LEAST_LIFT = 9, 10
_N_FOLDS = 4

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Two size-limited compression dictionaries and the weight of each gain threshold."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model on a sample of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Each class is sampled deterministically by id hash, up to ``max_examples`` whole texts and
    ``max_bytes`` in total. Texts larger than an eighth of ``max_bytes`` are skipped, and identical
    texts are deduplicated. Null labels are ignored, and conflicting labels resolve to 1. If one
    class has no examples, the model always predicts the other; if both are empty, it predicts 0.
    """
    id_hash = xxhash64("doc_id")
    class_window = Window.partitionBy("toxic").orderBy(id_hash, "doc_id")
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_samples = [
        matched.filter(col("toxic") == label).orderBy(id_hash).limit(max_examples)
        for label in (0, 1)
    ]
    text_bytes = octet_length("text")
    sample = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .filter(text_bytes <= max_bytes // 8)
        .withColumn("bytes_so_far", F.sum(text_bytes).over(class_window))
        .filter(col("bytes_so_far") <= max_bytes)
        .toArrow()
        .sort_by(
            [("toxic", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
        )
    )
    examples = dict(zip(_normalize_texts(sample["text"]), sample["toxic"].to_pylist()))
    return _fit(list(examples), np.array(list(examples.values()), bool))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, computed from the full text alone.

    A text is scored by its most toxic passage, so surrounding clean text cannot dilute the score.
    Null text is treated as empty. Rows are scored independently, without a shuffle.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(model.dictionaries)
        for texts in batches:
            scores = np.empty(len(texts))
            for row_slice in iter_text_slices(texts):
                features = _extract_features(
                    compressors, _normalize_texts(texts[row_slice])
                )
                scores[row_slice] = _sigmoid((features * model.weights).sum(axis=1))
            yield pa.array(scores)

    # Mark the UDF nondeterministic so a filter on the score does not compress every text twice.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in to_utf8_bytes(texts)
    )
    return [text.translate(_TO_SPACE) for text in lowercased]


def _append_word_checksums(texts: list[bytes]) -> Words:
    """Append a checksum to each word so a full match saves far more bytes than a partial one."""
    words = split_words(
        [(text + b" ").replace(b" ", b" " * (_SEAL_BYTES + 1)) for text in texts]
    )
    data = np.frombuffer(words.data, np.uint8).copy()
    checksums = words.names().astype("<u8").view(np.uint8).reshape(-1, 8)
    data[words.ends[:, None] + np.arange(_SEAL_BYTES)] = checksums[:, :_SEAL_BYTES]
    return Words(data.tobytes(), words.starts, words.ends + _SEAL_BYTES, words.firsts)


def _fit(texts: list[bytes], is_toxic: np.ndarray) -> ToxicityModel:
    features = np.zeros((len(texts), _MAX_GAIN + 2))
    if is_toxic.all() or not is_toxic.any():
        intercept_only = np.eye(features.shape[1])[0] * (40 if is_toxic.any() else -40)
        return ToxicityModel(_build_dictionaries([], is_toxic[:0]), intercept_only)
    for fold in range(min(_N_FOLDS, len(texts))):
        is_train = np.arange(len(texts)) % _N_FOLDS != fold
        dictionaries = _build_dictionaries(
            list(compress(texts, is_train)), is_toxic[is_train]
        )
        features[~is_train] = _extract_features(
            _build_compressors(dictionaries), texts[fold::_N_FOLDS]
        )
    return ToxicityModel(
        _build_dictionaries(texts, is_toxic),
        _fit_logistic_regression(features, is_toxic),
    )


def _build_dictionaries(
    texts: list[bytes], is_toxic: np.ndarray
) -> CompressionDictionaries:
    """Build both dictionaries, selecting toxic words by their own counts or by stem counts."""
    ordinary_counts = Counter()
    toxic_counts = Counter()
    for text, label in zip(texts, is_toxic):
        (toxic_counts if label else ordinary_counts).update(set(text.split()))
    toxic_stems = _select_toxic_terms(
        _count_stems(ordinary_counts), _count_stems(toxic_counts)
    )
    candidates = (
        word for word in toxic_counts if toxic_counts[word] > ordinary_counts[word]
    )
    toxic_words = _select_toxic_terms(ordinary_counts, toxic_counts) | {
        w for w in candidates if not toxic_stems.isdisjoint(_stems(w))
    }

    toxic_part = _build_dictionary_content(toxic_words, toxic_counts)
    toxic_ngrams = set(_pieces(toxic_part))
    similar_words = (
        word
        for word in ordinary_counts
        if not toxic_ngrams.isdisjoint(_pieces(b" " + word))
    )
    shared_part = _build_dictionary_content(
        set(similar_words) - toxic_words, ordinary_counts
    )
    # Zero padding gives shared words the same match offset, and so the same cost, in both.
    return CompressionDictionaries(
        shared_part + toxic_part, shared_part + bytes(len(toxic_part))
    )


def _stems(word: bytes) -> list[bytes]:
    return [word[:length] for length in _STEM_LENGTHS if length < len(word)]


def _count_stems(word_counts: Counter[bytes]) -> Counter[bytes]:
    stem_counts = Counter()
    for word, n in word_counts.items():
        for stem in _stems(word):
            stem_counts[stem] += n
    return stem_counts


def _select_toxic_terms(
    ordinary_counts: Counter[bytes], toxic_counts: Counter[bytes]
) -> set[bytes]:
    """Return the terms that are significantly overrepresented in toxic examples."""
    prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )

    def is_significant(n_toxic: int, n_ordinary: int) -> bool:
        n = n_toxic + n_ordinary
        class_stats = (n_toxic, prior), (n_ordinary, 1 - prior)
        has_min_lift = n_toxic / prior >= _LEAST_LIFT * n_ordinary / (1 - prior)
        return (
            has_min_lift
            and sum(k * log(k / n / p) for k, p in class_stats if k) >= _LEAST_EVIDENCE
        )

    return {
        term
        for term, n in toxic_counts.items()
        if n > 1 and is_significant(n, ordinary_counts[term])
    }


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + _MIN_MATCH] for i in range(len(text) - _MIN_MATCH + 1)]


def _build_dictionary_content(words: Iterable[bytes], counts: Counter[bytes]) -> bytes:
    """Pack words up to the size limit, with the most frequent last, where matches are cheapest."""
    ranked = sorted(words, key=lambda word: (counts[word], word))
    content = _append_word_checksums(
        [b" ".join(word for word in ranked if len(word) < 256)]
    ).data
    return bytes(8) + content[-_DICTIONARY_BYTES:] + bytes(8)


def _build_compressors(
    dictionaries: CompressionDictionaries,
) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        search_log=6,
        window_log=18,
        hash_log=17,
        chain_log=17,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=settings)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        )
        compressors.append(compressor)
    return compressors


def _extract_features(
    compressors: list[zstandard.ZstdCompressor], texts: list[bytes]
) -> np.ndarray:
    """Return one feature row per text, computed on its most toxic passage.

    A row holds an intercept term and the log counts of windows that gain at least 0, 1, ... bytes.
    """
    words = _append_word_checksums(texts)
    n_windows = -(-words.counts // _WINDOW_WORDS)
    first = np.repeat(words.firsts[:-1], n_windows) + _WINDOW_WORDS * concat_ranges(
        0, n_windows
    )
    last = np.minimum(first + _WINDOW_WORDS, np.repeat(words.firsts[1:], n_windows)) - 1
    bounds = zip((words.starts[first] - 1).tolist(), words.ends[last].tolist())
    # Append compressible padding so no window is stored as a raw block, which would hide its gain.
    windows = [words.data[start:end] + b"\1" * 24 for start, end in bounds]
    toxic_sizes, ordinary_sizes = (
        np.fromiter(map(len, map(compressor.compress, windows)), int)
        for compressor in compressors
    )

    counts = []
    for gains in np.split(
        np.clip(ordinary_sizes - toxic_sizes, 0, _MAX_GAIN), np.cumsum(n_windows)[:-1]
    ):
        if len(gains) > _PASSAGE_WINDOWS:
            passage_start = np.convolve(
                gains**2, np.ones(_PASSAGE_WINDOWS), "valid"
            ).argmax()
            gains = gains[passage_start : passage_start + _PASSAGE_WINDOWS]
        counts.append(np.bincount(_MAX_GAIN - gains, minlength=_MAX_GAIN + 1))
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(np.cumsum(counts, axis=1)[:, ::-1])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using Newton's method with light L2 regularization."""
    weights = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + penalty @ weights
        )
    return weights
