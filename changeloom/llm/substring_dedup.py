"""Remove every passage that occurs more than once in a corpus, without shuffling every window.

Recompression assigns each window of words an anchor symbol shared by all of its occurrences.
Consecutive windows with the same anchor form an *anchor range*. Deduplication has three phases:

1. Count anchors across the corpus. A range with a unique anchor contains no duplicates. If an
   anchor has several ranges and all are identical, every window in them is a duplicate.
2. Deduplicate the remaining ranges (``is_disputed``) and compare them window by window.
3. Remove the duplicate spans from each document.

Each phase is a count with map-side partial aggregation, so a passage may occur any number of times.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from changeloom.llm.frames import join_decisions, deduplicate_by_id, phase
from changeloom.llm.recompression import select_anchors
from changeloom.llm.words import (
    Words,
    hash_ngrams,
    concat_ranges,
    run_starts,
    split_batches,
    split_words,
    iter_text_slices,
    to_utf8_bytes,
)
from changeloom.operators.skew import salted_lookup
from changeloom.storage import stage

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))]
)
_CUT_RESULT_DDL = (
    "text binary, n_words long, spans array<struct<start: long, end: long>>"
)


def remove_repeated_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word that is part of a repeated run of ``window`` words.

    All occurrences are removed, including repeats within a document, and all are detected on the
    original input. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (the removed word index
    ranges). Whitespace after a removed word is also removed; all other bytes are preserved.

    Null text stays null, and texts shorter than a window are unchanged even if they are identical.
    Duplicate ids count once and null ids are dropped. Windows are compared by their anchor and a
    64-bit hash.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = deduplicate_by_id(docs, "doc_id")
    texts = docs.select(col("doc_id").cast("long"), "text")
    suspects = _shared_stretches(texts, window).rows
    unique_windows = _lone_windows(texts, suspects, window).rows

    weighted_ranges = suspects.selectExpr(
        "doc_id", "start", "n_windows", "1 AS weight"
    ).union(unique_windows.selectExpr("doc_id", "start", "1", "-1"))
    cleaned_docs = join_decisions(
        docs, _group_ranges_by_document(weighted_ranges), "doc_id", "left"
    ).select(
        "row", _make_span_removal_udf(window)("row.text", "stretches").alias("cut")
    )
    spans = col("cut.spans")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    result = (
        col("row")
        .withField("text", when(isnotnull("row.text"), col("cut.text").cast("string")))
        .withField("n_words", col("cut.n_words"))
        .withField("n_removed", n_removed)
        .withField("removed_spans", spans)
    )
    return cleaned_docs.select(result.alias("row")).select("row.*")


@phase
def _shared_stretches(texts: DataFrame, window: int) -> DataFrame:
    schema = "doc_id long, start int, n_windows int, symbol long, digest long"
    ranges = stage(texts.mapInArrow(partial(_iter_anchor_ranges, window), schema))
    shared_anchors = (
        ranges.rows.groupBy("symbol")
        .agg(
            count("*").alias("n"),
            (F.min("digest") != F.max("digest")).alias("is_disputed"),
        )
        .filter("n > 1")
        .drop("n")
    )
    return salted_lookup(ranges, shared_anchors, ["symbol"]).filter(
        isnotnull("is_disputed")
    )


def _iter_anchor_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(to_utf8_bytes(batch["text"]))
        positions = concat_ranges(
            words.firsts[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(positions):
            continue
        word_hashes = words.names()
        symbols, anchor_idx = select_anchors(word_hashes, window)
        range_offsets = run_starts(anchor_idx[positions])
        start_positions = positions[range_offsets]
        text_idx = words.firsts.searchsorted(start_positions, "right") - 1
        digests = np.add.reduceat(
            hash_ngrams(word_hashes, window)[positions], range_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": (start_positions - words.firsts[text_idx]).astype(np.int32),
                "n_windows": np.diff(range_offsets, append=len(positions)).astype(
                    np.int32
                ),
                "symbol": symbols[anchor_idx[start_positions]].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    range_struct = struct(*ranges.drop("doc_id").columns)
    return ranges.groupBy("doc_id").agg(collect_list(range_struct).alias("stretches"))


def _expand_ranges_to_windows(
    ranges: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Return the text index, first word position and parent range of each window in ``ranges``."""
    flat_ranges = ranges.flatten()
    start = flat_ranges.field("start").to_numpy()
    n_windows = flat_ranges.field("n_windows").to_numpy()
    text_idx = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    range_idx = np.repeat(np.arange(len(flat_ranges)), n_windows)
    return (
        text_idx[range_idx],
        concat_ranges(words.firsts[text_idx] + start, n_windows),
        flat_ranges.take(range_idx),
    )


@phase
def _lone_windows(texts: DataFrame, suspects: DataFrame, window: int) -> DataFrame:
    """Return the false positives: windows in ``is_disputed`` ranges that occur only once."""
    distinct_ranges = (
        suspects.filter("is_disputed")
        .groupBy("symbol", "digest")
        .agg(
            F.min(struct("doc_id", "start", "n_windows")).alias("first"),
            least(count("*"), lit(2)).cast("int").alias("weight"),
        )
    )
    ranges_by_doc = _group_ranges_by_document(
        distinct_ranges.select("first.*", "weight", "symbol")
    )
    windows = texts.join(ranges_by_doc.hint("merge"), "doc_id").mapInArrow(
        partial(_iter_windows, window),
        "symbol long, name long, doc_id long, start int, weight int",
    )
    return (
        windows.groupBy("symbol", "name")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
            F.sum("weight").alias("n")
        )
        .filter("n = 1")
        .select("doc_id", "start")
    )


def _iter_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(to_utf8_bytes(batch["text"]))
        text_idx, positions, parent_ranges = _expand_ranges_to_windows(
            batch["stretches"], words
        )
        yield pa.record_batch(
            {
                "symbol": parent_ranges.field("symbol"),
                "name": hash_ngrams(words.names(), window)[positions].view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx),
                "start": (positions - words.firsts[text_idx]).astype(np.int32),
                "weight": parent_ranges.field("weight"),
            }
        )


def _make_span_removal_udf(window: int) -> Callable[..., Column]:
    @arrow_udf(_CUT_RESULT_DDL)
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        chunks = (
            _remove_spans(to_utf8_bytes(texts[chunk]), ranges[chunk], window)
            for chunk in iter_text_slices(texts)
        )
        return pa.array([row for chunk in chunks for row in chunk], _CUT_RESULT_TYPE)

    return remove_spans


def _remove_spans(
    texts: list[bytes], ranges: pa.ListArray, window: int
) -> Iterator[tuple]:
    """Yield the remaining text, original word count and removed spans for each text."""
    words = split_words(texts)
    _, positions, parent_ranges = _expand_ranges_to_windows(ranges, words)
    duplicate_positions = np.flatnonzero(
        np.bincount(positions, parent_ranges.field("weight").to_numpy())
    )
    bounds = duplicate_positions.searchsorted(words.firsts)
    text_end = 0
    for text_idx, text in enumerate(texts):
        text_start = text_end + 1
        text_end = text_end + 1 + len(text)
        start_word, end_word = words.firsts[text_idx : text_idx + 2]
        window_starts = (
            duplicate_positions[bounds[text_idx] : bounds[text_idx + 1]] - start_word
        )
        if not len(window_starts):
            yield text, end_word - start_word, []
            continue
        gaps = np.flatnonzero(np.diff(window_starts) > window)
        spans = np.column_stack(
            [window_starts[[0, *gaps + 1]], window_starts[[*gaps, -1]] + window]
        )
        byte_bounds = [
            text_start,
            *np.append(words.starts[start_word:end_word], text_end)[spans.flat],
            text_end,
        ]
        cleaned_text = b"".join(
            words.data[start:end] for start, end in batched(byte_bounds, 2)
        )
        yield cleaned_text, end_word - start_word, list(map(tuple, spans.tolist()))
