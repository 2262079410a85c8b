"""Pack tokenized documents into training sequences using harmonic bin packing, without a shuffle.

A piece is in size class ``k`` if ``k`` such pieces fit in a sequence but ``k + 1`` do not. Each
class fills its own sequences with ``k`` pieces (Lee and Lee: "A simple on-line bin-packing
algorithm", 1985), so a task needs one open sequence per class and no data from other tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from changeloom.llm.tokens import TOKEN_ID_DTYPE, make_batch_tokenizer

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 2**36
_BATCH_TOKENS = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_waste: float = 0.02,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents (see :func:`make_batch_tokenizer`) and assign each token to one sequence.

    Returns one row per piece. ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate it in its
    document, ``sequence_id`` and ``offset`` locate it in its sequence, and ``ids`` holds its tokens.

    A piece that would leave more than ``max_waste`` of its class's slot empty is split to fit the
    next class's slot exactly, and the remainder is reclassified. With ``max_waste=1``, this step
    only splits documents longer than a sequence. Sequences still open at the end of a task are
    merged, leaving at most one partial sequence per task. Sequence ids are unique but not
    consecutive, and are deterministic for the same input partitions regardless of row order.

    All rows are packed, including those with duplicate or null ids, because mixing repeats
    documents intentionally. An empty or null text produces only ``end_id``.
    """
    if capacity < 1 or not 0 <= max_waste <= 1:
        raise ValueError("capacity must be positive, and max_waste from 0 to 1")
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions(
        xxhash64("doc_id"), "text"
    )
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    tokenize = make_batch_tokenizer(docs.sparkSession, tokenizer_file, end_id, by_word)
    return sorted_docs.mapInArrow(
        lambda batches: _pack_batches(capacity, max_waste, tokenize(batches)), schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, piece ``lengths`` and padded ``ids``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, (capacity - col("n")).cast("int")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        col("parts.length").alias("lengths"),
        concat(ids, padding).alias("ids"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split at ``length``, copying the head so buffering it does not retain the whole document."""
        head = _Piece(
            self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy()
        )
        return head, _Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


def _pack_batches(
    capacity: int, max_waste: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    sequences = enumerate(
        _build_sequences(_iter_documents(batches), capacity, max_waste), first_id
    )
    for sequence_batch in batched(sequences, 1 + _BATCH_TOKENS // capacity):
        rows = []
        for sequence_id, pieces in sequence_batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in pieces:
                numeric_values = (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
                rows.append((*numeric_values, ids.tobytes()))
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _iter_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
    for batch in batches:
        for doc_id, serialized_ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids = np.frombuffer(serialized_ids.as_buffer(), TOKEN_ID_DTYPE)
            yield _Piece(doc_id, len(ids), 0, ids)


def _build_sequences(
    docs: Iterable[_Piece], capacity: int, max_waste: float
) -> Iterator[list[_Piece]]:
    open_by_class: dict[int, list[_Piece]] = defaultdict(list)
    for remainder in docs:
        while length := min(len(remainder.ids), capacity):
            size_class = capacity // length
            if length < (1 - max_waste) * (capacity // size_class):
                length = capacity // (size_class + 1)
                size_class = capacity // length
            piece, remainder = remainder.cut(length)
            open_by_class[size_class].append(piece)
            if len(open_by_class[size_class]) == size_class:
                yield open_by_class.pop(size_class)
    leftovers = (
        piece
        for size_class in sorted(open_by_class)
        for piece in open_by_class[size_class]
    )
    yield from _pack_leftovers(leftovers, capacity)


def _pack_leftovers(pieces: Iterable[_Piece], capacity: int) -> Iterator[list[_Piece]]:
    sequence, free_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(min(free_capacity, len(remainder.ids)))
            sequence.append(piece)
            free_capacity -= len(piece.ids)
            if not free_capacity:
                yield sequence
                sequence, free_capacity = [], capacity
    if sequence:
        yield sequence
