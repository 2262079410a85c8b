"""Tokenize text on the executors."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from changeloom.llm.words import (
    concat_ranges,
    split_batches,
    split_words,
    to_utf8_bytes,
)
from changeloom.storage import FileSystemClient

# Token ids are stored as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

_CACHE_SLOTS = 2**22
_CACHE_IDS = 2**23
# Uncached words are encoded in batches, with a rare one-byte word as a delimiter after each.
_WORDS_PER_CALL, _MARK = 128, b" \x01 "

type Batches = Iterator[pa.RecordBatch]


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_file: str, end_id: int, by_word: bool = False
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that replaces ``text`` with packed token ids plus ``end_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file at any path Spark can read. Set ``by_word`` if
    the tokenizer discards whitespace and encodes each word independently. Each worker then keeps
    encoded words in a fixed-size cache, which is several times faster. Null text is treated as
    empty.
    """
    definition = FileSystemClient(spark, tokenizer_file).read_text(tokenizer_file)
    shared = spark.sparkContext.broadcast({"definition": definition})
    return partial(_tokenize_batches, shared, by_word, end_id)


def _tokenize_batches(
    shared: Broadcast, by_word: bool, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Cache the encoder in the broadcast value, which a worker reuses across the tasks of a job.
    new_encoder = (_CachingWordEncoder if by_word else _Encoder)(
        shared.value["definition"]
    )
    encoder = shared.value.setdefault("encoder", new_encoder)
    for batch in split_batches(batches):
        ids, ends = encoder.encode(to_utf8_bytes(batch["text"]))
        terminated_ids = np.insert(ids, ends, end_id)
        offsets = (
            np.append(0, ends + 1 + np.arange(len(ends))) * terminated_ids.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(terminated_ids)]
        column = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(
            pa.binary()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": column})


class _Encoder:
    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [encode(text.decode(errors="replace")).ids for text in texts]
        ends = np.cumsum([len(text_ids) for text_ids in ids], dtype=np.int64)
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), ends


class _CachingWordEncoder(_Encoder):
    """Caches each word's token ids in a pool, indexed by a direct-mapped table of word hashes."""

    _slots: np.ndarray | None = None

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._slots is None or self._n_pooled > _CACHE_IDS:
            self._slots = np.zeros(
                _CACHE_SLOTS, [("name", "u8"), ("start", "i4"), ("size", "i4")]
            )
            self._pool, self._n_pooled = np.empty(_CACHE_IDS, TOKEN_ID_DTYPE), 0
        words = split_words(texts)
        hashes = words.names()
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["name"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(new_hashes, words.spelled(misses[first_idx]))[
            inverse
        ]
        ends = np.append(0, np.cumsum(entries["size"]))[words.firsts[1:]]
        return self._pool[concat_ranges(entries["start"], entries["size"])], ends

    def _learn(self, names: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, ends = self._encode_together(words)
        entries = np.empty(len(names), self._slots.dtype)
        entries["name"], entries["size"] = names, np.diff(ends, prepend=0)
        entries["start"] = self._n_pooled + ends - entries["size"]
        start, self._n_pooled = self._n_pooled, self._n_pooled + len(ids)
        if self._n_pooled > len(self._pool):
            self._pool = np.pad(self._pool, (0, len(ids)))
        self._pool[start : self._n_pooled] = ids
        self._slots[self._slot_of(names)] = entries
        return entries

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, or one at a time if the delimiter token is ambiguous."""
        delimiter_ids, _ = super().encode([_MARK])
        if len(delimiter_ids) == 1:
            groups = [
                _MARK.join(group) + _MARK for group in batched(words, _WORDS_PER_CALL)
            ]
            ids, _ = super().encode(groups)
            boundaries = np.flatnonzero(ids == delimiter_ids)
            if len(boundaries) == len(words):
                return np.delete(ids, boundaries), boundaries - np.arange(
                    len(boundaries)
                )
        return super().encode(words)

    def _slot_of(self, names: np.ndarray) -> np.ndarray:
        return (names % len(self._slots)).view(np.int64)
