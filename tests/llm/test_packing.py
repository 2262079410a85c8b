"""Test that reassembling packed chunks reproduces the token IDs of the full documents."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeloom.llm import tokens
from changeloom.llm.jobs import pack_sequences
from changeloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_rows, read_table_rows


def tokenizer_file(name: str = "word_bpe_49k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def generate_texts() -> list[str | None]:
    rng = random.Random(9)
    texts = [
        " ".join(generate_words(rng, rng.choice([2, 9, 30, 200]), 300))
        for _ in range(200)
    ]
    texts += EDGE_CASE_TEXTS
    return [*texts, "it's <|endoftext|>a ΟΔΟΣ ΟΔΟΣ. İ ́x a\u0085b 12'll", "\x01 a\x01"]


def make_docs_df(spark, texts):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )


def sequence_lengths(chunks: list[dict]) -> dict[int, int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    return lengths


@pytest.mark.parametrize(
    ("name", "by_word", "cache"),
    [
        ("word_bpe_49k", True, 2**16),
        ("word_bpe_49k", True, 7),
        ("byte_bpe_50k", False, 7),
    ],
)
def test_packs_each_token_once_with_low_padding(
    spark, monkeypatch, name, by_word, cache
):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", cache)
    monkeypatch.setattr(tokens, "_CACHE_IDS", cache)
    texts = generate_texts() * 3
    tokenizer_path = tokenizer_file(name)
    chunks = collect_rows(
        pack_documents(
            make_docs_df(spark, texts), tokenizer_path, 2, 256, by_word=by_word
        )
    )
    expected = reference_token_ids(tokenizer_path, texts)
    reassembled = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = reassembled[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            len(token_ids),
            len(expected[chunk["doc_id"]]),
        )
        token_ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert reassembled == dict(enumerate(expected))
    lengths = sequence_lengths(chunks).values()
    assert max(lengths) <= 256 and sum(lengths) > 0.97 * 256 * len(lengths)


def test_size_class_packs_fixed_chunk_count_per_sequence(spark):
    texts = [
        "a " * (length - 1) for length in [60] * 2 + [34, 50] * 2 + [26, 30, 33] * 2
    ]
    docs = make_docs_df(spark, texts).coalesce(1)
    chunks_df = pack_documents(docs, tokenizer_file(), 2, capacity=100, max_waste=1)
    sequences = collect_rows(assemble_sequences(chunks_df, pad_id=7, capacity=100))
    assert sorted(len(row["lengths"]) for row in sequences) == [1, 1, 2, 2, 3, 3]
    for row in sequences:
        token_ids = np.frombuffer(row["ids"], "<u4")
        n_used = sum(row["lengths"])
        assert {100 // length for length in row["lengths"]} == {len(row["lengths"])}
        assert token_ids[n_used - 1 :].tolist() == [2, *[7] * (100 - n_used)]


def test_packs_every_row_independently_of_input_order(spark):
    docs = make_corpus(spark, generate_texts()[:40])
    baseline_chunks, reordered_chunks = (
        collect_rows(
            pack_documents(df.coalesce(1), tokenizer_file(), 2, 64, by_word=True)
        )
        for df in (docs, docs.repartition(5, "text"))
    )
    assert_same_rows(baseline_chunks, reordered_chunks)
    n_copies = Counter(
        chunk["doc_id"] for chunk in baseline_chunks if chunk["start"] == 0
    )
    assert n_copies == {**dict.fromkeys(range(40), 1), 0: 2, 1: 2, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_corpus(spark, []), tokenizer_file(), 2).isEmpty()


def test_job_packs_sample_corpus(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    token_ids_by_doc = dict(
        zip(texts, reference_token_ids(tokenizer_file(), list(texts.values())))
    )
    chunks = collect_rows(pack_sequences(spark, data_dir))
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == crc32(np.array(expected_ids, "<u4"))
    lengths = sequence_lengths(chunks).values()
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == sum(lengths)
        > 0.98 * 4096 * len(lengths)
    )
