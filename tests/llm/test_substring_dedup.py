"""Test substring deduplication against a brute-force count of all word n-grams."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeloom.llm.jobs import dedupe_substrings
from changeloom.llm.recompression import select_anchors
from changeloom.llm.substring_dedup import remove_repeated_substrings
from changeloom.llm.words import run_starts, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    words,
)
from tests.support.results import read_table_rows


def reference_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    def get_ngrams(doc_words: list[str]) -> list[tuple]:
        return [
            tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in get_ngrams(words(text)))
    deduplicated = []
    for doc_words in map(words, texts):
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        deduplicated.append(
            [word for i, word in enumerate(doc_words) if i not in removed_positions]
        )
    return deduplicated


def generate_repetitive_texts() -> list[str | None]:
    rng = random.Random(8)
    passage, texts = generate_words(rng, 120), []
    for length in (34, 35, 36, 60):
        shared = generate_words(rng, length)
        texts += [
            generate_words(rng, 50) + shared + generate_words(rng, 9),
            shared + generate_words(rng, 20),
        ]
    for _ in range(40):
        start = rng.randrange(90)
        texts.append(
            generate_words(rng, 30)
            + passage[start : start + rng.randrange(25, 70)]
            + ["end"]
        )
    repeated_span = generate_words(rng, 40)
    texts += [
        repeated_span + ["between"] + repeated_span,
        ["a"] * 35,
        ["b"] * 36,
        ["c", "d", "e"] * 13,
    ]
    texts += [generate_words(rng, 300, vocabulary=2) for _ in range(5)]
    texts += [passage[:20], passage[20:40], generate_words(rng, 60_000) + passage]
    joined_texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in doc_words)
        for doc_words in texts
    ]
    return [*joined_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("window", [1, 6, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    texts = generate_repetitive_texts()
    actual = index_by_id(remove_repeated_substrings(make_corpus(spark, texts), window))
    assert len(actual) == len(texts)
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, reference_deduplicated_words(texts, window))
    ):
        row = actual[doc_id]
        assert words(row["text"]) == expected_words
        assert (
            row["n_words"] == len(words(text)) == row["n_removed"] + len(expected_words)
        )
        assert row["n_removed"] or row["text"] == text
        assert row["with.dot"] == row["cut"] == "other"


def test_preserves_formatting_around_removed_span(spark):
    actual = index_by_id(
        remove_repeated_substrings(
            make_corpus(spark, [" Hi\n\nx y\tz  you\n", "x y z"]), window=3
        )
    )
    assert actual[0]["text"] == " Hi\n\nyou\n" and actual[1]["text"] == ""
    assert actual[0]["removed_spans"] == [{"start": 1, "end": 4}]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_corpus(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=30),
    st.sampled_from([1, 2, 5, 12, 35]),
)
def test_identical_windows_select_identical_anchors(fragments, order, window):
    letters = "".join(fragments[index % len(fragments)] for index in order)
    symbols, anchor_indices = select_anchors(
        split_words([" ".join(letters).encode()]).names(), window
    )
    assert len(anchor_indices) == max(0, len(letters) - window + 1)
    anchor_by_window = {}
    for start, symbol in enumerate(symbols[anchor_indices]):
        assert (
            anchor_by_window.setdefault(letters[start : start + window], symbol)
            == symbol
        )


def test_anchors_are_sparse_and_unique_in_text_without_repeats():
    text = " ".join(generate_words(random.Random(1), 50_000, vocabulary=50))
    symbols, anchor_indices = select_anchors(split_words([text.encode()]).names(), 35)
    assert len(run_starts(anchor_indices)) < len(anchor_indices) / 8
    assert len(np.unique(symbols[anchor_indices])) == len(np.unique(anchor_indices))


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    expected = {
        doc["doc_id"]: {
            "n_words": len(words(doc["text"])),
            "n_removed": len(words(doc["text"])) - len(expected_words),
            "kept_sha256": sha256(" ".join(expected_words).encode()).hexdigest(),
        }
        for doc, expected_words in zip(
            docs, reference_deduplicated_words([doc["text"] for doc in docs], 35)
        )
    }
    assert index_by_id(dedupe_substrings(spark, data_dir)) == expected
