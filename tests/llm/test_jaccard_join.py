"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from changeloom.llm import jaccard_join
from changeloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from changeloom.llm.links import in_tiles
from changeloom.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    reference_components,
    make_corpus,
    generate_words,
    words,
)


def brute_force_components(
    texts: list[str | None], similarity: SimilarityConfig
) -> dict[int, dict]:
    n = similarity.n_words
    threshold = Fraction(str(similarity.threshold))
    tokenized_docs = [words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]
    pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "n_links": n_links,
            "component_id": component_id,
        }
        for doc_id, (n_links, component_id) in reference_components(
            range(len(texts)), pairs
        ).items()
    }


def generate_near_duplicates() -> list[str | None]:
    rng = random.Random(7)
    texts, boilerplate = [], generate_words(rng, 40)
    for length, n_copies in (
        (4, 3),
        (9, 4),
        (17, 6),
        (33, 8),
        (66, 8),
        (130, 60),
        (3000, 3),
    ):
        original = generate_words(rng, length)
        for _ in range(n_copies):
            variant = original[rng.randrange(3) :] + generate_words(
                rng, rng.randrange(3)
            )
            for _ in range(rng.randrange(1 + length // 40)):
                variant[rng.randrange(len(variant))] = generate_words(rng, 1)[0]
            texts.append(variant)
    # Add a transitive chain with disjoint endpoints, and pairs right at the similarity thresholds.
    chain = generate_words(rng, 150)
    borderline = generate_words(rng, 14)
    texts += [chain[start : start + 60] for start in range(0, 90, 3)]
    texts += [borderline[:length] for length in range(5, 15)]
    texts += [boilerplate + generate_words(rng, rng.randrange(12)) for _ in range(30)]
    texts += [["again"] * 50, ["AGAIN"] * 7]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(3, 0.9), None),
        (SimilarityConfig(5, 0.8, 7), 0),
        (SimilarityConfig(2, 0.6, 16), 8),
    ],
)
def test_matches_brute_force_across_boundaries_and_block_sizes(
    spark, monkeypatch, similarity, boundary
):
    if boundary is not None:
        monkeypatch.setattr(jaccard_join, "size_boundary", lambda *_: boundary)
    texts = generate_near_duplicates()
    actual = index_by_id(
        cluster_similar_documents(make_corpus(spark, texts), similarity)
    )
    assert actual == brute_force_components(texts, similarity)


def generate_duplicate_cluster(n_close: int, n_far: int) -> list[str]:
    """Generate copies of one text with a unique suffix of one word (close) or 2-12 words (far)."""
    rng = random.Random(3)
    original = generate_words(rng, 82)
    suffix_lengths = [1] * n_close + [rng.randrange(2, 13) for _ in range(n_far)]
    return [
        " ".join([*original, *(f"own{doc_id}x{i}" for i in range(suffix_length))])
        for doc_id, suffix_length in enumerate(suffix_lengths)
    ]


@pytest.mark.parametrize("most_broadcast", [0, 10_000])
def test_matches_brute_force_for_clique_and_neighbours(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    texts = generate_duplicate_cluster(n_close=60, n_far=50)
    similarity = SimilarityConfig(3, 0.9, 16)
    texts += texts[::7]
    actual = index_by_id(
        cluster_similar_documents(make_corpus(spark, texts), similarity)
    )
    assert actual == brute_force_components(texts, similarity)


def test_near_duplicate_clique_requires_no_tiling(spark, monkeypatch):
    tiled_row_counts = []

    def spy_in_tiles(*args):
        tiled_df = in_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(jaccard_join, "in_tiles", spy_in_tiles)
    docs = make_corpus(spark, generate_duplicate_cluster(n_close=600, n_far=0))
    actual = index_by_id(cluster_similar_documents(docs, SimilarityConfig(3, 0.9, 16)))
    assert tiled_row_counts == [0]
    assert actual == dict.fromkeys(
        range(600), {"n_shingles": 81, "n_links": 599, "component_id": 0}
    )


def test_long_posting_lists_increase_size_boundary(spark):
    def compute_boundary(rank: int) -> int:
        shingle_key = int.from_bytes(bytes([rank, *[0] * 7]), signed=True)
        rows = [
            (size, size, size, [shingle_key] * (size // 10 + 2))
            for size in (6, 24, 48, 96, 5000)
        ]
        schema = "node long, n_shingles long, least_overlap long, prefix array<long>"
        return jaccard_join.size_boundary(
            spark.createDataFrame(rows, schema), SimilarityConfig(3, 0.9)
        )

    assert (compute_boundary(rank=100), compute_boundary(rank=128 + 20)) == (3, 7)


def test_keeps_first_document_per_cluster_and_preserves_columns(spark):
    docs = make_corpus(spark, ["a b c d e f", "A  b c d e f", "g h", None, None])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        index_by_id(deduplicated_df)
    ) == {0, 2, 3, 4}


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(make_corpus(spark, [])).isEmpty()


def test_rejects_threshold_reachable_with_one_shingle():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.5)
