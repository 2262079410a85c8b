"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from changeloom.llm.vector_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.support import index_by_id, reference_components, make_dirty_df

SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate clusters with cosine similarities straddling 0.98; one far exceeds the LSH window."""
    rng = np.random.default_rng(4)
    centroids = np.repeat(
        rng.normal(size=(143, 32)), [150, 20, 9, *[2] * 40, *[1] * 100], axis=0
    )
    vectors = centroids + 0.13 * rng.normal(size=centroids.shape)
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[::9], vectors[[0] * 30]])
    )
    return vectors.astype(np.float32), (rng.random(len(vectors)) < 0.2).astype(int)


def brute_force_components(
    vectors: np.ndarray, labels: np.ndarray
) -> dict[int, tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    return reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def collect_components(
    spark, rows: list[tuple], config: LshConfig
) -> dict[int, tuple[int, int]]:
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    actual = index_by_id(
        find_near_duplicate_vectors(
            make_dirty_df(spark, rows_with_ids, SCHEMA), config
        ),
        "vec_id",
    )
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in actual.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    }


@pytest.mark.parametrize(
    "passes", [LshConfig(), LshConfig(recall=1 - 1e-7, window=3, block_size=20)]
)
def test_meets_target_recall_without_false_positives(spark, passes):
    vectors, labels = generate_clustered_vectors()
    actual = collect_components(
        spark, list(zip(vectors.tolist(), labels.tolist())), passes
    )
    expected = brute_force_components(vectors, labels)
    assert all(
        actual[vec_id][0] <= n_links for vec_id, (n_links, _) in expected.items()
    )
    n_actual, n_expected = (
        sum(n for n, _ in result.values()) for result in (actual, expected)
    )
    assert n_actual >= passes.recall * n_expected
    assert all(
        actual[vec_id][1] == component_id
        for vec_id, (_, component_id) in expected.items()
    )


def test_invalid_vectors_and_mismatched_labels_or_dimensions_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unmatched_rows = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 2.0], None),
    ] * 2
    unmatched_rows += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicate_rows = [
        ([1.0, 2.0], 1),
        ([1.0, 2.0], 1),
        ([1e37, 2e37], 1),
        ([1e-37, 2e-37], 1),
    ]
    actual = collect_components(spark, duplicate_rows + unmatched_rows, LshConfig())
    assert actual == {
        vec_id: (3, 0) if vec_id < 4 else (0, vec_id)
        for vec_id in range(4 + len(unmatched_rows))
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_components(spark, [], LshConfig()) == {}
