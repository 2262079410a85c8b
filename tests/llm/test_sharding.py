"""Test shard assignment against a sequential cumulative-sum reference."""

import random
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from changeloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, make_corpus


def generate_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        *("é" * rng.randrange(400) for _ in range(900)),
        *EDGE_CASE_TEXTS,
        *["same"] * 400,
    ]


def reference_manifest(
    docs: list[tuple[int, str | None]], n_shards: int
) -> dict[int, dict]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    total_bytes = sum(len(content) + 1 for _, content in encoded_docs)
    manifest, shard_counts, offset = {}, Counter(), 0
    for doc_id, content in encoded_docs:
        size = len(content) + 1
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        assignment = {"shard": shard, "slot": shard_counts[shard]}
        manifest[doc_id] = {"size": size, "text_crc32": crc32(content), **assignment}
        shard_counts[shard] += 1
        offset += size
    return manifest


@pytest.mark.parametrize("n_shards", [1, 8, 5000])
def test_shards_split_cumulative_size_evenly(spark, n_shards):
    texts = generate_texts()
    manifest = assign_shards(make_corpus(spark, texts), n_shards)
    assert index_by_id(manifest) == reference_manifest(list(enumerate(texts)), n_shards)


def test_written_shards_follow_custom_sort_order_with_ties_and_nulls(spark, tmp_path):
    texts = generate_texts()
    docs = make_corpus(spark, texts)
    write_shards(
        docs, assign_shards(docs, 3, [length("text")]), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    actual = [
        (row["doc_id"], row["text"])
        for f in files
        for row in pq.read_table(f).to_pylist()
    ]
    expected = sorted(
        enumerate(texts), key=lambda doc: -1 if doc[1] is None else len(doc[1])
    )
    assert actual == expected
    assert len({file.parent for file in files}) == 3


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_corpus(spark, []), 8).isEmpty()
