"""Test Hamming search against a brute-force sort of all distances."""

import random

import pytest
from pyspark.sql.functions import col

from changeloom.llm.hamming_search import find_nearest_codes, binary_quantize
from changeloom.llm.jobs import search_binary_codes
from tests.llm.support import make_dirty_df
from tests.support.results import read_table_rows

SCHEMA = "vec_id long, code binary"


def brute_force_search(codes: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        distances = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in codes
            if query and code and len(code) == len(query)
        )
        matches += [
            (query_id, rank, match_id, distance)
            for rank, (distance, match_id) in enumerate(distances[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(("k", "shard_size"), [(1, 10**6), (10, 10**6), (25, 90)])
def test_matches_brute_force_with_ties_duplicates_and_mixed_lengths(
    spark, k, shard_size
):
    rng = random.Random(6)
    codes = [
        rng.randbytes(width) for width in [8] * 900 + [1] * 80 + [17] * 150 + [3] * 4
    ]
    codes += [codes[0]] * 500 + [b"\x00\x00", b"\xff\xff", b"", None]
    rows = list(zip(rng.sample(range(-5000, 5000), len(codes)), codes))
    queries = [*rows[::40], *rows[-4:], rows[1131], (9999, b"alone")]
    matches_df = find_nearest_codes(
        *(make_dirty_df(spark, data, SCHEMA) for data in (rows, queries)), k, shard_size
    )
    assert sorted(matches_df.collect()) == brute_force_search(rows, queries, k)


def test_empty_codes_or_queries_return_no_rows(spark):
    non_empty_df = make_dirty_df(spark, [(1, b"a")], SCHEMA)
    empty_df = make_dirty_df(spark, [], SCHEMA)
    assert (
        find_nearest_codes(non_empty_df, empty_df, 3).isEmpty()
        and find_nearest_codes(empty_df, non_empty_df, 3).isEmpty()
    )


def test_binary_quantize_encodes_signs_as_bits(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [1.0] * 9, [], None, [1.0, None], [float("nan")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    codes = [code for (code,) in df.select(binary_quantize(col("vector"))).collect()]
    assert codes == [b"\x90", b"\xff\x80", None, None, None, None]


def test_job_matches_brute_force_on_sample_embeddings(spark, data_dir):
    rows = [
        (
            row["vec_id"],
            int("".join("01"[x > 0] for x in row["embedding"]), 2).to_bytes(8),
        )
        for row in read_table_rows(data_dir, "embeddings")
    ]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert sorted(search_binary_codes(spark, data_dir).collect()) == expected
