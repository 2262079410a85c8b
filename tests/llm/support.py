"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.results import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "one two",
    "É é   a b \x00 \x1c 日本語 🙂 é",
    "x" * 70_000,
    "x" * 69_999 + "y",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row rank count size shard slot part place origin weight copies node id digest cell block "
    "start length offset ids cut stretches n_words score payload original width space"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [f"w{word_id}{'o' * (word_id % 13)}" for word_id in word_ids]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "with.dot"] if name not in df.columns
    ]
    return df.select("*", *(lit("other").alias(name) for name in extra_columns))


def make_dirty_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame, adding conflicting columns and exact and null-ID copies of rows 0 and 1."""
    dirty_rows = [*rows[:2], *((None, *row[1:]) for row in rows[:2])]
    return with_conflicting_columns(
        spark.createDataFrame([*rows, *dirty_rows], schema).repartition(3)
    )


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dirty_df(spark, list(enumerate(texts)), "doc_id long, text string")


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    degrees = dict.fromkeys(components, 0)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        node_id: (degrees[node_id], min(component))
        for node_id, component in components.items()
    }
