"""Test that each pipeline stage affects only the records it targets. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, make_dirty_df, words
from tests.support.results import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = range(0, 120, 5)
COPY = 121
NEAR_COPY = 122
QUOTING = (123, 124)
ONLY_QUOTE = 125
CASE_VARIANT_DOC_ID = 126 + EDGE_CASE_TEXTS.index("One")


def generate_documents() -> list[tuple]:
    rng = random.Random(0)
    texts = [generate_words(rng, 150) for _ in range(126)]
    for doc_id in TOXIC:
        texts[doc_id][::30] = ["grub", "oaf", "grub", "lout", "oaf"]
    texts[COPY], texts[NEAR_COPY], texts[ONLY_QUOTE] = (
        texts[1],
        texts[2][:-6],
        generate_words(rng, 55),
    )
    for doc_id in QUOTING:
        texts[doc_id][70:70] = texts[ONLY_QUOTE]
    return [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS])
    ]


def write_folder(spark, corpus_dir, docs: list[tuple]) -> str:
    labels = [(doc[0], int(doc[0] in TOXIC)) for doc in docs[:100]]
    make_dirty_df(spark, docs, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    make_dirty_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    corpus_dir = write_folder(
        spark, tmp_path_factory.mktemp("corpus"), generate_documents()
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {"input": collect_rows(docs)}
    for name, stage_fn in corpus_pipeline.STAGES:
        stage_fn(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        rows_by_stage[name] = collect_rows(docs)
    return rows_by_stage


def index_by_doc_id(rows: list[dict]) -> dict[int, dict]:
    return {row["doc_id"]: row for row in rows}


def test_stages_before_packing_preserve_columns(outputs):
    assert (
        len({tuple(rows[0]) for name, rows in outputs.items() if name != "packing"})
        == 1
    )


def test_drops_only_toxic_documents(outputs):
    before = index_by_doc_id(outputs["input"])
    after = index_by_doc_id(outputs["toxicity"])
    assert before.keys() - after.keys() == set(TOXIC)
    assert all(row in outputs["input"] for row in outputs["toxicity"])


def test_keeps_one_document_per_duplicate_cluster(outputs):
    before = index_by_doc_id(outputs["toxicity"])
    after = index_by_doc_id(outputs["near_duplicates"])
    duplicate_ids = COPY, NEAR_COPY, CASE_VARIANT_DOC_ID, None
    assert after == {
        doc_id: row for doc_id, row in before.items() if doc_id not in duplicate_ids
    }
    assert len(after) == len(outputs["near_duplicates"])


def test_removes_only_repeated_substring(outputs):
    expected = index_by_doc_id(outputs["near_duplicates"])
    quote = expected.pop(ONLY_QUOTE)["text"]
    for doc_id in QUOTING:
        text = expected[doc_id]["text"].replace(f"{quote} ", "")
        expected[doc_id] = expected[doc_id] | {"text": text, "n_chars": len(text)}
    assert index_by_doc_id(outputs["substring_dedup"]) == expected


def test_mixing_upsamples_documents_and_every_copy_is_packed(outputs):
    n_words_before, n_words_after = (
        sum(len(words(row["text"])) for row in outputs[name])
        for name in ("substring_dedup", "mixing")
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=3 * 150 / 2)
    packed_counts = Counter(
        chunk["doc_id"] for chunk in outputs["packing"] if chunk["start"] == 0
    )
    assert packed_counts == Counter(row["doc_id"] for row in outputs["mixing"])
    assert max(packed_counts.values()) == 2


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert chunks_df.isEmpty() and "sequence_id" in chunks_df.columns
