"""Test toxicity scoring on unseen texts. The insults are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import length

from changeloom.llm.jobs import score_toxicity
from changeloom.llm.toxicity import train_toxicity, with_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    make_dirty_df,
)
from tests.support.results import collect_rows, read_table_rows

INSULTS = ["grub", "Snollygoster!", "dünnbrett", "blatherskite,", "oaf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text(rng: random.Random, is_toxic: bool) -> str:
    doc_words = generate_words(rng, rng.randrange(10, 200), vocabulary=800)
    doc_words += rng.choices(INSULTS, k=is_toxic * (2 + len(doc_words) // 60))
    return " ".join(rng.sample(doc_words, len(doc_words)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(5)
    labels = [int(doc_id % 6 == 0) for doc_id in range(360)]
    docs = make_corpus(
        spark, [*(generate_text(rng, label) for label in labels), *EDGE_CASE_TEXTS]
    )
    return docs, make_dirty_df(
        spark, [*enumerate([*labels, 0, 0, None]), (9999, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def score_texts(spark, model, texts) -> list[float]:
    rows = collect_rows(with_toxicity(make_corpus(spark, texts), model))
    scores_by_id = {row["doc_id"]: row["score"] for row in rows}
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def test_classifies_unseen_texts_accurately(spark, model):
    rng = random.Random(6)
    labels = [True, False, False] * 60
    scores = score_texts(spark, model, [generate_text(rng, label) for label in labels])
    assert sum(
        (score >= 0.5) == label for score, label in zip(scores, labels)
    ) >= 0.98 * len(labels)


def test_detects_toxic_suffix_in_long_text(spark, model):
    rng = random.Random(7)
    long_text = " ".join(generate_words(rng, 60_000, vocabulary=800))
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} {' and '.join(INSULTS * 2)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_are_non_toxic_and_null_scores_as_empty(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.5 for score in scores) and scores[0] == scores[1]
    assert with_toxicity(make_corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("kept", "expected"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_predicts_constant_label_when_a_class_is_missing(
    spark, examples, kept, expected
):
    docs, labels = examples
    assert (
        score_texts(spark, train_toxicity(docs, labels.filter(kept)), ["grub", None])
        == [expected] * 2
    )


def test_capped_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    baseline_model, repartitioned_model = (
        train_toxicity(df, labels, max_examples=50, max_bytes=40_000)
        for df in (docs, docs.repartition(5, length("text")))
    )
    assert (
        baseline_model.dictionaries == repartitioned_model.dictionaries
        and (baseline_model.weights == repartitioned_model.weights).all()
    )


def test_job_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = index_by_id(score_toxicity(spark, data_dir))
    outcomes = [
        (row["predicted"], label["toxic"])
        for label in read_table_rows(data_dir, "labels")
        if (row := predictions[label["doc_id"]])["held_out"]
    ]
    true_pos, false_pos, false_neg = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_pos) > 0.95
        and true_pos / (true_pos + false_neg) > 0.9
    )
