"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the ``documents`` columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from changeloom.llm.frames import phase
from changeloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from changeloom.llm.jobs import (
    read,
    plan_standard_mix,
    pack_standard_sequences,
    score_standard_toxicity,
)
from changeloom.llm.mixing import apply_mix
from changeloom.llm.substring_dedup import remove_repeated_substrings
from changeloom.session import build_session


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the original row so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("whole"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is scored as empty."""
    scored_df = score_standard_toxicity(
        _with_original_row(docs), read(spark, sf_dir, "labels")
    )
    return scored_df.filter("score < 0.5").select("whole.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents with no words are all retained. After this stage, IDs are unique and non-null.
    """
    return drop_near_duplicates(docs, SimilarityConfig(n_words=5, threshold=0.8))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 35 words and drop documents emptied as a result.

    Modified documents get a recomputed ``n_chars``. The rest, even if null or empty, are unchanged.
    """
    original_row = col("whole")
    updated_row = original_row.withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    deduplicated_df = remove_repeated_substrings(_with_original_row(docs), window=35)
    output_rows = when(col("n_removed") == 0, array(original_row)).when(
        col("n_removed") < col("n_words"), array(updated_row)
    )
    # Avoid a filter here: predicate pushdown would evaluate the substring removal twice.
    return deduplicated_df.select(inline(output_rows))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, preserving its ID. Drop documents with no words."""
    return apply_mix(docs, plan_standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the chunks with token IDs."""
    return pack_standard_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("substring_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = _stored(docs, stage_fn, sf_dir).rows
    return docs


@phase
def _stored(docs: DataFrame, apply, sf_dir: str) -> DataFrame:
    return apply(docs.sparkSession, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
