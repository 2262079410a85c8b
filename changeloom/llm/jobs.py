"""Predefined corpus jobs. Each applies one operator to a full table in the data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from changeloom.llm import warc
from changeloom.llm.frames import limit_arrow_batch_size
from changeloom.llm.hamming_search import find_nearest_codes, binary_quantize
from changeloom.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from changeloom.llm.main_text import with_main_text
from changeloom.llm.mixing import plan_mix
from changeloom.llm.packing import pack_documents
from changeloom.llm.sharding import assign_shards
from changeloom.llm.substring_dedup import remove_repeated_substrings
from changeloom.llm.toxicity import train_toxicity, with_toxicity
from changeloom.llm.vector_dedup import find_near_duplicate_vectors
from changeloom.llm.words import SPACE_PATTERN
from changeloom.sources.tables import table_path
from changeloom.storage import create_scratch_folder


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` and limit the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, in id order, into eight shards of equal byte size."""
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    manifest = assign_shards(read(spark, data_dir, "documents"), n_shards=8)
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    pages = with_main_text(read(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, source weights cycling 3, 1, 2, and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = plan_standard_mix(read(spark, data_dir, "documents"))
    return plan.withColumn("taken", col("size") * col("copies"))


def dedupe_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def score_standard_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity ``score`` from a model trained with 20% of the labels held out."""
    return with_toxicity(docs, train_toxicity(docs, labels.filter(~_is_held_out())))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and mark those whose labels were held out."""
    scored = score_standard_toxicity(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def search_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, find the ten nearest binary-quantized embeddings by Hamming distance."""
    embeddings = read(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", binary_quantize(col("embedding")).alias("code"))
    return find_nearest_codes(codes, codes.filter("vec_id % 50 = 0"), k=10)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read(spark, data_dir, "documents")
    return cluster_similar_documents(docs, SimilarityConfig(n_words=3, threshold=0.9))


def dedupe_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 words or more, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), SPACE_PATTERN, " ")
    )
    return remove_repeated_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pack_standard_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with a token id checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``.
    """
    base_uri = tokenizer_dir or Path(os.environ["TOKENIZER_DIR"]).absolute().as_uri()
    pieces = pack_documents(
        docs, f"{base_uri}/word_bpe_49k.json", end_id=2, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return the position of each piece."""
    return pack_standard_sequences(read(spark, data_dir, "documents")).drop("ids")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, and return the index read back from them.

    ``output`` must be a new directory. The default scratch directory lasts until the app exits.
    """
    output_dir = output or f"{create_scratch_folder(spark, 'pages').path}/warc"
    warc.write_archives(read(spark, data_dir, "pages"), output_dir)
    return warc.resolve_revisits(warc.read_archives(spark, output_dir))
