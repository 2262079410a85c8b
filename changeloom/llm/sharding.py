"""Split an ordered corpus into contiguous shards balanced by byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    row_number,
    struct,
)

from changeloom.llm.frames import join_decisions, deduplicate_by_id
from changeloom.operators.skew import compute_chunk_bounds, lookup_with_auto_broadcast
from changeloom.storage import Staged, stage


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Return a shard manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents are sorted by ``order_by`` and then ``doc_id``; pass a hash to randomize the order.
    Shard boundaries are evenly spaced byte offsets, and each document goes to the shard containing
    its midpoint, so a shard misses its target size by at most the largest document. ``slot`` is the
    zero-based position within a shard. Texts are read once and never shuffled.

    ``size`` is the text's UTF-8 byte length plus 1 for a separator. Null text is treated as empty.
    Identical texts remain separate documents; duplicate ids count once and null ids are dropped.
    Shards can be empty if there are too few documents or a single document spans them.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text_bytes = coalesce("text", lit("")).cast("binary")
    sort_keys = (key.alias(f"key_{i}") for i, key in enumerate(order_by))
    doc_sizes = deduplicate_by_id(docs, "doc_id").select(
        struct(*sort_keys, "doc_id").alias("place"),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    shard_expr = (
        f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {n_shards} DIV (2 * all_bytes)"
    )
    assignments = stage(
        _with_prefix_sums(stage(doc_sizes)).selectExpr(
            "place.doc_id",
            "size",
            "text_crc32",
            f"int({shard_expr}) AS shard",
            "rows_before",
        )
    ).rows
    shard_offsets = assignments.groupBy("shard").agg(
        F.min("rows_before").alias("opening")
    )
    return lookup_with_auto_broadcast(
        assignments, Staged(shard_offsets, n_shards), ["shard"]
    ).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "rows_before - opening AS slot"
    )


def _with_prefix_sums(doc_sizes: Staged) -> DataFrame:
    """Add global prefix sums of bytes and rows.

    Rows are split into a bounded number of similarly sized ranges. Running sums within each range
    are offset by the totals of the preceding ranges.
    """
    sort_key = col("place")
    chunked_df = compute_chunk_bounds(doc_sizes, sort_key).number(
        doc_sizes.rows, sort_key, "part"
    )
    totals = chunked_df.groupBy("part").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )

    running_window = Window.orderBy("part")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = totals.select(
        "part",
        (F.sum("size").over(running_window) - col("size")).alias("bytes_before"),
        (F.sum("n_rows").over(running_window) - col("n_rows")).alias("rows_before"),
        F.sum("size").over(total_window).alias("all_bytes"),
    )
    chunk_window = (
        Window.partitionBy("part")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return chunked_df.join(broadcast(offsets), "part").withColumns(
        {
            "bytes_before": col("bytes_before")
            + F.sum("size").over(chunk_window)
            - col("size"),
            "rows_before": col("rows_before") + row_number().over(chunk_window) - 1,
        }
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write documents to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    A large shard may be written by several tasks; sorting its files by name gives slot order.
    """
    unique_docs = deduplicate_by_id(docs, "doc_id").drop("shard", "slot")
    assigned_docs = join_decisions(
        unique_docs, manifest.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.select("row.*", "slot", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
