"""Read change records from Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.model import PARTITION_KEYS
from changeloom.operators.offsets import get_latest_commits
from changeloom.sources.messages import decode_text

BATCH_RECORDS_PER_CORE = 200_000
# Caps the partition offsets collected to the driver; more partitions than a broker can serve.
MAX_PARTITIONS = 200_000


def starting_offsets(commits: DataFrame, group_id: str, topics: Sequence[str]) -> str:
    """Return a consumer group's latest committed offsets as ``startingOffsets`` JSON.

    The Kafka source fails unless every partition of the topics is listed, so no starting offset
    is ever guessed. Only one row per partition is collected to the driver.
    """
    group_commits = commits.filter(
        (col("group_id") == group_id) & col("topic").isin(list(topics))
    )
    offsets = defaultdict(dict)
    offset_rows = (
        get_latest_commits(group_commits)
        .select(*PARTITION_KEYS, "next_offset")
        .take(MAX_PARTITIONS + 1)
    )
    if len(offset_rows) > MAX_PARTITIONS:
        raise ValueError(
            f"group {group_id} has commits on over {MAX_PARTITIONS} partitions"
        )
    for topic, partition, offset in offset_rows:
        offsets[topic][str(partition)] = offset
    if missing_topics := sorted(set(topics) - set(offsets)):
        raise LookupError(
            f"group {group_id} has no commit on {', '.join(missing_topics)}"
        )
    return json.dumps(offsets, sort_keys=True)


def to_text_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to text records."""
    renamed_df = messages.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS arrival_ts",
        "key AS msg_key",
        "value AS msg_value",
    )
    return decode_text(renamed_df).select(*renamed_df.columns)


def stream_topics(
    spark: SparkSession, servers: str, topics: Sequence[str], start: str
) -> DataFrame:
    """Read the topics as one stream. ``start`` is ignored once the query has a checkpoint."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    max_batch_size = BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    messages = reader.load(
        subscribe=",".join(topics),
        startingOffsets=start,
        maxOffsetsPerTrigger=max_batch_size,
    )
    return to_text_records(messages)
