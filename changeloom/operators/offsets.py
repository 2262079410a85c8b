"""Track offsets, unprocessed records and lag for pipeline runs and consumer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
)

from changeloom.model import PARTITION_KEYS
from changeloom.operators.records import deduplicate_records
from changeloom.operators.running import (
    max_before,
    min_after,
    sum_after,
    with_running_aggregates,
)
from changeloom.operators.skew import can_broadcast
from changeloom.storage import Staged, stage

_GROUP_TILES = 16


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if it is a rewind."""
    latest_offset = F.max(struct("committed_ts", "next_offset"))["next_offset"]
    return commits.groupBy("group_id", *PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``, one past its last record."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("end_offset")
    )


def with_delivery_ts(records: DataFrame) -> DataFrame:
    """Add ``delivery_ts``, the running max of ``arrival_ts`` per partition, to distinct records.

    This is when the record becomes visible to a consumer reading in offset order.
    """
    max_preceding_ts = max_before(col("arrival_ts"))
    windowed = with_running_aggregates(
        records, PARTITION_KEYS, ["offset_no"], delivery_ts=max_preceding_ts
    )
    return windowed.withColumn("delivery_ts", greatest("delivery_ts", "arrival_ts"))


def get_high_water_marks(
    records: DataFrame, previous_marks: DataFrame | None
) -> DataFrame:
    """Return the ``last_offset`` and ``last_ts`` up to which each partition has been processed.

    A higher offset is always new, regardless of its timestamp. The timestamp is needed for runs
    with a time cutoff, whose input is not a contiguous prefix of the partition. Marks covered by
    a later one are dropped, so there is usually one per partition.
    """
    current_marks = records.groupBy(*PARTITION_KEYS).agg(
        F.max("offset_no").alias("last_offset"), F.max("arrival_ts").alias("last_ts")
    )
    if previous_marks is None:
        return current_marks
    window = Window.partitionBy(*PARTITION_KEYS).orderBy(
        desc("last_offset"), desc("last_ts")
    )
    covered_until = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_marks = current_marks.unionByName(previous_marks).withColumn(
        "covered_until", covered_until
    )
    return all_marks.filter("coalesce(last_ts > covered_until, true)").drop(
        "covered_until"
    )


def filter_unprocessed_records(
    records: DataFrame, high_water_marks: Staged
) -> DataFrame:
    """Return batch or streaming records not covered by a mark from :func:`get_high_water_marks`."""
    marks = _broadcast_if_small(high_water_marks).select(struct("*").alias("reached"))
    is_processed = expr("""topic = reached.topic AND partition_no = reached.partition_no
        AND offset_no <= reached.last_offset AND arrival_ts <= reached.last_ts""")
    return records.join(marks, is_processed, "left_anti")


def get_group_start_offsets(commits: DataFrame, group_id: str) -> Staged:
    """Return the ``next_offset`` a group resumes from in each partition where it has a commit."""
    return stage(
        get_latest_commits(commits.filter(col("group_id") == group_id)).drop("group_id")
    )


def split_at_offsets(
    records: DataFrame, start_offsets: Staged
) -> tuple[DataFrame, DataFrame]:
    """Split records into those before their partition's start offset and those at or after it.

    Partitions without a start offset are excluded from both results.
    """
    joined = records.join(_broadcast_if_small(start_offsets), list(PARTITION_KEYS))
    is_consumed = col("offset_no") < col("next_offset")
    return joined.filter(is_consumed).drop("next_offset"), joined.filter(
        ~is_consumed
    ).drop("next_offset")


def _broadcast_if_small(table: Staged) -> DataFrame:
    return broadcast(table.rows) if can_broadcast(table) else table.rows


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the committed offset, end offset and lag for each consumer group and partition.

    Commits are interleaved with their partition's records in offset order, and each aggregates
    the records that follow it. This takes one pass over the log for any number of groups.
    """
    group_offsets = _build_group_partitions(records, commits).join(
        get_latest_commits(commits), ["group_id", *PARTITION_KEYS], "left"
    )
    records_and_commits = (
        deduplicate_records(records, "arrival_ts")
        .withColumn("n_records", lit(1))
        .unionByName(
            group_offsets.withColumnRenamed("next_offset", "offset_no"),
            allowMissingColumns=True,
        )
    )
    # Nulls sort first, so a commit precedes the record at the same offset, and a group with no
    # commit precedes all records.
    pending = with_running_aggregates(
        records_and_commits,
        PARTITION_KEYS,
        ["offset_no", "n_records", "group_id"],
        n_pending=sum_after(col("n_records")),
        oldest_pending_ts=min_after(col("arrival_ts")),
    )
    return pending.filter(isnull("n_records")).selectExpr(
        "group_id",
        *PARTITION_KEYS,
        "offset_no AS next_offset",
        "end_offset",
        "n_pending",
        "oldest_pending_ts",
    )


def _build_group_partitions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Build one lag report row per group and partition, hashing groups into buckets to join on."""
    bucket = pmod(F.hash("group_id"), lit(_GROUP_TILES))
    all_buckets = explode(sequence(lit(0), lit(_GROUP_TILES - 1)))
    groups = commits.select("group_id").distinct().withColumn("tile", bucket)
    return groups.join(
        get_end_offsets(records).withColumn("tile", all_buckets), "tile"
    ).drop("tile")
