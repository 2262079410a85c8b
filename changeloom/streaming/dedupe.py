"""Deduplicate source changes, regardless of how often or how late they are republished."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when

from changeloom.model import POSITION_COLUMNS

_DEDUP_ORDER = ("arrival_ts", "partition_no", "offset_no")
_PASSTHROUGH_COLUMNS = ("tx_id", "kind", "sample_id")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit the first event per topic and ``change_lsn`` in its arrival batch. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates in a batch and keep an arbitrary one, whereas
    ``min`` is partially aggregated before the shuffle. The batch timestamp is compared first, so
    changes already emitted by an earlier batch are detected and filtered out.

    Duplicates can arrive arbitrarily late, so the state holds one small row for every change seen.
    Events without a ``change_lsn`` are deduplicated by partition and offset instead.
    """
    batch_ts = current_timestamp()
    fallback_key = when(col("change_lsn") == "", struct("partition_no", "offset_no"))
    first_event = F.min(struct("batch_ts", *_DEDUP_ORDER, *_PASSTHROUGH_COLUMNS))
    return (
        events.withColumn("batch_ts", batch_ts)
        .groupBy("topic", "change_lsn", fallback_key.alias("unplaced"))
        .agg(first_event.alias("first"))
        .filter(col("first.batch_ts") == batch_ts)
        .select("topic", "change_lsn", "first.*")
        .select(*POSITION_COLUMNS, "arrival_ts", "change_lsn", *_PASSTHROUGH_COLUMNS)
    )
