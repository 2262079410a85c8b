"""Detect race conditions from delivering upserts and deletes through separate sinks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from changeloom.functions.clock import (
    MILLISECOND,
    to_micros,
    micros_between,
    floor_to_units,
)
from changeloom.operators.running import (
    first_after,
    last_before,
    with_running_aggregates,
)


def find_write_order_races(backlog: DataFrame, flush_interval: timedelta) -> DataFrame:
    """Find queued writes that follow another write type on the same key within a flush interval."""
    write_columns = ("write_seq", "write_type", "queued_ts")
    ordered_writes = with_running_aggregates(
        backlog.select("sample_id", *write_columns).distinct(),
        ["sample_id"],
        ["write_seq"],
        previous=last_before(struct(*write_columns)),
        next_seq=first_after(col("write_seq")),
    )
    gap = F.abs(micros_between("previous.queued_ts", "queued_ts"))
    type_changes = ordered_writes.filter("write_type <> previous.write_type")
    return type_changes.filter(gap <= to_micros(flush_interval)).select(
        "write_seq",
        "sample_id",
        "write_type",
        col("previous.write_seq").alias("previous_seq"),
        floor_to_units(gap, MILLISECOND).alias("gap_ms"),
        isnull("next_seq").alias("is_last"),
    )
