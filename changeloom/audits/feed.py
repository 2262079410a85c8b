"""Feed health metrics: rejects, missing offsets, late records, gaps, capture lag and volume."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from changeloom.functions.clock import (
    MILLISECOND,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    utc_date,
    floor_to_units,
)
from changeloom.functions.expressions import named_struct
from changeloom.model import PARTITION_KEYS, POSITION_COLUMNS
from changeloom.operators.decoding import PAYLOAD
from changeloom.operators.offsets import with_delivery_ts
from changeloom.operators.records import deduplicate_records, build_offset_bitmaps
from changeloom.operators.running import last_before, with_running_aggregates
from changeloom.operators.skew import lookup_with_auto_broadcast
from changeloom.storage import stage

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_MAX_COMMIT_MS = 10**15
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_daily_offset_bitmaps(records: DataFrame) -> DataFrame:
    """Build bitmaps of the offsets received each day, using a few bits per record."""
    return build_offset_bitmaps(records, utc_date("arrival_ts").alias("arrival_day"))


def compute_reject_rates(bitmaps: DataFrame, rejects: DataFrame) -> DataFrame:
    """Compute reject counts and rates by day, topic and reason from deduplicated ``rejects``."""
    day = utc_date("arrival_ts").alias("arrival_day")
    totals = bitmaps.groupBy("arrival_day", "topic").agg(
        F.sum("n_records").alias("n_records")
    )
    return (
        rejects.groupBy(day, "topic", "reason")
        .agg(count("*").alias("n_rejected"))
        .join(totals, ["arrival_day", "topic"])
        .withColumn("reject_share", col("n_rejected") / col("n_records"))
    )


def find_missing_offsets(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    previous = last_before(struct("offset_no", "arrival_ts"))
    ordered = with_running_aggregates(
        deduplicate_records(records, "arrival_ts"),
        PARTITION_KEYS,
        ["offset_no"],
        previous=previous,
    )
    return ordered.filter("previous.offset_no + 1 < offset_no").selectExpr(
        *PARTITION_KEYS,
        "previous.offset_no + 1 AS first_missing",
        "offset_no - 1 AS last_missing",
        "offset_no - 1 - previous.offset_no AS n_missing",
        "previous.arrival_ts AS before_ts",
        "arrival_ts AS after_ts",
    )


def count_late_records(records: DataFrame, delay_seconds: Sequence[int]) -> DataFrame:
    """Count records per topic whose delivery lag exceeds each threshold in ``delay_seconds``."""
    delivery_lag = micros_between("arrival_ts", "delivery_ts")

    def build_late_stats(seconds: int) -> Column:
        n_late = count_if(delivery_lag > to_micros(seconds * SECOND))
        return named_struct(
            delay_seconds=lit(seconds), n_records=count("*"), n_late=n_late
        )

    return (
        with_delivery_ts(deduplicate_records(records, "arrival_ts"))
        .groupBy("topic")
        .agg(array(*map(build_late_stats, delay_seconds)).alias("delays"))
        .select("topic", inline("delays"))
        .withColumn("late_share", col("n_late") / col("n_records"))
    )


def find_feed_gaps(
    records: DataFrame, threshold: timedelta, catch_up: timedelta
) -> DataFrame:
    """Find feed-wide gaps over ``threshold`` and count the records within ``catch_up`` after each.

    Such a gap cannot fit inside a time bucket of width ``threshold``, so only the first and last
    timestamps of each bucket need sorting.
    """
    if catch_up > threshold / 2:
        raise ValueError(
            "the catch-up may last half as long as the shortest silence at most"
        )
    periods = records.groupBy(
        period_index("arrival_ts", threshold).alias("period")
    ).agg(F.min("arrival_ts").alias("resumed_ts"), F.max("arrival_ts").alias("end_ts"))
    gap = micros_between("last_ts", "resumed_ts")
    caught_up_ts = shift_timestamp("resumed_ts", catch_up)
    # Catch-up windows are far enough apart that no bucket overlaps more than one.
    buckets = sequence(
        period_index("resumed_ts", catch_up), period_index(caught_up_ts, catch_up)
    )
    gaps = stage(
        with_running_aggregates(
            periods, [], ["period"], last_ts=last_before(col("end_ts"))
        )
        .filter(gap > to_micros(threshold))
        .select("last_ts", "resumed_ts", explode(buckets).alias("cell"))
    )
    bucketed = records.select(
        *POSITION_COLUMNS,
        "arrival_ts",
        period_index("arrival_ts", catch_up).alias("cell"),
    )
    arrival_ts = col("arrival_ts")
    return (
        lookup_with_auto_broadcast(bucketed, gaps, ["cell"])
        .filter((arrival_ts >= col("resumed_ts")) & (arrival_ts < caught_up_ts))
        .groupBy(
            "last_ts", "resumed_ts", floor_to_units(gap, SECOND).alias("silent_seconds")
        )
        .agg(count_distinct(*POSITION_COLUMNS).alias("n_catch_up"))
    )


def compute_capture_lag(events: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of commit-to-arrival lag by day and topic."""
    commit_ms = PAYLOAD["source"]["ts_ms"].exact_integer().alias("commit_ms")
    deduped = deduplicate_records(events, "arrival_ts", commit_ms)
    lag = period_index("arrival_ts", MILLISECOND) - col("commit_ms")
    percentiles = percentile_approx(
        lag, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        deduped.filter(col("commit_ms").between(0, _MAX_COMMIT_MS))
        .groupBy(utc_date("arrival_ts").alias("arrival_day"), "topic")
        .agg(
            count("*").alias("n_events"),
            F.max(lag).alias("max_lag_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_distinct_keys(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct samples and transactions, per day and overall ('all').

    HLL sketches ignore duplicates, so no keys are shuffled. Daily sketches are merged for 'all'.
    """
    keys = {"approx_samples": "sample_id", "approx_transactions": "tx_id"}
    period = utc_date("arrival_ts").cast("string").alias("period")
    staged = stage(events.select(period, *POSITION_COLUMNS, *keys.values())).rows
    bitmaps = build_offset_bitmaps(staged, "period")
    counts = bitmaps.groupBy("period").agg(F.sum("n_records").alias("n_events"))
    sketches = staged.groupBy("period").agg(
        *(hll_sketch_agg(key, _SKETCH_BITS).alias(name) for name, key in keys.items())
    )
    daily = counts.join(sketches, "period")
    overall = daily.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("n_events")).alias("n_events"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    return daily.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in keys}
    )


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Find transactions and samples with at least ``min_share`` of all events, by exact count."""
    staged = stage(
        deduplicate_records(events, "tx_id", "sample_id").drop(*POSITION_COLUMNS)
    )

    def find_hot_keys(key_type: str, key: str) -> DataFrame:
        counts = staged.rows.filter(isnotnull(key)).groupBy(key).count()
        return counts.filter(
            try_divide("count", lit(staged.size)) >= min_share
        ).selectExpr(
            f"'{key_type}' AS key_type",
            f"string({key}) AS key_value",
            "count AS n_events",
        )

    return find_hot_keys("tx", "tx_id").union(find_hot_keys("sample", "sample_id"))
