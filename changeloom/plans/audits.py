"""Jobs that audit sessions, payloads and the change feed.

These jobs write no output tables. Some stage narrow intermediate data in the shared directory,
where it remains until the enclosing :func:`changeloom.storage.scratch_scope` exits or, without
one, until the application ends.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeloom.audits import changes, delivery, feed, payloads, sessions
from changeloom.operators import offsets, transactions
from changeloom.plans.inputs import read_backlog, read_events, read_images, read_markers
from changeloom.sources.tables import read_table


def empty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with neither a parent image nor a valid child to upsert."""
    return sessions.find_sessions_without_upsert(read_events(spark, data_dir))


def collapsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes dropped because a session keeps only its last event of each kind."""
    return sessions.count_superseded_events(read_events(spark, data_dir))


def mismatched_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which the merge attaches one sample's note to another sample's row."""
    return sessions.find_sample_id_mismatches(read_events(spark, data_dir))


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions split across sessions, flagging separated parent and child upserts."""
    return sessions.split(read_events(spark, data_dir))


def gap_tuning(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: Sequence[int] = (1, 2, 5, 10, 30, 60, 300),
) -> DataFrame:
    """Compare session gaps by the number of split transactions and the added latency."""
    return sessions.compare_session_gaps(read_events(spark, data_dir), gap_seconds)


def open_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, to size the streaming job's state."""
    return sessions.compute_hourly_peak_sessions(read_events(spark, data_dir))


def image_keys_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parent image field lists over time, to detect mapping errors and schema drift."""
    return payloads.summarize_field_lists(read_events(spark, data_dir))


def image_member_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types of each image field.

    Missing and null values are counted separately because the merge treats them differently.
    """
    return payloads.count_field_types(read_images(spark, data_dir))


def key_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by the field that supplied the sample key and by key validity."""
    return payloads.count_key_sources(read_images(spark, data_dir))


def update_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often updates change each source column by comparing before and after images."""
    return payloads.count_field_changes(read_images(spark, data_dir))


def transaction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's received change count with the count in its END marker."""
    declared_counts = transactions.get_declared_event_counts(
        read_markers(spark, data_dir)
    )
    return transactions.check_completeness(
        read_events(spark, data_dir), declared_counts
    )


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition transactions into groups that share no samples and can be replayed in parallel."""
    return transactions.group_linked_transactions(read_events(spark, data_dir))


def rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow primary-key changes from each old sample id to its final one."""
    return transactions.resolve_key_changes(read_events(spark, data_dir))


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child upserts whose sample does not exist, which would create a row without a patient."""
    samples = read_table(spark, data_dir, "source_samples")
    return changes.find_orphan_upserts(read_events(spark, data_dir), samples)


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes published more than once; duplicates in different sessions may be reapplied."""
    return changes.find_republished_changes(read_events(spark, data_dir))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order parent changes that can overwrite newer data with stale values."""
    return changes.find_out_of_order_changes(read_events(spark, data_dir))


def broken_image_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find before images inconsistent with the previous change, a sign of lost parent changes."""
    return changes.find_before_image_mismatches(read_events(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, to detect lost records before a replay."""
    return feed.find_missing_offsets(read_table(spark, data_dir, "change_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag for every partition of the change log."""
    commits = read_table(spark, data_dir, "group_offsets")
    return offsets.compute_consumer_lag(
        read_table(spark, data_dir, "change_log"), commits
    )


def lateness_profile(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: Sequence[int] = (0, 5, 60, 600, 3600, 86400),
) -> DataFrame:
    """Count late records for each candidate delay, to help choose a watermark delay."""
    return feed.count_late_records(
        read_table(spark, data_dir, "change_log"), delay_seconds
    )


def feed_silences(
    spark: SparkSession,
    data_dir: str,
    longer_than: timedelta = timedelta(minutes=15),
    catch_up: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Find idle periods in the feed and measure the catch-up burst after each."""
    return feed.find_feed_gaps(
        read_table(spark, data_dir, "change_log"), longer_than, catch_up
    )


def approx_touched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of changed samples and transactions, per day and overall."""
    return feed.estimate_distinct_keys(read_events(spark, data_dir))


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source commit and its arrival."""
    return feed.compute_capture_lag(read_events(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find transactions and samples with enough changes to make one worker or row a hotspot."""
    heavy_hitters = feed.find_heavy_hitters(read_events(spark, data_dir), share)
    return heavy_hitters.withColumnRenamed("n_events", "approx_events")


def sink_order_races(
    spark: SparkSession,
    data_dir: str,
    flush_interval: timedelta = timedelta(milliseconds=200),
) -> DataFrame:
    """Find same-key upserts and deletes close enough in time for two sinks to reorder them."""
    return delivery.find_write_order_races(
        read_backlog(spark, data_dir), flush_interval
    )
