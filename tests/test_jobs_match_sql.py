"""Compare each exact-result job with its reference SQL on generated, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from changeloom.plans import (
    audits,
    audits_sql,
    batch_sync,
    decoding,
    decoding_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    sync_sql,
    target,
    target_sql,
)
from tests.support import made_up
from tests.support.results import assert_same_rows, collect_rows, query_rows

SQL_BY_JOB = {
    batch_sync.sync_batch: sync_sql.SYNCED_TARGET,
    batch_sync.sync_per_sample: sync_sql.TARGET_PER_SAMPLE,
    batch_sync.sync_matching_child: sync_sql.TARGET_WITH_MATCHING_CHILDREN,
    batch_sync.sync_clear_child: sync_sql.TARGET_WITH_CLEARED_CHILDREN,
    batch_sync.sync_snapshot_records: sync_sql.TARGET_WITH_SNAPSHOT_RECORDS,
    batch_sync.sync_strict_values: sync_sql.TARGET_WITHOUT_PLACEHOLDERS,
    batch_sync.sync_commit_order: sync_sql.TARGET_IN_COMMIT_ORDER,
    batch_sync.sync_complete_transactions: sync_sql.TARGET_OF_COMPLETE_TRANSACTIONS,
    batch_sync.sync_configured: sync_sql.TARGET_WITH_LONG_GAP,
    decoding.classify_changes: decoding_sql.CLASSIFIED_CHANGES,
    decoding.decode_changes: decoding_sql.DECODED_CHANGES,
    decoding.decode_markers: decoding_sql.DECODED_MARKERS,
    decoding.quarantine_rejects: decoding_sql.REJECT_RATES,
    sessions.tx_sessions: sessions_sql.SESSION_SIZES,
    sessions.tx_sessions_with_markers: sessions_sql.SESSION_SIZES_WITH_MARKERS,
    sessions.session_last_events: sessions_sql.PIVOTED_LAST_EVENTS,
    sessions.session_actions: sessions_sql.ACTIONS,
    sessions.split_actions: sessions_sql.ACTION_MANIFEST,
    target.initial_load: target_sql.BACKFILLED_TARGET,
    target.reconcile_target: target_sql.MISMATCHED_ROWS,
    target.mirror_samples: target_sql.MIRRORED_SAMPLES,
    target.mirror_infos: target_sql.MIRRORED_INFOS,
    target.sync_drift: target_sql.DRIFT_STATUSES,
    target.target_history: target_sql.ROW_VERSIONS,
    target.target_as_of: target_sql.RESTORED_TARGET,
    target.target_change_feed: target_sql.CHANGE_FEED,
    target.column_lineage: target_sql.COLUMN_LINEAGE,
    target.revived_samples: target_sql.REINSERTED_ROWS,
    streams.stream_sessions: streams_sql.CLOSED_SESSIONS,
    streams.stream_actions: sessions_sql.ACTIONS,
    streams.stream_topic_rates: streams_sql.TOPIC_RATES,
    streams.stream_parent_child_join: streams_sql.ENRICHED_CHILDREN,
    streams.stream_joined_view: target_sql.SAMPLES_WITH_LATEST_NOTES,
    streams.stream_dedupe_changes: streams_sql.DEDUPLICATED_CHANGES,
    streams.stream_stalled_transactions: streams_sql.STALLED_TRANSACTIONS,
    streams.archive_change_log: streams_sql.ARCHIVE_MANIFEST,
    audits.empty_sessions: audits_sql.SESSIONS_WITHOUT_UPSERT,
    audits.collapsed_rows: audits_sql.COLLAPSED_EVENTS,
    audits.mismatched_children: audits_sql.MISMATCHED_CHILDREN,
    audits.split_transactions: audits_sql.SPLIT_TRANSACTIONS,
    audits.gap_tuning: audits_sql.GAP_COMPARISON,
    audits.open_sessions_peak: audits_sql.HOURLY_SESSION_PEAKS,
    audits.image_keys_profile: audits_sql.PARENT_FIELD_LISTS,
    audits.image_member_types: audits_sql.FIELD_TYPES,
    audits.key_source_audit: audits_sql.KEY_SOURCES,
    audits.update_diffs: audits_sql.CHANGED_FIELDS,
    audits.transaction_completeness: audits_sql.TRANSACTION_COMPLETENESS,
    audits.replay_groups: audits_sql.INDEPENDENT_GROUPS,
    audits.rekey_chains: audits_sql.KEY_CHANGES,
    audits.orphan_children: audits_sql.ORPHAN_CHILDREN,
    audits.resent_changes: audits_sql.DUPLICATE_CHANGES,
    audits.out_of_order_changes: audits_sql.STALE_CHANGES,
    audits.broken_image_chains: audits_sql.BROKEN_IMAGE_CHAINS,
    audits.offset_gaps: audits_sql.MISSING_OFFSETS,
    audits.consumer_lag: audits_sql.CONSUMER_GROUP_LAG,
    audits.lateness_profile: audits_sql.LATENESS,
    audits.feed_silences: audits_sql.IDLE_PERIODS,
    audits.sink_order_races: audits_sql.ORDER_RACES,
}


@pytest.fixture(scope="module", params=["odd", "empty", "generated"])
def data_dir(request, odd_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return made_up.write_tables(tmp_path_factory.mktemp("empty"))
    if request.param == "odd":
        return odd_dir
    return str(request.getfixturevalue("data_root") / "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[object, Future]]:
    """Yield a future per selected job. Jobs this small mostly wait, so they run concurrently."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)

    def run(job) -> list[dict]:
        return collect_rows(job(spark.newSession(), data_dir))

    yield {job: pool.submit(run, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dir, job):
    assert_same_rows(
        results[job].result(timeout=600), query_rows(data_dir, SQL_BY_JOB[job])
    )
