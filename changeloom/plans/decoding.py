"""Jobs that decode and classify individual broker messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.audits.feed import build_daily_offset_bitmaps, compute_reject_rates
from changeloom.model import POSITION_COLUMNS, VALUE_COLUMNS
from changeloom.operators.decoding import classify_records, is_usable
from changeloom.operators.records import deduplicate_records, merge_offset_bitmaps
from changeloom.plans.inputs import read_events, read_markers
from changeloom.runs import job_run
from changeloom.sources.messages import decode_text
from changeloom.sources.tables import read_for_parsing, read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message to text, with its source table and a flag for repaired bytes."""
    messages = decode_text(read_table(spark, data_dir, "raw_messages"))
    value_text = col("msg_value").alias("value_text")
    return deduplicate_records(
        messages, "arrival_ts", "source_table", value_text, "was_repaired"
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change record's transaction ID and its event kind or reject reason."""
    classified = classify_records(read_for_parsing(spark, data_dir))
    return deduplicate_records(classified, "arrival_ts", "op", "tx_id", "kind")


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid change record into a typed event with its key, names and note."""
    columns = ("arrival_ts", "op", "tx_id", "kind", "sample_id", *VALUE_COLUMNS)
    return deduplicate_records(read_events(spark, data_dir), *columns)


def decode_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid transaction marker's kind (END or other) and declared event count."""
    markers = read_markers(spark, data_dir)
    return deduplicate_records(markers, "arrival_ts", "tx_id", "kind", "event_count")


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return the reject rates by day, topic and reason.

    The quarantine table stores positions and reasons but omits payloads, which contain patient
    names. Rerunning with the same ``output`` appends only records not already quarantined, and
    the rates are cumulative across runs.
    """
    with job_run(spark, "quarantine_rejects", output) as run:
        invalid_records = classify_records(read_for_parsing(spark, data_dir)).filter(
            ~is_usable()
        )
        rejects = deduplicate_records(
            invalid_records, "arrival_ts", col("kind").alias("reason")
        )
        seen_offsets = build_daily_offset_bitmaps(
            read_table(spark, data_dir, "change_log")
        )
        if run.table("seen").exists():
            seen_offsets = merge_offset_bitmaps(
                seen_offsets.unionByName(run.table("seen").read())
            )
        seen_offsets = run.store("seen", seen_offsets)

        quarantine = run.table("quarantine")
        if quarantine.exists():
            rejects = rejects.join(
                quarantine.read(), list(POSITION_COLUMNS), "left_anti"
            )
        quarantine.append(rejects)
        return compute_reject_rates(seen_offsets, quarantine.read())
