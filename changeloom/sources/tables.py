"""Source table schemas and readers. Each table is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.storage import FileSystemClient

ORIGIN_SCHEMA = "topic string, partition_no int, offset_no bigint, arrival_ts timestamp"
_VALUE_SCHEMA = "first_name string, last_name string, child_id bigint, info string"

RECORD_SCHEMA = f"{ORIGIN_SCHEMA}, msg_key string, msg_value string"
MESSAGE_SCHEMA = f"{ORIGIN_SCHEMA}, msg_key binary, msg_value binary"
TARGET_SCHEMA = f"sample_id bigint, {_VALUE_SCHEMA}, updated_at timestamp"
COMMIT_SCHEMA = "group_id string, topic string, partition_no int, next_offset bigint, committed_ts timestamp"

SCHEMAS = {
    "change_log": RECORD_SCHEMA,
    "tx_markers": RECORD_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "group_offsets": COMMIT_SCHEMA,
    "sample_details": TARGET_SCHEMA,
    "write_backlog": (
        f"write_seq bigint, write_type string, sample_id bigint, {_VALUE_SCHEMA}, queued_ts timestamp"
    ),
    "source_samples": "sample_id bigint, first_name string, last_name string, sample_status string",
    "source_infos": "child_id bigint, sample_id bigint, info string",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Roughly 4,000 records; smaller partitions do not justify the task overhead.
_MIN_CHUNK_BYTES = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(
    spark: SparkSession, data_dir: str, name: str = "change_log"
) -> DataFrame:
    """Read a table of records with enough partitions to parse it in parallel.

    JSON compresses well, so a file too small to split can still be expensive to parse. Only small
    tables are repartitioned; large ones are parsed in their input partitions, without a shuffle.
    """
    records = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    n_bytes = FileSystemClient(spark, path).size(path)
    n_cores = spark.sparkContext.defaultParallelism
    if n_bytes < n_cores * _MIN_SPLIT_BYTES:
        return records.repartition(min(n_cores, max(2, n_bytes // _MIN_CHUNK_BYTES)))
    return records


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. Record order is not guaranteed."""
    # The file source accepts only directories and globs; the braces turn a file path into a glob.
    pattern = table_path(data_dir, f"{{{name}}}")
    batch_bytes = spark.sparkContext.defaultParallelism * 32 * _MIN_SPLIT_BYTES
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
