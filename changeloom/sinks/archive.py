"""Archive change records as Parquet or JSON lines beyond the broker's retention period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    shiftright,
    substring,
    zeroifnull,
)

from changeloom.functions.clock import utc_date
from changeloom.model import PARTITION_KEYS, POSITION_COLUMNS
from changeloom.operators.skew import lookup_with_auto_broadcast
from changeloom.sources.archive import JSON_LINE_FORMAT
from changeloom.sources.tables import RECORD_SCHEMA
from changeloom.storage import FileSystemClient, stage

_PARTITION_COLUMNS = ("arrival_day", "topic_folder")
_OFFSET_BITS_PER_FILE = 19
# If a batch touches more partition folders than this, list the whole archive instead.
_MAX_NAMED_FOLDERS = 10_000


def _topic_folder() -> Column:
    """Sanitize the topic for use as a folder name. The exact topic is stored with each record."""
    return substring(regexp_replace("topic", r"[^A-Za-z0-9._-]|\A\z", "_"), 1, 200)


class RecordArchive:
    """A deduplicated Parquet archive, partitioned by UTC arrival date and topic.

    Incoming records are deduplicated against the archive itself, so a stream that writes to it
    needs no state or watermark. Late records always go to their own date partition, and a replayed
    batch adds only the missing records, even after a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystemClient(spark, path)
        self._files.make_folder(path)

    def read(self) -> DataFrame:
        return self._read_folders([self._path])

    def add(self, records: DataFrame) -> None:
        """Append new records, using one shuffle for both deduplication and file layout."""
        partition_exprs = {
            "arrival_day": utc_date("arrival_ts"),
            "topic_folder": _topic_folder(),
        }
        incoming_df = records.withColumns(partition_exprs)
        existing_df = self._stored_near(incoming_df).withColumn("is_stored", lit(True))
        # Bucket by offset so low-volume days get few files and high-volume days get many writers.
        offset_bucket = shiftright("offset_no", _OFFSET_BITS_PER_FILE)
        file_keys = (*_PARTITION_COLUMNS, *PARTITION_KEYS, "run")
        dedup_window = Window.partitionBy(*file_keys, "offset_no").orderBy(
            desc("is_stored")
        )
        new_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .withColumn("run", offset_bucket)
            .repartition(*file_keys)
            .withColumn("copy_no", row_number().over(dedup_window))
            .filter("copy_no = 1 AND is_stored IS NULL")
        )
        new_df.select(*incoming_df.columns).write.mode("append").partitionBy(
            *_PARTITION_COLUMNS
        ).parquet(self._path)

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return the archived positions in the incoming records' partitions and offset ranges."""
        bounds = F.min("offset_no").alias("least"), F.max("offset_no").alias("most")
        offset_ranges = stage(
            incoming_df.groupBy(*_PARTITION_COLUMNS, *PARTITION_KEYS).agg(*bounds),
            self._spark,
        )
        min_offset, max_offset = offset_ranges.rows.agg(
            F.min("least"), F.max("most")
        ).first()
        subpath_expr = concat_ws(
            "/", *(concat_ws("=", lit(column), column) for column in _PARTITION_COLUMNS)
        )
        subpaths = (
            offset_ranges.rows.select(subpath_expr)
            .distinct()
            .take(_MAX_NAMED_FOLDERS + 1)
        )
        if len(subpaths) > _MAX_NAMED_FOLDERS:
            archived_df = self.read()
        else:
            folders = (f"{self._path}/{subpath}" for (subpath,) in subpaths)
            archived_df = self._read_folders(list(filter(self._files.exists, folders)))
        positions = archived_df.filter(
            col("offset_no").between(min_offset, max_offset)
        ).select(*_PARTITION_COLUMNS, *POSITION_COLUMNS)
        joined_df = lookup_with_auto_broadcast(
            positions, offset_ranges, [*_PARTITION_COLUMNS, *PARTITION_KEYS]
        )
        return joined_df.filter("offset_no BETWEEN least AND most").drop(
            "least", "most"
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = f"{RECORD_SCHEMA}, arrival_day date, topic_folder string"
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )

    def manifest(self) -> DataFrame:
        """Return the record count, offset range and payload bytes per day and topic partition."""
        return (
            self.read()
            .groupBy("arrival_day", "topic", "partition_no")
            .agg(
                count("*").alias("n_records"),
                F.min("offset_no").alias("first_offset"),
                F.max("offset_no").alias("last_offset"),
                zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
            )
        )


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the records as JSON lines, partitioned by topic."""
    writer = records.withColumn("topic_folder", _topic_folder()).write.partitionBy(
        "topic_folder"
    )
    writer.options(**JSON_LINE_FORMAT, ignoreNullFields="false").json(path)
