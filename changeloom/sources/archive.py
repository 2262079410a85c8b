"""Read change records that were archived as JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, to_json, when

from changeloom.model import ARRIVAL_ORDER
from changeloom.sources.tables import RECORD_SCHEMA

# Spark's default format would drop the microseconds.
JSON_LINE_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the JSON lines under ``path`` as records, adding a ``damage`` column.

    ``damage`` is null for valid lines. If a line is malformed or lacks its position or timestamp,
    it holds the ``file``, ``reason`` and ``line``, and the record's payload is set to null.
    """
    lines = (
        spark.read.schema(f"{RECORD_SCHEMA}, unparsed string")
        .options(**JSON_LINE_FORMAT, columnNameOfCorruptRecord="unparsed")
        .json(path, recursiveFileLookup=True, allowSingleQuotes=False)
    )
    is_malformed = isnotnull("unparsed")
    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in ARRIVAL_ORDER))
    record_json = to_json(
        struct(*ARRIVAL_ORDER, "msg_key", "msg_value"), JSON_LINE_FORMAT
    )
    error_details = struct(
        col("_metadata.file_path").alias("file"),
        when(is_malformed, "unparsed").otherwise("incomplete").alias("reason"),
        coalesce("unparsed", record_json).alias("line"),
    )
    is_corrupt = is_malformed | is_incomplete
    return lines.withColumns(
        {
            "damage": when(is_corrupt, error_details),
            "msg_value": when(~is_corrupt, col("msg_value")),
        }
    ).drop("unparsed")
