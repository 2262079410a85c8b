"""Decode binary broker messages into text records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, lit, make_valid_utf8

from changeloom.functions.expressions import source_table


def decode_text(messages: DataFrame) -> DataFrame:
    """Decode ``msg_key`` and ``msg_value`` as UTF-8; add ``source_table`` and ``was_repaired``.

    Each maximal invalid byte sequence is replaced with one U+FFFD, so a corrupt name loses a
    character but the change is kept. All else is preserved, including byte order marks and nulls.
    """
    value = col("msg_value").cast("string")
    return messages.withColumns(
        {
            "msg_key": make_valid_utf8(col("msg_key").cast("string")),
            "msg_value": make_valid_utf8(value),
            "was_repaired": coalesce(~is_valid_utf8(value), lit(False)),
            "source_table": source_table("topic"),
        }
    )
