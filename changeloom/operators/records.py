"""Deduplicate and count records that may have been read more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright, when

from changeloom.model import PARTITION_KEYS, POSITION_COLUMNS


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the position columns and ``columns``, and drop duplicates."""
    return df.select(*POSITION_COLUMNS, *columns).distinct()


def build_offset_bitmaps(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Build offset bitmaps whose ``n_records`` values sum to each group's distinct record count.

    Each block of 64 offsets becomes one row, with one bit per record in ``bits``. For high-volume
    partitions, this shuffles and stores far less data than one row per record.
    """
    block = shiftright("offset_no", 6).alias("block")
    bitmap = expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS bits")
    return _with_record_count(
        df.groupBy(*group_columns, *PARTITION_KEYS, block).agg(bitmap)
    )


def merge_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge :func:`build_offset_bitmaps` results into bitmaps for the union of their records."""
    key_columns = bitmaps.drop("bits", "n_records").columns
    return _with_record_count(
        bitmaps.groupBy(*key_columns).agg(bit_or("bits").alias("bits"))
    )


def _with_record_count(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.withColumn("n_records", bit_count("bits"))


def count_records_where(condition: Column) -> Column:
    """Sum ``n_records`` over the :func:`build_offset_bitmaps` rows that match ``condition``."""
    return F.sum(when(condition, col("n_records")).otherwise(0))
