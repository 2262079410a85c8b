"""Steps on DataFrames that several corpus operators share."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64

from changeloom.session import temporary_settings
from changeloom.storage import (
    Staged,
    create_scratch_folder,
    scratch_scope,
    write_and_count,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Hand texts to Python 4 MB at a time from now on, unless the session names a size itself.

    A task holds several copies of a batch, all of them outside the heap that Spark manages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def phase(build: Callable[..., DataFrame]) -> Callable[..., Staged]:
    """Make a step store its result in the shared folder and then free all the disk that it took.

    A job of several phases needs the disk of its largest one, and a lost executor costs part of
    one phase. The first argument of the step is a DataFrame.
    """

    @wraps(build)
    def run(rows: DataFrame, *arguments) -> Staged:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, build.__name__.strip('_')).path}/rows"
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope():
            result = build(rows, *arguments)
            size = write_and_count(result, path)
        return Staged(spark.read.schema(result.schema).parquet(path), size)

    return run


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Leave out rows without an id, and of rows that share one all but the same one in every run.

    Only the id column is read to find out whether ids repeat, so clean input is not shuffled.
    """
    named = rows.filter(col(key).isNotNull())
    if named.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return named
    by_content = Window.partitionBy(key).orderBy(xxhash64(to_json("row")))
    ranked = _wrap_in_struct(named, key).withColumn(
        "rank", row_number().over(by_content)
    )
    return ranked.filter("rank = 1").select("row.*")


def join_decisions(
    rows: DataFrame, decisions: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow ``decisions`` to wide rows, which come as the struct ``row`` so no name clashes.

    Decisions grow with the corpus, however small their files are, so they are never broadcast.
    """
    return _wrap_in_struct(rows, key).join(decisions.hint("merge"), key, how)


def _wrap_in_struct(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key, struct("*").alias("row"))
