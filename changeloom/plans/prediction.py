"""Jobs that train on the earlier part of the log and return predictions and actuals for the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.functions.clock import timestamp_literal
from changeloom.plans.inputs import read_events, read_markers
from changeloom.prediction import splits, volume
from changeloom.sources.tables import read_table
from changeloom.storage import stage

TRAINING_END = datetime(2025, 3, 24, tzinfo=UTC)


def forecast_change_volume(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRAINING_END,
    training_weeks: int = 3,
) -> DataFrame:
    """Forecast a week of hourly volume, to plan capacity and tell low traffic from an outage."""
    return volume.forecast_week(
        read_table(spark, data_dir, "change_log"), start, training_weeks
    )


def predict_split_transactions(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that the session gap splits each transaction from ``start`` on."""
    events = read_events(spark, data_dir)
    markers = read_markers(spark, data_dir)
    transactions = stage(splits.extract_transaction_features(events, markers)).rows
    is_training = col("start_ts") < timestamp_literal(start)
    score = splits.split_probability(splits.fit(transactions.filter(is_training)))
    return transactions.filter(~is_training).select(
        "tx_id", "was_split", score.alias("split_score")
    )
