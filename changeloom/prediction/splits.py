"""Predict which transactions the session gap will split, using features known when they start.

The model is a logistic regression on a few discrete inputs. Spark counts the transactions per
combination of inputs, and the model is fitted on those counts alone, so fitting is deterministic
and its cost does not grow with the data.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    lit,
    log2,
    pmod,
    struct,
    zeroifnull,
)

from changeloom.functions.clock import HOUR, period_index
from changeloom.model import ARRIVAL_ORDER
from changeloom.operators.sessions import Measure, sessionize
from changeloom.operators.transactions import get_declared_event_counts
from changeloom.rules import DEFAULT_GAP

# At most 254 size classes, 24 hours and 2 flag values: about 12,000 combinations.
_FEATURE_INPUT_COLUMNS = ("size_class", "hour", "begins_with_create")

# Maps each feature expression to its ridge penalty. Size is known to be predictive, so the other
# features are regularized more strongly.
_FEATURES = {
    "1": 0.01,
    "size_class / 4": 1.0,
    "size_class = 0": 1.0,
    "size_class = 1": 1.0,
    "sin(hour * pi() / 12)": 30.0,
    "cos(hour * pi() / 12)": 30.0,
    "begins_with_create": 30.0,
}
_NEWTON_ITERATIONS = 50


def extract_transaction_features(
    events: DataFrame, markers: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return ``start_ts``, the ``was_split`` label and the feature inputs for each transaction.

    ``size_class`` is 0 if no size is declared, 1 for a single change, and increases by four each
    time the size doubles.
    """
    first_event = Measure(F.min, struct(*ARRIVAL_ORDER, "op"))
    transactions = (
        sessionize(events, {"first": first_event}, gap)
        .groupBy("tx_id")
        .agg(F.min("first").alias("first"), (count("*") > 1).alias("was_split"))
    )
    return transactions.join(
        get_declared_event_counts(markers), "tx_id", "left"
    ).select(
        "tx_id",
        "was_split",
        col("first.arrival_ts").alias("start_ts"),
        zeroifnull(1 + F.round(4 * log2("n_declared"))).cast("int").alias("size_class"),
        pmod(period_index("first.arrival_ts", HOUR), lit(24)).alias("hour"),
        (col("first.op") == "c").alias("begins_with_create"),
    )


def fit(transactions: DataFrame) -> list[float]:
    """Fit the feature weights. Return all zeros unless both split and unsplit examples exist."""
    counts = transactions.groupBy(*_FEATURE_INPUT_COLUMNS).agg(
        count("*").alias("n_all"), count_if("was_split").alias("n_split")
    )
    training_df = counts.selectExpr(
        "n_all", "n_split", *(f"double({expr})" for expr in _FEATURES)
    )
    training_data = np.array(sorted(training_df.collect())).reshape(
        -1, 2 + len(_FEATURES)
    )
    n_all = training_data[:, 0]
    n_split = training_data[:, 1]
    features = training_data[:, 2:]

    weights = np.zeros(len(_FEATURES))
    if not 0 < n_split.sum() < n_all.sum():
        return weights.tolist()
    penalty = np.diag(list(_FEATURES.values()))
    for _ in range(_NEWTON_ITERATIONS):
        probability = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_split - n_all * probability) - penalty @ weights
        hessian = (
            features.T * (n_all * probability * (1 - probability))
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights.tolist()


def split_probability(weights: list[float]) -> Column:
    """Return the predicted split probability for rows from :func:`extract_transaction_features`."""
    log_odds = sum(
        F.expr(f"double({expr})") * weight for expr, weight in zip(_FEATURES, weights)
    )
    return 1 / (1 + exp(-log_odds))
