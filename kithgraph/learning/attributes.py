"""Imputation of missing profile fields from the known values of a user's friends.

Implements the relational neighbor model of Macskassy and Provost (2003). One in every
``holdout_every`` profiles, selected by id, is held out of training and also predicted, so the
accuracy of every run can be evaluated from its output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_years
from kithgraph.functions.text import has_known_state
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.sources.scratch import materialize

MAX_PLAUSIBLE_AGE = 110
# Maximum vote weight of a predicted value, relative to a known one.
_PREDICTED_VOTE_WEIGHT = 0.25
# Weight of the global prior, equal to the vote of one friend with degree 400.
_PRIOR_WEIGHT = 0.05


def _to_decimal_weight(value: Column) -> Column:
    """Cast a weight to decimal so sums are order-independent and ties break deterministically."""
    return value.cast("decimal(12, 10)").alias("weight")


def _predict_from_friends(
    graph: Graph,
    values: DataFrame,
    holdout_every: int,
    select_value: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict ``user_id, value, is_held_out`` for rows of ``values`` outside the training set.

    Each friend with a known value casts a vote whose weight decreases with that friend's degree.
    A second pass adds votes from the first-pass predictions, scaled by their support, and from a
    global prior computed over all training profiles. ``select_value`` reduces the ``user_id,
    value, weight`` tallies to one ``value`` per user, with the total weight as ``support``.
    """
    is_training = F.col("value").isNotNull() & (F.col("user_id") % holdout_every != 0)
    training = values.filter(is_training).withColumn("trust", F.lit(1.0))
    targets = values.filter(~is_training).select(
        "user_id", F.col("value").isNotNull().alias("is_held_out")
    )
    target_edges = materialize(graph.attach(graph.ties, targets, how="left_semi"))

    def build_votes(voters: DataFrame) -> DataFrame:
        weight = _to_decimal_weight(F.col("trust") / F.sqrt("friend_count"))
        weighted = voters.join(graph.degrees, "user_id").select(
            "user_id", "value", weight
        )
        return graph.attach(target_edges, weighted, "friend_id")

    def aggregate_votes(votes: DataFrame) -> DataFrame:
        return select_value(
            votes.groupBy("user_id", "value").agg(F.sum("weight").alias("weight"))
        )

    global_votes = training.select(
        F.lit(0).alias("user_id"), "value", _to_decimal_weight(F.col("trust"))
    )
    prior_value = F.lit(
        aggregate_votes(global_votes).agg(F.first("value")).first()[0]
    ).alias("value")
    prior = targets.select(
        "user_id", prior_value, _to_decimal_weight(F.lit(_PRIOR_WEIGHT))
    )
    confidence = F.least("support", F.lit(1)) * _PREDICTED_VOTE_WEIGHT
    first_pass = materialize(
        aggregate_votes(build_votes(training)).withColumn("trust", confidence)
    )
    predictions = aggregate_votes(
        union_by_name(build_votes(union_by_name(training, first_pass)), prior)
    )
    return targets.join(predictions, "user_id").select(
        "user_id", "value", "is_held_out"
    )


def _weighted_median(tallies: DataFrame) -> DataFrame:
    """Compute the weighted median for each user.

    Window partitions are bounded: a user has at most one tally per day of the plausible age range.
    """
    user_window = Window.partitionBy("user_id")
    cumulative = tallies.withColumns(
        {
            "support": F.sum("weight").over(user_window),
            "so_far": F.sum("weight").over(user_window.orderBy("value")),
        }
    )
    upper_half = cumulative.filter(2 * F.col("so_far") >= F.col("support"))
    return upper_half.groupBy("user_id", "support").agg(F.min("value").alias("value"))


def infer_ages(
    graph: Graph, profiles: DataFrame, as_of: date, holdout_every: int = 5
) -> DataFrame:
    """Impute missing, implausible or held-out ages as the weighted median of friends' ages.

    The result is returned in the ``predicted_age`` column.
    """
    age = age_years(as_of)
    ages = profiles.select(
        "user_id", F.when(age.between(0, MAX_PLAUSIBLE_AGE), age).alias("value")
    )
    predictions = _predict_from_friends(graph, ages, holdout_every, _weighted_median)
    return predictions.withColumnRenamed("value", "predicted_age")


def _weighted_majority(tallies: DataFrame) -> DataFrame:
    top_value = F.max(F.struct("weight", "value"))["value"]
    return tallies.groupBy("user_id").agg(
        top_value.alias("value"), F.sum("weight").alias("support")
    )


def infer_states(
    graph: Graph, profiles: DataFrame, holdout_every: int = 5
) -> DataFrame:
    """Impute missing or held-out states by a weighted majority vote of friends' states.

    The result is returned in the ``predicted_state`` column.
    """
    states = profiles.select(
        "user_id", F.when(has_known_state(), F.col("state")).alias("value")
    )
    predictions = _predict_from_friends(
        graph, states, holdout_every, _weighted_majority
    )
    return predictions.withColumnRenamed("value", "predicted_state")
