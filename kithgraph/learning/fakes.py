"""Unsupervised anomaly scoring for fake account detection.

Each risk signal is discretized into a few buckets, and the model is the empirical distribution of
accounts over those buckets. An account's score is the sum of the surprisals (negative log tail
probabilities, in nats) of its buckets, as in ECOD (Li et al., 2022). Signals common to most
accounts therefore contribute little, and no weights need tuning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import MICROS_PER_HOUR, age_years, epoch_period
from kithgraph.learning.attributes import MAX_PLAUSIBLE_AGE
from kithgraph.operators.audits import reciprocity_and_mutual_counts
from kithgraph.operators.graph import Graph
from kithgraph.operators.logs import PROFILE_FIELDS, filter_link_changes
from kithgraph.sources.scratch import materialize

_RATIO_SCORE_SCALE = 20
# Pseudocount added to each denominator, so one suspicious link out of one does not score highly.
_RATIO_SMOOTHING = 5


def _peak_hourly_adds(events: DataFrame) -> DataFrame:
    adds = filter_link_changes(events).filter("is_listed")
    hourly_adds = adds.groupBy("user_id", epoch_period("event_at", MICROS_PER_HOUR))
    hourly_adds = hourly_adds.agg(F.count_distinct("event_id").alias("adds"))
    return hourly_adds.groupBy("user_id").agg(F.max("adds").alias("peak_hourly_adds"))


def _count_suspicious_fields(profiles: DataFrame, as_of: date) -> DataFrame:
    validity_checks = [F.trim(name) != "" for name in PROFILE_FIELDS if name != "dob"]
    validity_checks.append(age_years(as_of).between(0, MAX_PLAUSIBLE_AGE))
    invalid_count = sum(F.when(check, 0).otherwise(1) for check in validity_checks)
    return profiles.select("user_id", invalid_count.alias("odd_field_count"))


def compute_account_signals(
    graph: Graph, events: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compute raw signal counts for each user with a listed friend, an add event or a profile."""
    signals = reciprocity_and_mutual_counts(graph)
    for signal_df in (
        _peak_hourly_adds(events),
        _count_suspicious_fields(profiles, as_of),
    ):
        signals = signals.join(signal_df, "user_id", "full")
    return signals.fillna({"odd_field_count": len(PROFILE_FIELDS)}).fillna(0)


def _signal_scores() -> dict[str, Column]:
    def bucketize_ratio(suspicious: Column, total: Column) -> Column:
        return F.floor(_RATIO_SCORE_SCALE * suspicious / (total + _RATIO_SMOOTHING))

    listed, reciprocated, peak_adds = (
        F.col(name) for name in ("listed_count", "returned_count", "peak_hourly_adds")
    )
    return {
        "unreturned_links": bucketize_ratio(listed - reciprocated, listed),
        "no_mutual_friends": bucketize_ratio(
            listed - F.col("with_mutual_count"), listed
        ),
        "burst_of_adds": bucketize_ratio(peak_adds, peak_adds + reciprocated),
        "odd_profile": F.col("odd_field_count").cast("bigint"),
    }


def score_accounts(
    graph: Graph, events: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return ``compute_account_signals`` with a non-negative ``fake_score`` and ``main_reason``.

    The ``main_reason`` is the signal that contributes most to the score, or null if the score is 0.
    """
    signals = materialize(compute_account_signals(graph, events, profiles, as_of))
    buckets = _signal_scores()
    bucketed = signals.select(
        F.posexplode(F.array(*buckets.values())).alias("sign", "grade")
    )
    signal_window = Window.partitionBy("sign")
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(F.desc("grade"))
    )
    # Safe to collect: the model has one row per bucket and at most 20 buckets per signal.
    model = (
        bucketed.groupBy("sign", "grade")
        .count()
        .withColumn("surprise", F.log(inverse_tail_prob))
        .collect()
    )
    surprisal_lookup = {(row.sign, row.grade): row.surprise for row in model}

    surprisals = {}
    for signal_index, (reason, bucket) in enumerate(buckets.items()):
        surprisal_by_bucket = [
            surprisal_lookup.get((signal_index, i), 0.0)
            for i in range(_RATIO_SCORE_SCALE)
        ]
        surprisals[reason] = F.lit(surprisal_by_bucket)[bucket]
    score = sum(surprisals.values())
    contributions = [
        F.struct(surprisal, F.lit(reason).alias("reason"))
        for reason, surprisal in surprisals.items()
    ]
    main_reason = F.when(score > 0, F.greatest(*contributions)["reason"])
    return signals.withColumns({"fake_score": score, "main_reason": main_reason})
