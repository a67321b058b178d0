"""Logistic regression model that predicts whether a friend suggestion will be accepted."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import DAYS_PER_YEAR
from kithgraph.operators.frames import union_by_name
from kithgraph.operators.graph import Graph
from kithgraph.operators.lookups import PairLookups
from kithgraph.operators.suggestions import compute_link_scores
from kithgraph.sources.scratch import materialize

_ID_COLUMNS = ["suggestion_id", "user_id", "candidate_id"]
_DEFAULT_PROBABILITY = 0.5


def _field_matches(field: str) -> Column:
    return (F.col(f"{field}_a") == F.col(f"{field}_b")) & (F.col(f"{field}_a") != "")


def _build_features() -> Column:
    """Build a pair's mutual friend, degree, location and age gap features, filling nulls with 0."""
    degree_cols = ["friend_count_a", "friend_count_b"]
    age_gap = F.abs(F.datediff("dob_a", "dob_b")) / DAYS_PER_YEAR
    features = [
        F.log1p("common_count"),
        F.log1p("adamic_adar"),
        F.col("jaccard"),
        F.log1p(F.least(*degree_cols)),
        F.log1p(F.greatest(*degree_cols)),
        _field_matches("state"),
        _field_matches("state") & _field_matches("city"),
        F.log1p(age_gap),
        age_gap.isNull(),
    ]
    return F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))


def _build_examples(
    graph: Graph, profiles: DataFrame, suggestions: DataFrame
) -> DataFrame:
    lookups = PairLookups(suggestions, "user_id", "candidate_id")
    graph = lookups.prepare(graph)
    user_attrs = profiles.select("user_id", "state", "city", "dob")
    enriched_pairs = graph.attach_both(
        compute_link_scores(graph, lookups.pairs), user_attrs, "left"
    )
    examples = union_by_name(lookups.with_answers(enriched_pairs), lookups.invalid)
    return materialize(
        examples.select(
            *_ID_COLUMNS, "shown_at", "accepted", _build_features().alias("features")
        )
    )


def _fit_acceptance_model(training: DataFrame) -> Column:
    """Fit the model and return the acceptance probability as an expression over ``features``."""
    total_count, accepted_count = training.agg(
        F.count("*"), F.count_if("accepted")
    ).first()
    if accepted_count in (0, total_count):
        return F.lit((accepted_count + _DEFAULT_PROBABILITY) / (total_count + 1))
    labeled = training.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("accepted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labeled)
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = (
        sum(F.col("features")[index] * weight for index, weight in weights)
        + model.intercept
    )
    return 1 / (1 + F.exp(-margin))


def predict_acceptance(
    graph: Graph, profiles: DataFrame, suggestions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the acceptance ``probability`` of each suggestion shown at or after ``cutoff``.

    The model trains only on responses to suggestions shown before ``cutoff``. If these do not
    include both classes, every prediction falls back to their smoothed acceptance rate.
    """
    examples = _build_examples(graph, profiles, suggestions)
    is_before_cutoff = F.col("shown_at") < F.lit(cutoff)
    training = examples.filter(is_before_cutoff & F.col("accepted").isNotNull())
    return examples.filter(~is_before_cutoff).select(
        *_ID_COLUMNS, _fit_acceptance_model(training).alias("probability")
    )
