"""Approximate metrics based on sketches and sampling, for queries too costly to compute exactly.

All randomness is derived from the ids, so results are deterministic for a given input.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.hashing import shuffled, uniform
from kithgraph.functions.text import has_known_state
from kithgraph.operators.edges import LINK_COLUMNS, PAIR_COLUMNS
from kithgraph.operators.graph import Graph
from kithgraph.operators.ordering import top_per_group
from kithgraph.operators.propagation import MAX_STEPS_PER_PLAN, MessagePassing, own
from kithgraph.sources.scratch import materialize, materialize_with_metrics

# Log2 of the HyperLogLog bucket counts; the standard errors are 1.6% and 0.8%.
_REACH_SKETCH_BITS = 12
_AUDIENCE_SKETCH_BITS = 14
# Skip the sketch when the bounds are within this ratio: their midpoint is accurate to 4%.
_TIGHT_BOUNDS_RATIO = 1.08
_WORD_BITS = 63


def _reach_bounds(graph: Graph) -> DataFrame:
    """Return each user's ``friend_count`` and two-hop reach bounds, ``fewest`` and ``most``."""
    friend_degrees = graph.degrees.withColumnRenamed("friend_count", "theirs")
    per_user = graph.attach(graph.ties, friend_degrees, "friend_id").groupBy("user_id")
    return materialize(
        per_user.agg(
            F.count("*").alias("friend_count"),
            F.greatest(F.max("theirs"), F.count("*")).alias("fewest"),
            F.sum("theirs").alias("most"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return the sketch's distinct count estimate. The self-union makes it row-order independent."""
    return F.zeroifnull(F.hll_sketch_estimate(F.hll_union(sketch, sketch)))


def two_hop_reach(graph: Graph) -> DataFrame:
    """Estimate the number of distinct friends and friends of friends for each user.

    When one friend's degree dominates the rest, the degrees alone give tight bounds. This covers
    most friends of a hub, so the hub's large sketch is rarely replicated. The remaining users are
    estimated by merging HyperLogLog sketches of their friends' neighborhoods.
    """
    bounds = _reach_bounds(graph)
    users_to_sketch = bounds.filter(
        F.col("most") > F.col("fewest") * _TIGHT_BOUNDS_RATIO
    ).select("user_id")
    self_loops = bounds.select("user_id", F.col("user_id").alias("friend_id"))
    neighborhoods = graph.ties.unionByName(self_loops).groupBy("user_id")
    sketches = neighborhoods.agg(
        F.hll_sketch_agg("friend_id", _REACH_SKETCH_BITS).alias("sketch")
    )
    edges_to_sketch = graph.attach(graph.ties, users_to_sketch, how="left_semi")
    friend_sketches = graph.attach(edges_to_sketch, sketches, "friend_id").groupBy(
        "user_id"
    )
    hll_estimates = friend_sketches.agg(
        (_estimate_distinct_count(F.hll_union_agg("sketch")) - 1).alias("sketched")
    )

    raw_estimate = F.coalesce(
        "sketched", F.shiftright(F.col("fewest") + F.col("most"), 1)
    )
    estimate = F.least(F.greatest(raw_estimate, "fewest"), "most").alias(
        "reach_estimate"
    )
    return bounds.join(hll_estimates, "user_id", "left").select(
        "user_id", "friend_count", estimate
    )


def _sample_sources(graph: Graph, source_count: int) -> tuple[DataFrame, float]:
    """Sample one to two times ``source_count`` users, each with a unique ``bit`` in a ``word``.

    The sampling probability is half uniform and half proportional to two-hop reach, so that a
    small but well-connected part of the network is not missed. ``weight``, the number of users a
    source represents, is rounded down to a power of two to limit the number of distinct weights.

    Also returns the coverage: the fraction of the network that the weighted sources represent.
    It is close to 1, and dividing an estimate by it corrects for variance in the sample size.
    """
    bounds = _reach_bounds(graph)
    reach = F.col("most").cast("double")
    user_count, total_reach = bounds.agg(F.count("*"), F.sum(reach)).first()
    probability = (1 / user_count + reach / total_reach) * (source_count / 2)
    weight = F.pow(F.lit(2), F.greatest(F.floor(-F.log2(probability)), F.lit(0)))
    sampled = bounds.withColumn("weight", weight).filter(
        uniform("user_id") * F.col("weight") < 1
    )
    source_index = F.row_number().over(Window.orderBy("weight", "user_id")) - 1
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), source_index % _WORD_BITS
    )
    word = F.concat(F.lit("word_"), F.floor(source_index / _WORD_BITS))
    sources, metrics = materialize_with_metrics(
        sampled.withColumns({"word": word, "bit": bit}),
        users=F.sum("weight"),
        reach=F.sum(F.col("weight") * reach),
    )
    return sources, (metrics["users"] / user_count + metrics["reach"] / total_reach) / 2


def _estimate_pair_counts(
    graph: Graph, source_count: int, max_hops: int
) -> list[float]:
    """Estimate the number of pairs within each distance from two hops to ``max_hops``."""
    sources, coverage = _sample_sources(graph, source_count)
    # Safe to collect: only a few dozen rows, one per bitset word and weight.
    groups = sorted(sources.groupBy("word", "weight").agg(F.bit_or("bit")).collect())
    terms = [
        f"bit_count({word} & {mask}L) * {weight}D" for word, weight, mask in groups
    ]
    weighted_source_count = F.expr(" + ".join(terms))
    self_pair_count = sum(mask.bit_count() * weight for _, weight, mask in groups)

    words = sorted({group.word for group in groups})
    bitset_aggs = [F.bit_or(word).alias(word) for word in words]
    initial_bits = [f"IF(word = '{word}', bit, 0) AS {word}" for word in words]
    propagation = MessagePassing(graph.confirmed_lists)
    count_columns = []
    state = propagation.step(sources.selectExpr("user_id", *initial_bits), *bitset_aggs)
    for hops in range(2, max_hops + 1):
        state = propagation.step(state, *bitset_aggs, *map(own, count_columns))
        count_columns.append(f"within_{hops}")
        state = state.withColumn(count_columns[-1], weighted_source_count)
        if hops % MAX_STEPS_PER_PLAN == 0:
            state = materialize(state)
    totals = state.agg(
        *(F.sum(F.col(name).cast("decimal(28)")) for name in count_columns)
    ).first()
    return [(float(total) - self_pair_count) / 2 / coverage for total in totals]


def estimate_pairs_within_hops(
    graph: Graph, max_hops: int = 6, source_count: int = 800
) -> DataFrame:
    """Estimate the number of user pairs within each distance from one hop to ``max_hops``.

    Runs a multi-source breadth-first search from a weighted sample of users: each source is one
    bit, and each step ORs the bitsets of a user's friends. Rows stay near 150 bytes on any graph.
    The one-hop count is exact, as are all counts if the sample includes every user.
    """
    counts = [float(graph.friendships.count())] * max_hops
    if counts[0] and max_hops > 1:
        counts[1:] = _estimate_pair_counts(graph, source_count, max_hops)
    monotonic_counts = F.lit(list(accumulate(counts, max)))
    hops = F.col("id").cast("int")
    return graph.spark.range(1, max_hops + 1, numPartitions=1).select(
        hops.alias("hops"), F.element_at(monotonic_counts, hops).alias("pair_estimate")
    )


def estimate_state_audience(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Estimate the distinct users listed by each state's residents, in total and out of state."""
    residents = profiles.filter(has_known_state()).select("user_id", "state")
    friend_states = residents.withColumnRenamed("state", "friend_state")
    edges_with_states = graph.attach(
        graph.attach(graph.edges, residents), friend_states, "friend_id", "left"
    )
    out_of_state_id = F.when(
        ~F.col("friend_state").eqNullSafe(F.col("state")), F.col("friend_id")
    )
    total_count = _estimate_distinct_count(
        F.hll_sketch_agg("friend_id", _AUDIENCE_SKETCH_BITS)
    )
    out_of_state_count = _estimate_distinct_count(
        F.hll_sketch_agg(out_of_state_id, _AUDIENCE_SKETCH_BITS)
    )
    return edges_with_states.groupBy("state").agg(
        total_count.alias("audience_estimate"),
        F.least(out_of_state_count, total_count).alias("outside_estimate"),
    )


def find_most_requested_users(
    requests: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the users who account for more than ``min_share`` of all mentions in ``requests``.

    A frequent-items pass yields at most ``2 / min_share`` candidates, with no false negatives.
    A second scan counts only those, so the long tail of rarely mentioned users is never shuffled.
    """
    mentioned_id = F.explode(F.array_distinct(F.array(*PAIR_COLUMNS))).alias("user_id")
    mentions = requests.select(mentioned_id).dropna()
    candidates = mentions.freqItems(["user_id"], min_share / 2).first()[0]
    candidate_id = F.when(F.col("user_id").isin(candidates), F.col("user_id")).alias(
        "user_id"
    )
    counts = mentions.groupBy(candidate_id).agg(F.count("*").alias("mention_estimate"))
    total = F.sum("mention_estimate").over(Window.partitionBy())
    return counts.withColumn("total_mentions", total).filter(
        F.col("user_id").isNotNull()
        & (F.col("mention_estimate") > F.col("total_mentions") * min_share)
    )


def sample_friends(graph: Graph, k: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to ``k`` ids uniformly per friend list; ``weight`` is the inverse sampling rate."""
    links = materialize(graph.links)
    sampled = top_per_group(
        links, "user_id", [shuffled(*LINK_COLUMNS, seed=seed), "friend_id"], k
    )
    list_sizes = links.groupBy("user_id").agg(F.count("*").alias("friend_count"))
    weight = (F.col("friend_count") / F.least("friend_count", F.lit(k))).alias("weight")
    return sampled.join(list_sizes, "user_id").select(
        *LINK_COLUMNS, "friend_count", weight
    )
