"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kithgraph.llm import jobs
from kithgraph.llm.chosen_path import ChosenPath
from kithgraph.llm.jaccard_join import JaccardJoin
from tests.brute_force import shortest_chains
from tests.llm.support import documents, replace_words, prose
from tests.support import read_rows, rows_of


def _shingles(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def _links(sets):
    inverted_index = defaultdict(list)
    for set_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(set_id)
    overlaps = Counter(
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    )
    scores = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def _expected_classes(rows):
    """Return the expected ``doc_id, class_id, n_links, class_size`` for rows with distinct ids."""
    adjacency = defaultdict(set)
    for a, b in _links([_shingles(text) for _, text in rows]):
        adjacency[rows[a][0]].add(rows[b][0])
        adjacency[rows[b][0]].add(rows[a][0])
    components = {i: shortest_chains(adjacency, i)[0] for i, _ in rows}
    return sorted(
        (i, min(members), len(adjacency[i]), len(members))
        for i, members in components.items()
    )


def _collect_classes(classes_df):
    return rows_of(classes_df.select("doc_id", "class_id", "n_links", "class_size"))


def test_clusters_chains_and_shared_passages_match_brute_force(spark, at_scale):
    words = prose(1, 1200).split()
    passage = prose(2, 50)
    texts = [replace_words(prose(0, 200), seed, 1 + seed % 4) for seed in range(70)] * 2
    texts += [" ".join(words[start : start + 150]) for start in range(0, 400, 10)]
    texts += [f"{passage} {prose(seed, 40)}" for seed in range(10, 130)]
    rows = list(enumerate(texts))
    search = ChosenPath(recall=0.999, bucket_limit=24)
    join = JaccardJoin(documents(spark, rows), search, block_size=8)
    assert _collect_classes(join.classes()) == _expected_classes(rows)
    similarities = [row.similarity for row in join.pairs().collect()]
    assert sorted(similarities) == sorted(
        _links(list(set(map(_shingles, texts)))).values()
    )


def test_pairs_exactly_at_threshold_meet_target_recall(spark):
    at_threshold = [(prose(seed, 44), prose(seed, 54)) for seed in range(1000)]
    below_threshold = [(prose(seed, 44), prose(seed, 55)) for seed in range(1000, 1200)]
    texts = [text for pair in at_threshold + below_threshold for text in pair]
    link_counts = [
        row[2]
        for row in _collect_classes(
            JaccardJoin(documents(spark, enumerate(texts))).classes()
        )
    ]
    assert sum(link_counts[:2000]) >= 0.98 * 2000
    assert (max(link_counts), sum(link_counts[2000:])) == (1, 0)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark):
    """Comparing these 20,000 pages from one template would take 200 million comparisons."""
    template = prose(0, 60)
    pages_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    join = JaccardJoin(pages_df)
    summary_df = join.classes().groupBy("class_id", "n_links").count()
    assert rows_of(summary_df) == [(0, 19_999, 20_000)]
    assert join._tiles(within_cores=False).isEmpty()


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = prose(0, 400_000)
    rows = [
        (None, "alone without an id"),
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
    ]
    rows += [
        (4, "A  b"),
        (5, "b a"),
        (5, "b a"),
        (6, long_text),
        (7, replace_words(long_text, 0, 500)),
    ]
    rows += [(8, long_text[:900_000] + prose(1, 200_000))]
    docs_df = documents(spark, rows)
    join = JaccardJoin(docs_df)
    assert _collect_classes(join.classes()) == [
        (None, None, 0, 1),
        (None, 4, 1, 2),
        *[(i, 1, 2, 3) for i in (1, 2, 3)],
        *[
            (i, class_id, 1, 2)
            for i, class_id in [(4, 4), (5, 5), (5, 5), (6, 6), (7, 6)]
        ],
        (8, 8, 0, 1),
    ]
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        rows[index] for index in (0, 2, 5, 6, 8, 10)
    ]


def test_empty_input_has_no_classes(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_deeper_recursion_requires_more_runs():
    search = ChosenPath()
    assert search.recall_after([9] * 8) < search.recall <= search.recall_after([3] * 8)
    with pytest.raises(ValueError, match="threshold"):
        ChosenPath(threshold=0)


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    actual = rows_of(jobs.near_duplicate_classes(spark, medium_dir))
    assert actual == [row[:3] for row in _expected_classes(rows)]
