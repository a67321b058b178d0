"""Tests for the physical plan properties that jobs rely on at scale."""

import re

from kithgraph import Graph
from kithgraph.operators.edges import filter_by_user_ids
from kithgraph.plans import ages, mutual, reports
from kithgraph.sources.dataset import Dataset
from tests.support import on_every_write, physical_plan


def _capture_query_plans(job, spark, data_dir):
    """Return the concatenated physical plans of a job's writes, followed by its result's plan."""
    plans = []
    with on_every_write(lambda df: plans.append(physical_plan(df))):
        plans.append(physical_plan(job(spark, data_dir)))
    return "".join(plans)


def test_top_k_and_bottom_k_avoid_global_sort(spark, small_dir):
    for job in (mutual.top_mutual_pairs, ages.lowest_friend_age):
        plans = _capture_query_plans(job, spark, small_dir)
        assert "TakeOrderedAndProject" in plans
        assert "rangepartitioning" not in plans


def test_same_state_filter_is_applied_before_intersection(spark, small_dir):
    plans = _capture_query_plans(mutual.top_mutual_pairs_per_state, spark, small_dir)
    assert plans.rindex("state_b") < plans.index("array_intersect")


def test_ranking_text_and_positions_reuse_one_cached_sort(spark, small_dir):
    plans = _capture_query_plans(reports.friend_age_ranking_report, spark, small_dir)
    assert plans.count("InMemoryTableScan") == 2


def test_per_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = physical_plan(ages.lowest_friend_age_per_state(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan)


def test_full_ranking_is_sorted_in_parallel(spark, small_dir):
    plan = physical_plan(ages.friend_age_ranking(spark, small_dir))
    assert "rangepartitioning" in plan
    assert "SinglePartition" not in plan


def test_scans_prune_unused_columns(spark, small_dir):
    plans = _capture_query_plans(ages.average_friend_age, spark, small_dir)
    assert set(re.findall(r"\w\.parquet.*ReadSchema: struct<(.*)>", plans)) == {
        "user_id:bigint,friend_id:bigint",
        "user_id:bigint,dob:date",
    }


def test_user_id_filter_is_pushed_down_to_scan(spark, small_dir):
    graph = Graph.from_lists(Dataset(spark, small_dir)["friend_lists"])
    assert "In(user_id, [1,2])" in physical_plan(
        filter_by_user_ids(graph.edges, [1, 2])
    )
