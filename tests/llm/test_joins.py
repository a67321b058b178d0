"""Test the joins that attach results to documents against plain Spark joins."""

from collections import Counter

import pytest

from kithgraph.llm.joins import lookup


@pytest.mark.parametrize("key_type", ["BIGINT", "STRING"])
def test_lookup_with_skewed_and_null_keys_matches_plain_join(spark, at_scale, key_type):
    key_expr = f"CASE WHEN id % 3 = 0 THEN {-(2**63)}L WHEN id % 7 > 0 THEN id % 50 END"
    df = spark.range(600).selectExpr("id", f"CAST({key_expr} AS {key_type}) AS key")
    lookup_df = df.filter("id < 30").groupBy("key").max("id").toDF("key", "value")
    expected = Counter(df.join(lookup_df, "key", "left").collect())
    assert Counter(lookup(df, lookup_df, "key", "left").collect()) == expected
