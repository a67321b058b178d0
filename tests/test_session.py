"""Tests for releasing the Spark session resources held by completed jobs."""

from pyspark.sql import functions as F

from kithgraph.session import trigger_context_cleanup
from tests.support import rows_of


def test_referenced_dataframe_remains_readable_after_context_cleanup(spark):
    counts_df = spark.range(100).groupBy((F.col("id") % 4).alias("id")).count()
    joined_df = counts_df.join(F.broadcast(spark.range(2)), "id")
    rows_before = rows_of(joined_df)
    trigger_context_cleanup(spark)
    assert rows_of(joined_df) == rows_before == [(0, 25), (1, 25)]
