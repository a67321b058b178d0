"""Tests for the column expressions that handle ids, dates, ages and number formatting."""

from datetime import date

from pyspark.sql import functions as F

from kithgraph.functions import dates, hashing, text
from tests.support import at, create_df


def _evaluate(spark, expression, inputs, data_type="STRING"):
    df = create_df(spark, list(enumerate(inputs)), f"place BIGINT, value {data_type}")
    results = df.select("place", expression(F.col("value"))).collect()
    return dict(zip(inputs, (result for _, result in sorted(results))))


def test_parse_id_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "-",
        "1-",
        "--1",
        " 7",
        "7\x00",
        "3.0",
        "1e3",
        "0x1",
        "٣",
        str(2**63),
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert _evaluate(spark, text.parse_id, list(expected)) == expected


def test_parse_birth_date_rolls_over_and_ignores_trailing_text(spark):
    expected = {
        "1/5/1990": date(1990, 1, 5),
        "  01/05/1990 0:00": date(1990, 1, 5),
        "02/30/1990": date(1990, 3, 2),
        "13/1/1990": date(1991, 1, 1),
        "0/0/1990": date(1989, 11, 30),
        "10/10/1582": date(1582, 10, 10),
        "1/5/90": date(90, 1, 5),
        "13/1/0": date(1, 1, 1),
        "1/0/1": None,
        "12/32/9999": None,
        "123/1/1990": None,
        "1990-01-05": None,
        "": None,
    }
    assert _evaluate(spark, dates.parse_birth_date, list(expected)) == expected


def test_average_age_truncates_sum_toward_zero(spark):
    expected = {
        int(51.2 * 365): 25.5,
        364: 0.0,
        -364: 0.0,
        -729: -0.5,
        365 * 10**15: 5e14,
    }

    def average_of_two(total_days):
        return dates.average_age(total_days, F.lit(2))

    assert _evaluate(spark, average_of_two, list(expected), "BIGINT") == expected


def test_four_decimals_matches_python_float_formatting(spark):
    counts = [1, 3, 32, 160, 4000, 20000, 30000, 60000]
    values = sorted(
        {years / count for count in counts for years in [*range(-300, 5000), 10**9]}
    )
    formatted = _evaluate(spark, text.four_decimals, values, "DOUBLE")
    assert formatted == {value: f"{value:.4f}" for value in values}


def test_utc_day_changes_at_midnight_including_before_epoch(spark):
    timestamps = [
        at(),
        at(microseconds=-1),
        at(days=-20000, microseconds=-1),
        at(hours=23),
    ]
    days = _evaluate(spark, dates.utc_day, timestamps, "TIMESTAMP")
    assert days == {timestamp: timestamp.date() for timestamp in timestamps}


def test_uniform_hash_is_evenly_distributed_over_unit_interval(spark):
    bucket_counts = (
        spark.range(20000)
        .groupBy(F.floor(hashing.uniform("id") * 10))
        .count()
        .collect()
    )
    assert sorted(bucket for bucket, _ in bucket_counts) == list(range(10))
    assert all(1800 < count < 2200 for _, count in bucket_counts)
