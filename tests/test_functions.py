"""Column expressions: exact money, space-only trimming, masking, weekdays."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge.functions import (
    cents_to_dollars,
    clean_lower,
    divide_half_away,
    iso_day_of_week,
    mask_email,
    trim_spaces,
)


def _half_away(cents: int, count: int, scale: int) -> Decimal:
    exact = Decimal(cents) / Decimal(100) / Decimal(count)
    magnitude = abs(exact).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return magnitude if exact >= 0 else -magnitude


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)), min_size=200, max_size=400
    )
)
def test_divide_half_away_is_exact(spark, cases):
    df = spark.createDataFrame([(c, n) for c, n in cases], "cents bigint, n bigint")
    amount = cents_to_dollars("cents")
    got = df.select("cents", "n", divide_half_away(amount, F.col("n"), 6).alias("q")).collect()
    for r in got:
        assert r.q == _half_away(r.cents, r.n, 6), (r.cents, r.n, r.q)


def test_divide_half_away_ties_and_zero(spark):
    df = spark.createDataFrame(
        [(1, 2), (-1, 2), (5, 1000000), (-5, 1000000), (100, 0), (None, 3)], "cents bigint, n bigint"
    )
    got = [r.q for r in df.select(divide_half_away(cents_to_dollars("cents"), F.col("n"), 6).alias("q")).collect()]
    assert got == [Decimal("0.005000"), Decimal("-0.005000"), Decimal("0.000000"), Decimal("0.000000"), None, None]
    two = df.select(divide_half_away(cents_to_dollars("cents"), F.col("n"), 2).alias("q")).first().q
    assert two == Decimal("0.01")


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(12345,), (-5,), (0,), (None,)], "c bigint")
    got = [r.d for r in df.select(cents_to_dollars("c").alias("d")).collect()]
    assert got == [Decimal("123.45"), Decimal("-0.05"), Decimal("0.00"), None]
    one_place = df.select(cents_to_dollars("c", 1).alias("d")).first().d
    assert one_place == Decimal("123.50")


def test_trimming_removes_spaces_only(spark):
    df = spark.createDataFrame([("  Paid  ",), ("paid\t",), (" paid",), (None,)], "s string")
    got = [r.s for r in df.select(clean_lower("s").alias("s")).collect()]
    assert got == ["paid", "paid\t", " paid", None]
    assert df.select(trim_spaces(F.lit(" a b ")).alias("t")).first().t == "a b"


def test_mask_email(spark):
    # Made-up addresses.
    df = spark.createDataFrame(
        [("jane.doe@example.com",), ("a@b@example.org",), ("no-at-sign",), (None,), ("x@y",)], "e string"
    )
    got = [r.m for r in df.select(mask_email("e").alias("m")).collect()]
    assert got == ["j***@example.com", "a***@example.org", "***", None, "x***@y"]


def test_iso_day_of_week(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 5) + dt.timedelta(days=i),) for i in range(7)], "d date")
    assert [r.w for r in df.select(iso_day_of_week("d").alias("w")).collect()] == [1, 2, 3, 4, 5, 6, 7]


def test_session_settings():
    from pyspark.sql import SparkSession

    from martforge.session import RECOMMENDED_CONF, configure, shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 8
    assert shuffle_partitions_for(10 * (256 << 20) + 1, 8) == 11
    builder = configure(SparkSession.builder, shuffle_partitions=16)
    options = builder._options
    assert all(options[k] == v for k, v in RECOMMENDED_CONF.items())
    assert options["spark.sql.shuffle.partitions"] == "16"
