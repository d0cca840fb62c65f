"""Contracts refuse bad order facts; loads quarantine rows that break the declared schema."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.operators.contracts import ContractViolation, contract_violations, enforce_contract
from martforge.plans.models import ShopModels
from martforge.schemas import FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED
from tests import sample
from tests.sample import T


def _fct(spark):
    return ShopModels(spark, None, tables=sample.frames(spark)).fct_orders


def test_conforming_fact_has_no_violations(spark):
    assert contract_violations(_fct(spark), FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED).count() == 0


def test_missing_extra_retyped_and_null_are_reported(spark):
    bad = (
        _fct(spark)
        .drop("line_count")
        .withColumn("extra", F.lit(1))
        .withColumn("paid_amount", F.col("paid_amount").cast("double"))
        .withColumn("order_id", F.when(F.col("order_id") == 201, None).otherwise(F.col("order_id")))
    )
    got = sorted(tuple(r) for r in contract_violations(bad, FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED).collect())
    assert got == [("extra", "extra", 0), ("line_count", "missing", 0), ("order_id", "null", 1),
                   ("paid_amount", "type", 0)]
    with pytest.raises(ContractViolation):
        enforce_contract(bad, FCT_ORDERS_CONTRACT, FCT_ORDERS_REQUIRED)


def test_freshness_grades_at_the_edges(spark):
    from martforge.operators.quality import source_freshness

    as_of = dt.datetime(2026, 1, 3)
    ages = {"a": 24 * 3600, "b": 24 * 3600 + 1, "c": 72 * 3600, "d": 72 * 3600 + 1}
    tables = {
        name: spark.createDataFrame([(as_of - dt.timedelta(seconds=s),)], "_loaded_at timestamp_ntz")
        for name, s in ages.items()
    }
    tables["e"] = spark.createDataFrame([], "_loaded_at timestamp_ntz")
    got = {r.table_name: (r.age_seconds, r.status) for r in source_freshness(spark, tables, as_of).collect()}
    assert got == {"a": (86400, "pass"), "b": (86401, "warn"), "c": (259200, "warn"), "d": (259201, "error"),
                   "e": (None, "error")}
