"""Expected values written by hand for cases that once went wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.functions.scalar import shorten_postcode
from churnscope.operators import metrics
from churnscope.operators.features import one_hot_categories


def test_postcodes_that_only_java_reads_as_numbers_are_unparsable(spark):
    rows = [("2045", 20), ("\t2045 ", 20), ("2045D", 0), ("2045f", 0), ("'2045'", 0), ("NaN", 0), (None, 0)]
    df = spark.createDataFrame(rows, "p string, expected long")
    assert all(r["found"] == r["expected"] for r in df.withColumn("found", shorten_postcode(F.col("p"))).collect())


def test_dummy_columns_stay_when_a_level_is_absent(spark):
    df = spark.createDataFrame([(1, "diesel", None)], "line_nr long, fuel_type string, sales_channel string")
    row = one_hot_categories(df).first().asDict()
    assert row == {
        "line_nr": 1, "fuel_type_benzine": 0, "fuel_type_diesel": 1, "fuel_type_electro": 0, "fuel_type_gas": 0,
        "fuel_type_hybride": 0, "sales_channel_Online": 0, "sales_channel_Comparer": 0,
    }


def test_auc_is_null_where_censoring_leaves_no_weight(spark):
    people = [(True, 1.0, 0.9), (True, 3.0, 0.4), (False, 4.0, 0.5), (False, 5.0, 0.1)]
    rows = [(*p, t) for p in people for t in (1.6, 3.2)]
    grid = spark.createDataFrame(rows, "event boolean, time double, risk double, t double")
    got = {r["t"]: r["auc"] for r in metrics.dynamic_auc(grid, [(1.0, 0.5), (3.0, 0.0)], [(1.0, 0.75), (3.0, 0.5)]).collect()}
    assert got[1.6] == pytest.approx(1.0) and got[3.2] is None
