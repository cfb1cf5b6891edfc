"""Model scores side by side, and feature values shuffled for importance, on rows built for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from churnscope.plans.forest_jobs import shuffled_copies
from churnscope.schema import ENTITY
from churnscope.session import published_path


def test_shuffling_moves_every_value_of_one_feature_and_no_other(spark):
    n, repeats = 101, 3
    rows = [(f"k{i}", i % 2 == 0, float(i % 5), i, 1000 + i) for i in range(n)]
    binned = spark.createDataFrame(rows, f"{ENTITY} string, event boolean, time double, _b0 int, _b1 int")
    copies = shuffled_copies(binned, ["x", "y"], repeats, 7).collect()
    assert Counter((r["feature"], r["repeat"]) for r in copies) == {(f, r): n for f in "xy" for r in range(repeats)}
    for feature, moved, still in (("x", "_b0", "_b1"), ("y", "_b1", "_b0")):
        own = {k: dict(zip(("_b0", "_b1"), b)) for k, _, _, *b in rows}
        orders = set()
        for repeat in range(repeats):
            some = {r[ENTITY]: r for r in copies if r["feature"] == feature and r["repeat"] == repeat}
            assert sorted(r[moved] for r in some.values()) == sorted(v[moved] for v in own.values())
            assert all(r[still] == own[k][still] and r[moved] != own[k][moved] for k, r in some.items())
            orders.add(tuple(some[k][moved] for k in sorted(some)))
        assert len(orders) > 1


def test_shuffling_a_single_row_or_none_keeps_it(spark):
    schema = f"{ENTITY} string, event boolean, time double, _b0 int"
    assert [r["_b0"] for r in shuffled_copies(spark.createDataFrame([("k", True, 1.0, 5)], schema), ["x"], 2, 7).collect()] == [5, 5]
    assert shuffled_copies(spark.createDataFrame([], schema), ["x"], 2, 7).count() == 0


def test_data_sets_of_one_name_have_their_own_tables(spark):
    assert published_path(spark, "/one/data", "labels") != published_path(spark, "/two/data", "labels")
    assert published_path(spark, "/one/data", "labels") == published_path(spark, "/one/data/", "labels")
