"""Each panel job equals its reference SQL, on the small tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from support import assert_same_rows, duck

from churnscope.operators.features import impute_premium
from churnscope.plans import panel_jobs, panel_sql
from churnscope.schema import ENTITY, PERIOD, ROW_ID

NAMES = sorted(panel_sql.ORACLES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    expected = duck(data_dir).execute(panel_sql.ORACLES[name]).df()
    got = getattr(panel_jobs, name)(spark, data_dir).toPandas()
    assert_same_rows(got, expected)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_premiums_are_imputed_without_dealing_rows_out_by_cluster(spark, capsys):
    rows = [("a", 0, 1, 0.0, 1), ("a", 1, 2, 5.0, 1), ("b", 0, 3, 8.0, 1), ("c", 0, 4, 7.0, None)]
    panel = spark.createDataFrame(rows, f"{ENTITY} string, {PERIOD} int, {ROW_ID} long, total_premium double, cluster int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a panel of unknown or large size
    try:
        imputed = impute_premium(panel, panel)
        assert "SortMergeJoin [cluster" not in _plan(imputed, capsys)
        assert {r[ROW_ID]: r["total_premium"] for r in imputed.collect()} == {1: 8.0, 2: 5.0, 3: 8.0, 4: 7.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
