"""Running totals: one group that holds most rows, null groups, and plans without a join on the group alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnscope.functions.ordered import running_totals


@pytest.mark.parametrize("groups", [["g"], []])
def test_running_totals_match_pandas(spark, groups):
    rng = np.random.default_rng(2)
    n = 4000
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], n, p=[0.9, 0.07, 0.03]), "x": rng.permutation(n).astype(float), "v": rng.integers(0, 9, n)})
    rows = [(None if g == "c" else g, x, v) for g, x, v in pdf.itertuples(index=False)]
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = running_totals(spark.createDataFrame(rows, "g string, x double, v long"), groups, ["x"], ["v"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = out.toPandas().sort_values("x")["v_cum"].tolist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    ordered = pdf.sort_values("x")
    assert got == (ordered.groupby("g")["v"].cumsum() if groups else ordered["v"].cumsum()).tolist()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan and "_range" in plan
