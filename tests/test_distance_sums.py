"""Sums of distances to every cluster, from which silhouettes follow, against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.operators import pairwise as pw
from churnscope.schema import ENTITY


@pytest.mark.parametrize("block_rows", [None, 40])
def test_all_runs_share_one_line_for_each_row(spark, block_rows):
    rng = np.random.default_rng(5)
    points, labels = rng.normal(100, 20, (150, 2)), np.column_stack([rng.integers(-1, 3, 150), rng.integers(0, 2, 150)])
    points[7] = points[8]
    rows = [(f"k{i:03d}", *map(float, p), *map(int, own)) for i, (p, own) in enumerate(zip(points, labels))]
    frame = spark.createDataFrame(rows, f"{ENTITY} string, x double, y double, a int, b int")
    sums, clusters = pw.cluster_distance_sums(frame, ["x", "y"], ["a", "b"], block_rows)
    found = sums.orderBy(ENTITY).toPandas()
    assert found[ENTITY].tolist() == [r[0] for r in rows] and found[["a", "b"]].to_numpy().tolist() == labels.tolist()
    assert [c[:2] for c in clusters] == [("a", -1), ("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 1)]
    distance = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    for i, (run, label, n) in enumerate(clusters):
        members = labels[:, "ab".index(run)] == label
        assert n == members.sum()
        assert found[f"_sum_{i}"].to_numpy() == pytest.approx(distance[:, members].sum(axis=1), abs=1e-4)
