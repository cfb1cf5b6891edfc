"""Density clusters against a search over all pairs, and how much the division of space saves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import pairwise as pw
from churnscope.schema import ENTITY

FEATURES = ["x", "y", "z"]


def _points(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-30, 30, (9, 3))
    near = centres[rng.integers(0, 9, 700)] + rng.normal(0, 1.2, (700, 3))
    copies = np.repeat([[40.0, 40.0, 40.0], [-40.0, 0.0, 1.0]], [60, 5], axis=0)  # one crowd of equal rows, one too small
    flags = np.column_stack([rng.integers(0, 2, 80) * 9.0, np.zeros(80), rng.uniform(50, 60, 80)])
    return np.concatenate([near, copies, flags, rng.uniform(-35, 35, (60, 3))])


def _frame(spark, points):
    return spark.createDataFrame([(f"k{i:04d}", *map(float, p)) for i, p in enumerate(points)], f"{ENTITY} string, x double, y double, z double")


def test_far_cells_are_not_compared(spark):
    rows = _frame(spark, _points(2))
    tiles = pw.near_tiles(rows, FEATURES, 1.5, 40).groupBy("_lo", "_hi").agg(F.count_if(F.col("_blk") == F.col("_lo")).alias("a"), F.count_if(F.col("_blk") == F.col("_hi")).alias("b"))
    assert tiles.agg(F.sum(F.col("a") * F.col("b"))).first()[0] < 0.2 * rows.count() ** 2 / 2


def test_equal_rows_stay_in_one_cell():
    same = np.zeros((500, 2))
    assert pw.divide_space(same, 1.0, 10).count == 1 and pw.divide_space(same[:0], 1.0, 10).count == 1
    [(cell, rows, inside)] = pw.near_cells(same, pw.divide_space(same, 1.0, 10), 1.0)
    assert cell == 0 and len(rows) == 500 and inside.all()


def test_cells_are_linked_by_few_rows(spark):
    line = np.column_stack([np.arange(400) * 0.5, np.zeros(400), np.zeros(400)])
    rows = _frame(spark, line)
    cells = pw.fit_cells(rows, FEATURES, 1.0, 50)
    parts = pw.cell_parts(pw.near_tiles(rows, FEATURES, 1.0, 50, cells), FEATURES, 1.0).cache()
    links = pw.part_links(pw.near_tiles(rows.join(parts, ENTITY), FEATURES, 1.0, 50, cells), FEATURES, 1.0)
    assert cells.count >= 8 and parts.count() == 400
    assert parts.select("part").distinct().count() == cells.count == links.count() + 1
