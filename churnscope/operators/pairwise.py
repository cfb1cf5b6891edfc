"""Exact distance statistics without materialising pairs.

Statistics of neighbours (counts and links within a radius) divide space into cells: only rows near a
common border meet, and far cells are never compared. Sums over all pairs use hashed blocks instead:
rows are hashed into B equal blocks. Every row is copied to the B tiles
(i, j), i <= j, that involve its block, and one pandas task per tile compares
the rows of block i with those of block j, a piece that fits the processor's
cache at a time. Tasks emit only summaries (distance sums of each row, neighbour
counts, links between groups of points), never the pairs themselves, so the
shuffle volume is B copies of the input plus per-row results. Work is quadratic
in the rows, as these statistics are by definition; the block size bounds each
task's memory.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schema import ENTITY
from churnscope.session import cut_lineage

# Rows of both sides whose distances are worked out together: the matrix stays in the processor's cache.
CHUNK, WIDTH = 256, 1024
# Most rows of a block, for a task's memory, and the blocks that keep a cluster busy.
MOST_ROWS, SPREAD = 100_000, 12


def block_size(n: int) -> int:
    """Rows of a block for ``n`` rows: every row is copied to each block, so there are no more than needed."""
    return min(MOST_ROWS, max(1024, math.ceil(n / SPREAD)))


def block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def tiled(rows: DataFrame, blocks: int) -> DataFrame:
    """Copy each row to the B tiles of its block, with ``_lo``, ``_hi`` and ``_blk``."""
    b = F.pmod(F.xxhash64(F.col(ENTITY)), F.lit(blocks)).cast("int")
    out = rows.withColumn("_blk", b).withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return out.withColumn("_lo", F.least("_blk", "_j")).withColumn("_hi", F.greatest("_blk", "_j")).drop("_j")


def one_task_per_tile(tiles: DataFrame, blocks: int) -> DataFrame:
    """Deal tiles to tasks of their own, since a task's time grows with the pairs of its tiles."""
    # More ranges than tiles: their borders are estimated, and two tiles shall not share one.
    return tiles.repartitionByRange(min(2 * blocks * (blocks + 1), 20_000), "_lo", "_hi")


# ---------------------------------------------------------------- cells of space

#: Rows that the division of space is fitted on, at most; every row is then dealt by it.
CELL_SAMPLE = 50_000


class Cells(NamedTuple):
    """A binary division of space: per inner node the feature, the cut and both children; a negative child is cell ~child."""

    feature: list[int]
    cut: list[float]
    children: list[tuple[int, int]]
    count: int


def divide_space(sample: np.ndarray, reach: float, most: int) -> Cells:
    """Cut space until no cell holds more than ``most`` rows of ``sample``.

    A gap wider than ``reach`` is cut first, as nothing within reach lies across it; else the
    feature that varies most is cut in the middle. Equal rows stay together.
    """
    feature, cut, children, cells = [], [], [], 0

    def divide(rows: np.ndarray) -> int:
        nonlocal cells
        best = None
        if len(rows) > most:
            ordered = np.sort(rows, axis=0)
            gaps = np.diff(ordered, axis=0)
            share = np.minimum(np.arange(1, len(rows)), np.arange(len(rows) - 1, 0, -1))
            wide = np.where(gaps > reach, share[:, None], 0)
            if wide.max() > len(rows) // 100:
                at, f = np.unravel_index(wide.argmax(), wide.shape)
                best = f, (ordered[at, f] + ordered[at + 1, f]) / 2
            else:
                for f in np.argsort(-rows.std(axis=0)):
                    steps = np.flatnonzero(gaps[:, f] > 0)
                    if len(steps):
                        at = steps[np.abs(steps - len(rows) // 2).argmin()]
                        best = f, ordered[at, f]
                        break
        if best is None:
            cells += 1
            return ~(cells - 1)
        node = len(feature)
        feature.append(int(best[0]))
        cut.append(float(best[1]))
        children.append((0, 0))
        low = rows[:, best[0]] <= best[1]
        children[node] = divide(rows[low]), divide(rows[~low])
        return node

    divide(sample)
    return Cells(feature, cut, children, cells)


def near_cells(points: np.ndarray, cells: Cells, reach: float):
    """For each cell with points within ``reach``: its number, those points, and which of them lie inside it."""
    limit = reach * reach * (1 + 1e-9)
    waiting = [(0 if cells.feature else ~0, np.arange(len(points)), np.zeros(points.shape), np.ones(len(points), bool))]
    while waiting:
        node, rows, gap, inside = waiting.pop()
        if node < 0:
            yield ~node, rows, inside
            continue
        f, over = cells.feature[node], points[rows, cells.feature[node]] - cells.cut[node]
        for child, beyond, own in zip(cells.children[node], (np.maximum(over, 0), np.maximum(-over, 0)), (over <= 0, over > 0)):
            further = gap.copy()
            further[:, f] = np.maximum(gap[:, f], beyond**2)
            near = further.sum(axis=1) <= limit
            if near.any():
                waiting.append((child, rows[near], further[near], (inside & own)[near]))


def fit_cells(rows: DataFrame, features: list[str], reach: float, block_rows: int) -> Cells:
    """Cells of about ``block_rows`` rows, found on a sample."""
    total = rows.count()
    share = min(1.0, CELL_SAMPLE / max(total, 1))
    chosen = rows if share == 1 else rows.where(F.pmod(F.xxhash64(F.lit("cells"), ENTITY), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = chosen.select(features).toPandas().to_numpy(np.float64)
    return divide_space(sample, reach, max(int(block_rows * share), 1))


def near_tiles(rows: DataFrame, features: list[str], reach: float, block_rows: int, cells: Cells | None = None) -> DataFrame:
    """Deal rows into tiles of two neighbouring cells of space, so that all pairs within ``reach`` meet in one tile.

    A row is in the tile of its own cell, and in those with every other cell that it is near to.
    Adds ``_lo``, ``_hi`` and ``_blk`` as ``tiled`` does. ``cells`` are fitted if not given.
    """
    cells = cells or fit_cells(rows, features, reach, block_rows)

    def deal(batches):
        for pdf in batches:
            points = pdf[features].to_numpy(np.float64)
            home = np.zeros(len(pdf), np.int64)
            met = list(near_cells(points, cells, reach))
            for cell, own, inside in met:
                home[own[inside]] = cell
            for cell, own, _ in met:
                part = pdf.iloc[own]
                yield part.assign(_blk=home[own], _lo=np.minimum(home[own], cell), _hi=np.maximum(home[own], cell))

    tile = [T.StructField(name, T.LongType()) for name in ("_blk", "_lo", "_hi")]
    return one_task_per_tile(rows.mapInPandas(deal, T.StructType([*rows.schema.fields, *tile])), cells.count)


def _distances(a: np.ndarray, b: np.ndarray):
    """Squared distances between the rows of ``a`` and ``b`` in pieces: (rows of a, rows of b, matrix)."""
    centre = a.mean(axis=0) if len(a) else 0.0
    a, b = a - centre, b - centre
    left = np.column_stack([a, np.sum(a * a, axis=1), np.ones(len(a))])
    right = np.ascontiguousarray(np.column_stack([-2.0 * b, np.ones(len(b)), np.sum(b * b, axis=1)]).T)
    for i in range(0, len(a), CHUNK):
        for j in range(0, len(b), WIDTH):
            yield slice(i, i + CHUNK), slice(j, j + WIDTH), left[i : i + CHUNK] @ right[:, j : j + WIDTH]


def _within(a: np.ndarray, b: np.ndarray, eps: float):
    """Which rows of ``a`` and ``b`` have an exact Euclidean distance <= eps, in pieces as ``_distances``.

    Pairs near the radius are recomputed from coordinate differences so rounding cannot flip them.
    """
    e2 = eps * eps
    largest = sum(np.max(np.sum((x - a.mean(axis=0)) ** 2, axis=1), initial=0.0) for x in (a, b)) if len(a) else 0.0
    slack = 1e-9 * max(1.0, e2) + 1e-9 * largest
    for i, j, d in _distances(a, b):
        out, near = d <= e2 - slack, d <= e2 + slack
        if np.count_nonzero(near) > np.count_nonzero(out):
            ii, jj = np.nonzero(near & ~out)
            out[ii, jj] = np.sum((a[i][ii] - b[j][jj]) ** 2, axis=1) <= e2
        yield i, j, out


def _sides(pdf: pd.DataFrame):
    lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
    left = pdf[pdf["_blk"] == lo].reset_index(drop=True)
    right = left if lo == hi else pdf[pdf["_blk"] == hi].reset_index(drop=True)
    return left, right, lo == hi


# ---------------------------------------------------------------- distance sums per cluster

def cluster_distance_sums(rows: DataFrame, features: list[str], runs: list[str], block_rows: int | None = None) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """For each row, the sum of its Euclidean distances to the rows of every cluster of every run.

    Returns the rows' key, labels and sums ``_sum_0``, ``_sum_1``, ..., and the (run, label, rows)
    of the cluster that each sum belongs to. All runs share the distances.
    """
    rows = cut_lineage(rows.select(ENTITY, *features, *runs))
    labels = rows.select(F.inline(F.array(*[F.struct(F.lit(r).alias("run"), F.col(r).alias("label")) for r in runs])))
    clusters = sorted((r["run"], r["label"], r["n"]) for r in labels.groupBy("run", "label").agg(F.count("*").alias("n")).collect())
    total = rows.count()
    blocks = block_count(total, block_rows or block_size(total))
    names = [f"_sum_{i}" for i in range(len(clusters))]
    kept = [ENTITY, *runs]

    def members(side: pd.DataFrame) -> np.ndarray:
        return np.column_stack([side[run].to_numpy() == label for run, label, _ in clusters]).astype(np.float64)

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, same = _sides(pdf)
        in_left, in_right = members(left), members(right)
        sums = [np.zeros(in_left.shape), np.zeros(in_right.shape)]
        for i, j, d in _distances(left[features].to_numpy(np.float64), right[features].to_numpy(np.float64)):
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            sums[0][i] += d @ in_right[j]
            if not same:
                sums[1][j] += d.T @ in_left[i]
        sides = [(left, sums[0])] if same else [(left, sums[0]), (right, sums[1])]
        return pd.concat([pd.concat([side[kept], pd.DataFrame(found, columns=names)], axis=1) for side, found in sides], ignore_index=True)

    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(c, T.DoubleType()) for c in names])
    parts = one_task_per_tile(tiled(rows, blocks), blocks).groupBy("_lo", "_hi").applyInPandas(per_tile, schema)
    return parts.groupBy(*kept).agg(*[F.sum(c).alias(c) for c in names]), clusters


# ---------------------------------------------------------------- neighbour counts and links

_COUNT_SCHEMA = T.StructType([T.StructField(ENTITY, T.StringType()), T.StructField("n", T.LongType())])
_PART_SCHEMA = T.StructType([T.StructField(ENTITY, T.StringType()), T.StructField("part", T.StringType())])
_LINK_SCHEMA = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])


def neighbour_counts(tiles: DataFrame, features: list[str], eps: float) -> DataFrame:
    """Weight ``_w`` of the rows within distance eps of each row, its own included; ``tiles`` are those of ``near_tiles``."""

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, same = _sides(pdf)
        wa, wb = left["_w"].to_numpy(np.float64), right["_w"].to_numpy(np.float64)
        ca, cb = np.zeros(len(left)), np.zeros(len(right))
        for i, j, near in _within(left[features].to_numpy(np.float64), right[features].to_numpy(np.float64), eps):
            near = near.astype(np.float64)
            ca[i] += near @ wb[j]
            if not same:
                cb[j] += wa[i] @ near
        if same:
            return pd.DataFrame({ENTITY: left[ENTITY], "n": ca.astype(np.int64)})
        both = np.concatenate([ca, cb]).astype(np.int64)
        return pd.DataFrame({ENTITY: pd.concat([left[ENTITY], right[ENTITY]], ignore_index=True), "n": both})

    counts = tiles.groupBy("_lo", "_hi").applyInPandas(per_tile, _COUNT_SCHEMA)
    return counts.groupBy(ENTITY).agg(F.sum("n").alias("n"))


def joined_parts(x: np.ndarray, part: np.ndarray, eps: float) -> np.ndarray:
    """The smallest part that each row's part is linked to, in steps between rows within eps.

    ``part`` numbers groups of rows that belong together already. A row that was reached isn't
    looked for again, so the rows of a dense cluster meet few others.
    """
    found = np.full(int(part.max(initial=-1)) + 1, -1)
    left = np.arange(len(part))
    for first in range(len(found)):
        if found[first] >= 0:
            continue
        found[first] = first
        going = np.empty(0, dtype=np.int64)
        new = part[left] == first
        while len(going) or new.any():
            going, left = np.concatenate([going, left[new]]), left[~new]
            reached = np.zeros(len(left), dtype=bool)
            for _, j, near in _within(x[going[:CHUNK]], x[left], eps):
                reached[j] |= near.any(axis=0)
            going = going[CHUNK:] if len(left) else going[:0]
            found[part[left[reached]]] = first
            new = found[part[left]] == first
    return found[part]


def cell_parts(tiles: DataFrame, features: list[str], eps: float) -> DataFrame:
    """(key, part): rows of one cell that are linked within eps share a part, named by its smallest key."""

    def per_cell(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ENTITY)
        keys = pdf[ENTITY].to_numpy()
        return pd.DataFrame({ENTITY: keys, "part": keys[joined_parts(pdf[features].to_numpy(np.float64), np.arange(len(pdf)), eps)]})

    return tiles.where("_lo = _hi").groupBy("_lo").applyInPandas(per_cell, _PART_SCHEMA)


def part_links(tiles: DataFrame, features: list[str], eps: float) -> DataFrame:
    """(src, dst): links between the parts of neighbouring cells, as few as join them; rows carry ``part``."""

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        part, names = pd.factorize(pdf["part"], sort=True)
        joined = joined_parts(pdf[features].to_numpy(np.float64), part, eps)
        pairs = pd.DataFrame({"src": part, "dst": joined}).query("src != dst").drop_duplicates()
        return pd.DataFrame({c: pd.Series(np.asarray(names, dtype=object)[pairs[c]], dtype=object) for c in ("src", "dst")})

    return tiles.where("_lo != _hi").groupBy("_lo", "_hi").applyInPandas(per_tile, _LINK_SCHEMA)


def border_parts(tiles: DataFrame, features: list[str], eps: float) -> DataFrame:
    """(key, part) of rows without a part that are within eps of one with a part; of several, the smallest of some."""

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right, same = _sides(pdf)
        keys, parts = [], []
        for outer, inner in [(left, right)] if same else [(left, right), (right, left)]:
            outer, inner = outer[outer["part"].isna()], inner[inner["part"].notna()]
            at = np.full(len(outer), -1)
            for i, j, near in _within(outer[features].to_numpy(np.float64), inner[features].to_numpy(np.float64), eps):
                at[i] = np.where((at[i] < 0) & near.any(axis=1), j.start + near.argmax(axis=1), at[i])
            keys.append(outer[ENTITY].to_numpy()[at >= 0])
            parts.append(inner["part"].to_numpy()[at[at >= 0]])
        return pd.DataFrame({ENTITY: pd.Series(np.concatenate(keys), dtype=object), "part": pd.Series(np.concatenate(parts), dtype=object)})

    found = tiles.groupBy("_lo", "_hi").applyInPandas(per_tile, _PART_SCHEMA)
    return found.groupBy(ENTITY).agg(F.min("part").alias("part"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable key per node of an undirected edge list (src, dst).

    Alternates large and small stars: every node hands its neighbours the smallest key it
    knows, until each component is one star around its smallest key. Path lengths shrink
    geometrically, so a long chain takes few rounds; each round is checkpointed.
    """
    high, low = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")
    links = cut_lineage(edges.select(high, low).where("node != to").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("_low")).select("node", F.least("_low", "node").alias("_low"))
        large = both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("_low").alias("to"))
        nearest = large.groupBy("node").agg(F.min("to").alias("_low"))
        small = large.join(nearest, "node").where("to != _low").select(F.col("to").alias("node"), F.col("_low").alias("to"))
        links = cut_lineage(small.unionByName(nearest.withColumnRenamed("_low", "to")).distinct())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("label")).distinct()
    return links.withColumnRenamed("to", "label").unionByName(roots)
