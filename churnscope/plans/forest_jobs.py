"""Random survival forest study as Spark jobs.

Input: the survival panel with segment labels and imputed log premiums, reduced
to one row per policy holding each column's last known value (the terminal
snapshot); rows of treated policies whose last period is 3 are left out as in
the study design; fuel type and sales channel become 0/1 columns. The target is
(churned, last observed period). Policies are split by the holdout manifest that
all models share, so that they are fitted and scored on the same policies.

Scores: Harrell's concordance of the risk score, censoring-weighted Brier
scores and their integral, and cumulative/dynamic AUC on the time grid
``linspace(0, max test time, 6)`` without its last point.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.ordered import keyed_rank
from churnscope.functions.scalar import md5_uniform
from churnscope.operators import forest as fr
from churnscope.operators import metrics as me
from churnscope.operators import snapshots as sn
from churnscope.operators import splits as sp
from churnscope.operators.features import fit_levels, one_hot
from churnscope.operators.segments_io import split_by_manifest
from churnscope.operators.survival import kaplan_meier, step_curve
from churnscope.plans.panel_jobs import imputed_survival_panel
from churnscope.schema import ENTITY, EVENT, PERIOD
from churnscope.session import cut_lineage
from churnscope.sources.tables import read_table

BASE_FEATURES = [
    "log_total_premium", "welcome_discount", "customer_age", "accident_free_years", "car_value", "age_car",
    "allrisk_basis", "allrisk_compleet", "allrisk_royaal", "wa_extra", "n_supplementary_coverages",
    "wd_eligible", "lpa_eligible", "eligibility_cat", "wd_level", "wd_received", "cluster",
]
DEFAULT = fr.ForestParams(n_trees=100, max_depth=30, min_split=10, min_leaf=5, max_features="sqrt", seed=42)

# The search grid of the study: depth (None is unlimited), split size, leaf size, feature rule.
GRID_DEPTH = [None, 10, 20, 30, 40, 50, 60]
GRID_SPLIT = [2, 5, 10, 20, 30, 40]
GRID_LEAF = [2, 5, 6, 10, 20, 30]
GRID_FEATURES = ["sqrt", "log2", None]


def forest_input(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """One row per policy: features, event, time, discount group and split.

    ``panel`` may hold the imputed survival panel, if it is there already.
    """
    snap = sn.terminal_snapshot(imputed_survival_panel(spark, data_dir) if panel is None else panel)
    snap = snap.where(~F.coalesce((F.col(PERIOD) == 3) & (F.col("wd_received") == 1), F.lit(False)))
    levels = fit_levels(snap, ["fuel_type", "sales_channel"])
    snap = one_hot(snap, levels)
    dummies = [c for c in snap.columns if c.startswith("fuel_type_") or c.startswith("sales_channel_")]
    features = BASE_FEATURES + sorted(dummies)
    rows = snap.select(
        ENTITY,
        *[F.col(c).cast("double").alias(c) for c in features],
        F.when(F.col(EVENT) == 1, True).when(F.col(EVENT) == 0, False).alias("event"),
        F.col(PERIOD).cast("double").alias("time"),
        F.col("wd_received").cast("int").alias("wd_group"),
    ).where(F.col("event").isNotNull() & F.col("time").isNotNull())
    manifest = read_table(spark, data_dir, "holdout_keys")
    return cut_lineage(split_by_manifest(rows, manifest, unlisted="test").drop("tt_split")), features


def _grid_times(test: DataFrame) -> list[float]:
    tmax = test.agg(F.max("time")).first()[0] or 0.0
    return [float(x) for x in np.linspace(0.0, float(tmax), 6)[:-1]]


def _fit(spark, data_dir, params: fr.ForestParams = DEFAULT, panel: DataFrame | None = None):
    rows, features = forest_input(spark, data_dir, panel)
    train = rows.where(F.col("split") == "train")
    model = fr.fit_forest(train, ENTITY, "event", "time", features, params)
    return rows, features, model


def survival_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest as a node table: split feature and cut value, or leaf, with node sizes."""
    _, features, model = _fit(spark, data_dir)
    names = F.array(*[F.lit(f) for f in features])
    edges = F.array(*[F.array(*[F.lit(float(v)) for v in e]) if e else F.array().cast("array<double>") for e in model.edges])
    is_leaf = F.col("feature") < 0
    cut = F.when(~is_leaf & (F.col("threshold") > 0), F.element_at(F.element_at(edges, F.col("feature") + 1), F.col("threshold")))
    return model.nodes.select(
        "tree", "node", "depth",
        F.when(~is_leaf, F.element_at(names, F.col("feature") + 1)).alias("feature"),
        cut.alias("threshold"),
        F.when(~is_leaf & (F.col("threshold") == 0), True).when(~is_leaf, False).alias("nulls_only_left"),
        is_leaf.alias("is_leaf"),
        F.col("n").alias("weighted_rows"),
        F.aggregate("d_t", F.lit(0.0), lambda a, x: a + x).alias("weighted_events"),
    )


def _scored_test(spark, data_dir, params: fr.ForestParams = DEFAULT, per_tree_risk: bool = False):
    rows, features, model = _fit(spark, data_dir, params)
    test = rows.where(F.col("split") == "test")
    grid = _grid_times(test)
    scored = fr.predict(model, test, grid, keep=[ENTITY, "event", "time", "wd_group"], per_tree_risk=per_tree_risk)
    return rows, model, grid, cut_lineage(scored)


def _long_curves(scored: DataFrame, grid: list[float], extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    g = F.array(*[F.lit(x) for x in grid])
    return scored.select(ENTITY, *extra, "event", "time", F.posexplode("survival").alias("_i", "survival")).select(
        ENTITY, *extra, "event", "time", F.element_at(g, F.col("_i") + 1).alias("t"), "survival"
    )


def forest_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted survival of every test policy at each grid time."""
    _, _, grid, scored = _scored_test(spark, data_dir)
    return _long_curves(scored, grid).select(ENTITY, "t", "survival")


def forest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble risk (cumulative hazard summed over event times) of every test policy."""
    _, _, _, scored = _scored_test(spark, data_dir)
    return scored.select(ENTITY, "event", "time", "risk")


def forest_oob_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of the out-of-bag risk over the training policies."""
    rows, _, model = _fit(spark, data_dir)
    return oob_concordance(model, rows.where(F.col("split") == "train"))


def oob_concordance(model: fr.ForestModel, train: DataFrame) -> DataFrame:
    scored = fr.out_of_bag_risk(model, train, ENTITY, ["event", "time"])
    return me.concordance_index(cut_lineage(scored), "event", "time", "risk")


def forest_size_curve(spark: SparkSession, data_dir: str, max_trees: int = 200) -> DataFrame:
    """Test concordance of the forests made of the first 1..max_trees trees of one fit."""
    params = fr.ForestParams(n_trees=max_trees, max_depth=None, min_split=6, min_leaf=3)
    _, _, _, scored = _scored_test(spark, data_dir, params, per_tree_risk=True)
    long = scored.select("event", "time", F.posexplode("risk_by_size").alias("_i", "risk")).withColumn("n_trees", F.col("_i") + 1)
    out = me.concordance_index(long, "event", "time", "risk", by=["n_trees"])
    return out.select(F.col("n_trees").cast("int"), "c_index", "comparable")


def shuffled_copies(binned: DataFrame, features: list[str], repeats: int, seed: int) -> DataFrame:
    """Copies of the binned rows, one per (feature, repeat), with that feature's values shuffled over all rows.

    The rows get one random order. Each copy moves its feature's values along that order by a
    distance of its own, so a value lands on a random other row. Only single values travel
    between tasks; the copies of a row are made where it is scored.
    """
    bins = [f"_b{i}" for i in range(len(features))]
    ordered = keyed_rank(binned.withColumn("_u", md5_uniform(seed, F.col(ENTITY))), [], "_u", ENTITY).drop("_u")
    ordered = cut_lineage(ordered)
    n = max(ordered.count(), 1)
    values = ordered.select("rank", F.posexplode(F.array(*bins)).alias("place", "bin"))
    values = values.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    distance = F.pmod(F.xxhash64(F.lit(seed), "place", "repeat"), F.lit(max(n - 1, 1))) + 1
    moved = values.select(F.pmod(F.col("rank") + distance, F.lit(n)).alias("rank"), F.struct("place", "repeat", "bin").alias("copy"))
    received = moved.groupBy("rank").agg(F.collect_list("copy").alias("copies"))
    copies = ordered.join(received, "rank").withColumn("copy", F.explode("copies"))
    names = F.array(*[F.lit(f) for f in features])
    return copies.select(
        F.element_at(names, F.col("copy.place") + 1).alias("feature"), F.col("copy.repeat").alias("repeat"), ENTITY, "event", "time",
        *[F.when(F.col("copy.place") == i, F.col("copy.bin")).otherwise(F.col(b)).alias(b) for i, b in enumerate(bins)],
    )


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean and std over repeats of the drop in test concordance when one feature is shuffled."""
    rows, _, model = _fit(spark, data_dir)
    return feature_importance(model, rows.where(F.col("split") == "test"), repeats, seed)


def feature_importance(model: fr.ForestModel, test: DataFrame, repeats: int = 10, seed: int = 42) -> DataFrame:
    base = cut_lineage(fr.predict(model, test, [], keep=["event", "time"]).drop("survival"))
    base_c = me.concordance_index(base, "event", "time", "risk").first()["c_index"]
    binned = test.select(ENTITY, "event", "time", *fr.bin_columns(model.features, model.edges))
    copies = shuffled_copies(binned, model.features, repeats, seed)
    scored = cut_lineage(fr.predict_binned(model, copies, [], ["feature", "repeat", "event", "time"]).drop("survival"))
    per = me.concordance_index(scored, "event", "time", "risk", by=["feature", "repeat"])
    drops = per.withColumn("_base", F.lit(base_c).cast("double"))
    out = drops.groupBy("feature").agg(
        F.avg(F.col("_base") - F.col("c_index")).alias("importance_mean"),
        F.stddev_pop(F.col("_base") - F.col("c_index")).alias("importance_std"),
        F.first("_base").alias("base_c_index"),
    )
    return out.orderBy(F.col("importance_mean").desc(), "feature")


def forest_by_discount_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest per discount-received group; each group's test curves come from its own forest."""
    rows, features = forest_input(spark, data_dir)
    test_all = rows.where(F.col("split") == "test")
    grid = _grid_times(test_all)
    out = None
    groups = sorted(r[0] for r in rows.select("wd_group").distinct().collect() if r[0] is not None)
    for g in groups:
        train = rows.where((F.col("split") == "train") & (F.col("wd_group") == g))
        model = fr.fit_forest(train, ENTITY, "event", "time", features, DEFAULT)
        scored = fr.predict(model, test_all.where(F.col("wd_group") == g), grid, keep=[ENTITY, "event", "time", "wd_group"])
        curves = _long_curves(scored, grid, ["wd_group"]).select("wd_group", ENTITY, "t", "survival")
        out = curves if out is None else out.unionByName(curves)
    return out


def _metric_rows(spark, scored: DataFrame, train: DataFrame, test: DataFrame, grid: list[float], label: str) -> DataFrame:
    """Concordance, Brier by time, integrated Brier, AUC by time and mean AUC as (group, metric, t, value)."""
    g_curve = step_curve(kaplan_meier(train), "censoring")
    km_curve = step_curve(kaplan_meier(test), "km")
    curves = _long_curves(scored, grid)
    brier = me.ipcw_brier(curves, g_curve)
    ibs = me.integrated_brier(brier)
    grid_rows = scored.select("event", "time", "risk", F.explode(F.array(*[F.lit(x) for x in grid])).alias("t"))
    auc = me.dynamic_auc(grid_rows, g_curve, km_curve)
    c = me.concordance_index(scored, "event", "time", "risk")
    parts = [
        c.select(F.lit("c_index").alias("metric"), F.lit(None).cast("double").alias("t"), F.col("c_index").alias("value")),
        brier.select(F.lit("brier").alias("metric"), F.col("t").cast("double"), F.col("brier").alias("value")),
        ibs.select(F.lit("integrated_brier").alias("metric"), F.lit(None).cast("double").alias("t"), F.col("integrated_brier").alias("value")),
        auc.select(F.lit("dynamic_auc").alias("metric"), F.col("t").cast("double"), F.col("auc").alias("value")),
        auc.select(F.lit("mean_auc").alias("metric"), F.lit(None).cast("double").alias("t"), F.col("mean_auc").alias("value")).limit(1),
    ]
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out.select(F.lit(label).alias("group"), "metric", "t", "value")


def survival_forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole study: search the settings, fit on all training policies and on each discount group, then score.

    Returns one long table of (group, metric, feature, t, value): the best settings and their
    cross-validated concordance; test concordance, OOB concordance, Brier by time, integrated
    Brier, AUC by time and its mean for the pooled forest; the importance of each feature; and
    the same scores per discount group.
    """
    rows, features = forest_input(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    best = grid_scores(train, features).where("is_best").first()
    rule = None if best["max_features"] == "all" else best["max_features"]
    params = replace(DEFAULT, max_depth=best["max_depth"], min_split=best["min_split"], min_leaf=best["min_leaf"], max_features=rule)
    model = fr.fit_forest(train, ENTITY, "event", "time", features, params)
    grid = _grid_times(test)
    scored = cut_lineage(fr.predict(model, test, grid, keep=[ENTITY, "event", "time", "wd_group"]))
    out = _metric_rows(spark, scored, train, test, grid, "all")
    oob = oob_concordance(model, train)
    out = out.unionByName(oob.select(F.lit("all").alias("group"), F.lit("oob_c_index").alias("metric"), F.lit(None).cast("double").alias("t"), F.col("c_index").alias("value")))
    groups = sorted(r[0] for r in rows.select("wd_group").distinct().collect() if r[0] is not None)
    for g in groups:
        gtrain = train.where(F.col("wd_group") == g)
        gtest = test.where(F.col("wd_group") == g)
        gmodel = fr.fit_forest(gtrain, ENTITY, "event", "time", features, params)
        ggrid = _grid_times(gtest)
        gscored = cut_lineage(fr.predict(gmodel, gtest, ggrid, keep=[ENTITY, "event", "time", "wd_group"]))
        out = out.unionByName(_metric_rows(spark, gscored, gtrain, gtest, ggrid, f"wd_received_{g}"))
    settings = {
        "search_c_index": best["mean_c_index"], "max_depth": best["max_depth"], "min_split": best["min_split"],
        "min_leaf": best["min_leaf"], "features_per_split": fr.n_candidates(rule, len(features)),
    }
    found = [("all", name, None, None if value is None else float(value)) for name, value in settings.items()]
    out = out.unionByName(spark.createDataFrame(found, "group string, metric string, t double, value double"))
    importance = feature_importance(model, test).unpivot("feature", ["importance_mean", "importance_std"], "metric", "value")
    out = out.withColumn("feature", F.lit(None).cast("string"))
    out = out.unionByName(importance.withColumns({"group": F.lit("all"), "t": F.lit(None).cast("double")}))
    return out.select("group", "metric", "feature", "t", "value")


def align_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test panel rows with the forest's survival at their period in place of the logit's."""
    return aligned_rows(spark, data_dir).select(ENTITY, PERIOD, EVENT, "survival")


def aligned_rows(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Panel rows of the test policies with their discount receipt and the forest's survival.

    Each panel row (policy, period) of a test policy takes the forest curve at
    time = period; rows without a curve value are dropped, so both models are
    scored on the same rows.
    """
    panel = imputed_survival_panel(spark, data_dir) if panel is None else panel
    rows, features, model = _fit(spark, data_dir, panel=panel)
    test = rows.where(F.col("split") == "test")
    panel = panel.select(ENTITY, F.col(PERIOD).cast("double").alias("t"), EVENT, "wd_received")
    times = sorted({float(r[0]) for r in panel.select("t").distinct().collect() if r[0] is not None})
    scored = fr.predict(model, test, times, keep=[ENTITY])
    curves = scored.select(ENTITY, F.posexplode("survival").alias("_i", "survival")).select(
        ENTITY, F.element_at(F.array(*[F.lit(x) for x in times]), F.col("_i") + 1).alias("t"), "survival"
    )
    out = panel.join(curves, [ENTITY, "t"], "inner").where(F.col("survival").isNotNull())
    return out.select(ENTITY, F.col("t").cast("int").alias(PERIOD), EVENT, "wd_received", "survival")


# ---------------------------------------------------------------- parameter search


def _pruned_risk(model: fr.ForestModel, rows: DataFrame, depths: list, splits: list[int], keep: list[str]) -> DataFrame:
    """Risk of each row under every (max depth, min split) pruning of a fully grown forest.

    A pruned tree stops a row at the first node on its path that is a leaf,
    sits at the depth limit, or holds fewer than ``min split`` weighted rows, so
    one traversal scores all prunings.
    """
    caps = [fr.MAX_DEPTH_CAP if d is None else d for d in depths]
    n_trees = model.params.n_trees
    prepared = rows.select(*keep, *fr.bin_columns(model.features, model.edges))

    def value(tree: fr.Tree, bins, _):
        nodes = [tree.node, tree.depth, tree.feature, tree.threshold, tree.n]
        return _pruned_sums(nodes, tree.risk, bins, caps, splits).reshape(-1, len(bins)).T

    fields = [T.StructField("risks", T.ArrayType(T.DoubleType()))]
    scored = fr.over_trees(model, prepared, [], keep, value, lambda total: (total / n_trees,), fields)
    long = scored.select(*keep, F.posexplode("risks").alias("_i", "risk"))
    return long.select(*keep, F.floor(F.col("_i") / len(splits)).cast("int").alias("depth_ix"), (F.col("_i") % len(splits)).alias("split_ix"), "risk")


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated concordance of every setting of the 756-point grid."""
    rows, features = forest_input(spark, data_dir)
    return grid_scores(rows.where(F.col("split") == "train"), features)


def _pruned_sums(nodes: list, risk: np.ndarray, bins: np.ndarray, depths: list[int], splits: list[int]) -> np.ndarray:
    """Risk [depth limit, split size, row] of rows under the prunings of one tree that starts at node 1."""
    ids, _, feat, thr, n = nodes[:5]
    at = np.zeros(len(bins), dtype=np.int64)
    path = [at]
    while (going := np.flatnonzero(feat[at] >= 0)).size:
        own = at[going]
        at = at.copy()
        at[going] = np.searchsorted(ids, 2 * ids[own] + (bins[going, feat[own]] > thr[own]))
        path.append(at)
    path = np.stack(path)
    rows, last = np.arange(len(bins)), len(path) - 1
    small = [(n[path] >= split).sum(axis=0) for split in splits]  # where the path first meets a node under the split size
    return np.array([[risk[path[np.minimum(s, min(d, last)), rows]] for s in small] for d in depths])


def _concordance(event: np.ndarray, time: np.ndarray, risk: np.ndarray, tol: float = 1e-8) -> float | None:
    """Harrell's C of rows in memory, by the rules of ``metrics.concordance_index``."""
    pairs = agreeing = 0.0
    for t in np.unique(time[event]):
        later = np.sort(risk[(time > t) | ((time == t) & ~event)])
        cases = risk[event & (time == t)]
        below, upto = np.searchsorted(later, cases - tol, "left"), np.searchsorted(later, cases + tol, "right")
        pairs += len(cases) * len(later)
        agreeing += (below + upto).sum() / 2
    return float(agreeing / pairs) if pairs else None


def _scores_by_forest(folded: DataFrame, features, edges, settings, depths, splits, n_trees: int) -> list[tuple]:
    """(setting number, depth and split positions, concordance): each task grows and scores one forest on its copy of the rows."""
    times = sorted(float(r[0]) for r in folded.select("time").distinct().collect())
    table = fr.prepare_rows(folded, ENTITY, features, edges, times, "event", "time")
    held = folded.select(F.col(ENTITY).cast("string").alias("key"), "fold", F.col("time").cast("double"))
    table = cut_lineage(table.join(held, "key").drop("key"))
    p, n_bins = len(features), max(len(e) for e in edges) + 2
    caps = [fr.MAX_DEPTH_CAP if d is None else d for d in depths]

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["setting"].iloc[0])
        leaf, rule, k = settings[number]
        params = fr.ForestParams(n_trees=n_trees, max_depth=None, min_split=2, min_leaf=leaf, max_features=rule, seed=42)
        test = rows["fold"].to_numpy() == k
        bins, e, time = fr._bins_of(rows, p).astype(np.int16), rows["_e"].to_numpy(np.float64), rows["time"].to_numpy(np.float64)
        seen, h, ti, own = bins[~test], rows["_h"].to_numpy(np.int64)[~test], rows["_ti"].to_numpy(np.int64)[~test], e[~test]
        happened = np.bincount(ti, own, len(times)) > 0
        total = np.zeros((len(depths), len(splits), int(test.sum())))
        for tree in range(n_trees):
            w = fr.bootstrap_weights(h, tree, params.seed)
            drawn = w > 0
            nodes, _ = fr.grow_subtree(tree, 1, 0, seen[drawn], ti[drawn], own[drawn], w[drawn], params, n_bins, len(times), p)
            risk = fr.node_values(nodes[5], nodes[6], times, happened, [])[1]
            total += _pruned_sums(nodes, risk, bins[test], caps, splits)
        scores = [(number, d, s, _concordance(e[test] == 1, time[test], total[d, s] / n_trees)) for d in range(len(depths)) for s in range(len(splits))]
        return pd.DataFrame(scores, columns=["id", "depth_ix", "split_ix", "c_index"])

    # Ranges keep one forest to a task and start the first settings first.
    copies = table.withColumn("setting", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))))
    found = copies.repartitionByRange(len(settings), "setting").groupBy("setting").applyInPandas(score, "id long, depth_ix int, split_ix int, c_index double")
    return [tuple(r) for r in found.collect()]


def grid_scores(
    train: DataFrame, features: list[str], depths=GRID_DEPTH, splits=GRID_SPLIT, leaves=GRID_LEAF, rules=GRID_FEATURES,
    folds: int = 5, n_trees: int = 100, concurrent: int = 8, task_rows: int = 200_000,
) -> DataFrame:
    """Mean cross-validated concordance of every combination of settings, ranked.

    Depth and split-size limits only stop a tree earlier, so one fully grown
    forest per (leaf size, feature rule, fold) is scored under all depth and
    split prunings in one traversal: 90 forests cover the 3,780 fits of the full grid.
    All use the same cut points. Up to ``task_rows`` training rows, each task grows and scores
    a whole forest; beyond, every forest is a distributed fit of its own. Both ways give equal scores.
    """
    spark = train.sparkSession
    folded = cut_lineage(train.where(F.col("time").isNotNull()).join(sp.assign_folds(train.select(ENTITY), folds, 42), ENTITY))
    edges = fr.fit_bins(folded, features, fr.ForestParams().max_bins)
    # The longest fits come first, so that none is left running alone at the end.
    settings = sorted(itertools.product(leaves, rules, range(folds)), key=lambda s: (-fr.n_candidates(s[1], len(features)), s[0]))

    def scores(number: int) -> list[tuple]:
        leaf, rule, k = settings[number]
        params = fr.ForestParams(n_trees=n_trees, max_depth=None, min_split=2, min_leaf=leaf, max_features=rule, seed=42)
        model = fr.fit_forest(folded.where(F.col("fold") != k), ENTITY, "event", "time", features, params, edges)
        risk = _pruned_risk(model, folded.where(F.col("fold") == k), depths, splits, [ENTITY, "event", "time"])
        c = me.concordance_index(risk, "event", "time", "risk", by=["depth_ix", "split_ix"])
        return [(number, r["depth_ix"], r["split_ix"], r["c_index"]) for r in c.collect()]

    if folded.count() <= task_rows:
        found = _scores_by_forest(folded, features, edges, settings, depths, splits, n_trees)
    else:  # the forests don't depend on each other: while one waits for its last tasks, others use the cluster
        with ThreadPoolExecutor(concurrent) as pool:
            found = [row for rows_ in pool.map(inheritable_thread_target(spark)(scores), range(len(settings))) for row in rows_]
    results = [(depths[d], splits[s], settings[i][0], settings[i][1] or "all", settings[i][2], c) for i, d, s, c in found]
    schema = "max_depth int, min_split int, min_leaf int, max_features string, fold int, c_index double"
    per_fold = spark.createDataFrame(results, schema)
    mean = per_fold.groupBy("max_depth", "min_split", "min_leaf", "max_features").agg(
        F.avg("c_index").alias("mean_c_index"), F.stddev_pop("c_index").alias("std_c_index")
    )
    rank = F.row_number().over(Window.orderBy(F.col("mean_c_index").desc_nulls_last(), F.col("max_depth").asc_nulls_first(), "min_split", "min_leaf", "max_features"))
    return mean.withColumn("rank", rank.cast("int")).withColumn("is_best", F.col("rank") == 1)
