"""Evaluation metrics: Brier and AUC per period, confusion counts, censoring-aware scores.

Pairwise statistics (AUC, concordance) are computed from class counts per
distinct score and running sums over the score, never from a join of row pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.ordered import running_totals
from churnscope.operators.survival import kaplan_meier, step_curve, step_lookup


def brier_by_group(df: DataFrame, group: list[str], label: str, p: str) -> DataFrame:
    """Mean squared error of ``p`` against ``label`` per group, over rows with both non-null."""
    rows = df.where(F.col(label).isNotNull() & F.col(p).isNotNull())
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(p) - F.col(label), 2)).alias("brier")
    )


def auc_by_group(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Exact ROC AUC per group with ties counting half; one-class groups are left out.

    Rows are reduced to positive and negative counts per distinct score, and the
    negatives below each score come from a blockwise running sum.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = rows.groupBy(*group, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("_neg"),
    )
    cum = running_totals(counts, group, ["_s"], ["_neg"])
    below = F.col("_neg_cum") - F.col("_neg")
    res = cum.groupBy(*group).agg(
        F.sum(F.col("_pos") * (below + F.lit(0.5) * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    res = res.where((F.col("_p") > 0) & (F.col("_n") > 0))
    return res.select(
        *group,
        F.col("_p").cast("long").alias("positives"),
        F.col("_n").cast("long").alias("negatives"),
        (F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def classification_metrics(df: DataFrame, label: str, predicted: str, p: str) -> DataFrame:
    """Confusion counts, accuracy, F1 and Brier of a predicted class against the label."""
    rows = df.where(F.col(label).isNotNull() & F.col(p).isNotNull() & F.col(predicted).isNotNull())
    y, yh = F.col(label), F.col(predicted)
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yh == 1) & (y == 1)).alias("tp"),
        F.count_if((yh == 1) & (y == 0)).alias("fp"),
        F.count_if((yh == 0) & (y == 1)).alias("fn"),
        F.count_if((yh == 0) & (y == 0)).alias("tn"),
        F.avg(F.pow(F.col(p) - y, 2)).alias("brier"),
    )
    f1_den = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return out.select(
        F.col("n").cast("long"),
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        F.col("tn").cast("long"),
        F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).cast("double").alias("accuracy"),
        F.when(f1_den > 0, F.lit(2.0) * F.col("tp") / f1_den).alias("f1"),
        "brier",
    )


def _event_times(df: DataFrame, event: str, time: str) -> DataFrame:
    return df.where(F.col(event)).select(F.col(time).alias("T")).distinct()


def concordance_index(
    df: DataFrame, event: str = "event", time: str = "time", risk: str = "risk", tol: float = 1e-8, by: list[str] | None = None
) -> DataFrame:
    """Harrell's C: each event is compared with every later time and with rows censored at its time.

    Controls are counted per (group, event time, risk); cases per (group, event
    time, risk); running sums over risk give, for each case, the controls below,
    within and above the tie tolerance, so no row pair is formed. Without
    ``by`` the event-time table has one row per distinct event time (periods)
    and is joined by broadcast.
    """
    by = list(by or [])
    rows = df.where(F.col(event).isNotNull() & F.col(time).isNotNull() & F.col(risk).isNotNull())
    rows = rows.select(*by, F.col(event).alias("_e"), F.col(time).alias("_t"), F.col(risk).cast("double").alias("_r"))
    times = rows.where(F.col("_e")).select(*by, F.col("_t").alias("T")).distinct()
    if not by:
        times = F.broadcast(times)
    controls = (
        rows.join(times, on=by)
        .where((F.col("T") < F.col("_t")) | ((F.col("T") == F.col("_t")) & ~F.col("_e")))
        .groupBy(*by, "T", F.col("_r").alias("v"))
        .agg(F.count(F.lit(1)).cast("double").alias("_c"))
        .withColumn("_kind", F.lit(1))
    ) if by else (
        rows.join(times, (F.col("T") < F.col("_t")) | ((F.col("T") == F.col("_t")) & ~F.col("_e")))
        .groupBy("T", F.col("_r").alias("v"))
        .agg(F.count(F.lit(1)).cast("double").alias("_c"))
        .withColumn("_kind", F.lit(1))
    )
    cases = rows.where(F.col("_e")).groupBy(*by, F.col("_t").alias("T"), "_r").agg(F.count(F.lit(1)).cast("double").alias("_k"))
    lo = cases.select(*by, "T", (F.col("_r") - F.lit(tol)).alias("v"), F.lit(0.0).alias("_c"), F.lit(0).alias("_kind"), "_r")
    hi = cases.select(*by, "T", (F.col("_r") + F.lit(tol)).alias("v"), F.lit(0.0).alias("_c"), F.lit(2).alias("_kind"), "_r")
    pts = controls.withColumn("_r", F.lit(None).cast("double")).unionByName(lo).unionByName(hi)
    cum = running_totals(pts, by + ["T"], ["v", "_kind"], ["_c"])
    q = cum.where(F.col("_kind") != 1).groupBy(*by, "T", "_r").agg(
        F.max(F.when(F.col("_kind") == 0, F.col("_c_cum"))).alias("_lt"),
        F.max(F.when(F.col("_kind") == 2, F.col("_c_cum"))).alias("_le"),
    )
    ntot = controls.groupBy(*by, "T").agg(F.sum("_c").alias("_N"))
    j = cases.join(q, on=by + ["T", "_r"]).join(ntot, on=by + ["T"], how="left").fillna(0.0, subset=["_N"])
    sums = [
        F.sum(F.col("_k") * F.col("_N")).alias("comparable"),
        F.sum(F.col("_k") * F.col("_lt")).alias("concordant"),
        F.sum(F.col("_k") * (F.col("_le") - F.col("_lt"))).alias("tied"),
        F.sum(F.col("_k") * (F.col("_N") - F.col("_le"))).alias("discordant"),
    ]
    res = j.groupBy(*by).agg(*sums) if by else j.agg(*sums)
    return res.select(
        *by,
        F.coalesce(F.col("comparable"), F.lit(0.0)).cast("long").alias("comparable"),
        F.coalesce(F.col("concordant"), F.lit(0.0)).cast("long").alias("concordant"),
        F.coalesce(F.col("discordant"), F.lit(0.0)).cast("long").alias("discordant"),
        F.coalesce(F.col("tied"), F.lit(0.0)).cast("long").alias("tied"),
        F.when(F.col("comparable") > 0, (F.col("concordant") + F.col("tied") / 2) / F.col("comparable")).alias("c_index"),
    )


def censoring_curve(train: DataFrame, event: str = "event", time: str = "time") -> list[tuple[float, float]]:
    """G fitted on training targets, as (time, value) model state."""
    return step_curve(kaplan_meier(train, event=event, time=time), "censoring")


def ipcw_brier(test_curves: DataFrame, g_curve: list[tuple[float, float]], event: str = "event", time: str = "time") -> DataFrame:
    """Censoring-weighted Brier score at each grid time ``t``.

    ``test_curves`` holds one row per (test row, t) with ``survival`` = S(t).
    Events by t add S(t)^2 / G(time), rows still at risk add (1 - S(t))^2 / G(t),
    earlier censorings add 0; a zero G makes the term, and so the score, null.
    """
    d = test_curves
    g_time = step_lookup(g_curve, F.col(time))
    g_t = step_lookup(g_curve, F.col("t"))
    s = F.col("survival")
    term = (
        F.when(F.col(event) & (F.col(time) <= F.col("t")), F.try_divide(s * s, F.nullif(g_time, F.lit(0.0))))
        .when(F.col(time) > F.col("t"), F.try_divide((F.lit(1.0) - s) * (F.lit(1.0) - s), F.nullif(g_t, F.lit(0.0))))
        .otherwise(F.lit(0.0))
    )
    out = d.withColumn("_term", term).groupBy("t").agg(
        F.count_if(F.col("_term").isNull()).alias("_nulls"), F.avg("_term").alias("_b")
    )
    return out.select("t", F.when(F.col("_nulls") == 0, F.col("_b")).alias("brier"))


def integrated_brier(brier: DataFrame) -> DataFrame:
    """Trapezoid integral of the Brier curve over t divided by the time span.

    The input is one row per grid time (a handful), so a single small window is used.
    """
    w = Window.orderBy("t")
    seg = brier.withColumn("_pt", F.lag("t").over(w)).withColumn("_pb", F.lag("brier").over(w))
    area = (F.col("t") - F.col("_pt")) * (F.col("brier") + F.col("_pb")) / 2
    res = seg.agg(
        F.sum(F.when(F.col("_pt").isNotNull(), area)).alias("_area"),
        F.min("t").alias("_t0"),
        F.max("t").alias("_t1"),
        F.count(F.lit(1)).alias("_k"),
        F.count_if(F.col("brier").isNull()).alias("_nulls"),
    )
    ok = (F.col("_k") >= 2) & (F.col("_nulls") == 0)
    return res.select(F.when(ok, F.col("_area") / (F.col("_t1") - F.col("_t0"))).alias("integrated_brier"))


def dynamic_auc(
    test_grid: DataFrame,
    g_curve: list[tuple[float, float]],
    km_curve: list[tuple[float, float]],
    event: str = "event",
    time: str = "time",
    risk: str = "risk",
) -> DataFrame:
    """Cumulative/dynamic AUC at each grid time and its mean weighted by drops in test Kaplan-Meier.

    ``test_grid`` is one row per (test row, t). Cases (event by t) carry weight
    1 / G(time); controls are rows with time > t. A time with a case whose G is 0 has
    no AUC. Control counts below each case risk come from a running sum over risk within t.
    """
    d = test_grid.where(F.col(risk).isNotNull())
    is_case = F.col(event) & (F.col(time) <= F.col("t"))
    is_ctrl = F.col(time) > F.col("t")
    w = F.try_divide(F.lit(1.0), step_lookup(g_curve, F.col(time)))
    counts = d.groupBy("t", F.col(risk).cast("double").alias("_s")).agg(
        F.sum(F.when(is_case, w).otherwise(0.0)).alias("_wcase"),
        F.count_if(is_case & w.isNull()).alias("_open"),
        F.sum(F.when(is_ctrl, 1.0).otherwise(0.0)).alias("_ctrl"),
    )
    cum = running_totals(counts, ["t"], ["_s"], ["_ctrl"])
    below = F.col("_ctrl_cum") - F.col("_ctrl")
    per_t = cum.groupBy("t").agg(
        F.sum(F.col("_wcase") * (below + F.lit(0.5) * F.col("_ctrl"))).alias("_num"),
        F.sum("_wcase").alias("_wc"),
        F.sum("_ctrl").alias("_nc"),
        F.sum("_open").alias("_open"),
    )
    auc = F.when((F.col("_open") == 0) & (F.col("_wc") > 0) & (F.col("_nc") > 0), F.col("_num") / (F.col("_wc") * F.col("_nc")))
    per_t = per_t.select("t", auc.alias("auc"))
    km_t = step_lookup(km_curve, F.col("t"))
    wt = Window.orderBy("t")
    per_t = per_t.withColumn("_km", km_t).withColumn("_drop", F.coalesce(F.lag("_km").over(wt), F.lit(1.0)) - F.col("_km"))
    tot = Window.partitionBy()
    num = F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("_drop"))).over(tot)
    den = F.sum(F.when(F.col("auc").isNotNull(), F.col("_drop"))).over(tot)
    return per_t.select("t", "auc", F.try_divide(num, den).alias("mean_auc"))
