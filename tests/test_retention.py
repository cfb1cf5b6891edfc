"""Effects of the programmes on retention, the renewal list, and modes for given priors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import optimized_plan

from churnscope.plans import panel_jobs, retention_jobs
from churnscope.schema import ENTITY, EVENT, ROW_ID, VERSION_YEAR
from churnscope.sources.tables import read_table


def test_effects_by_arm_follow_the_formulas(spark):
    rng = np.random.default_rng(4)
    people = [(int(arm), bool(rng.random() < 0.4), float(rng.integers(0, 4 if arm == 2 else 6))) for arm in rng.choice([1, 2, 4], 200)]
    people += [(2, True, 4.0)] * 2 + [(None, True, 9.0), (1, None, 9.0), (1, True, None)]
    got = {(r[0], r[1]): r for r in retention_jobs.survival_by_arm(spark.createDataFrame(people, "eligibility_cat int, event boolean, time double")).collect()}
    known = [p for p in people if None not in p]
    times = sorted({t for _, _, t in known})
    curves = {}
    for arm in (1, 2, 4):
        alive, spread = 1.0, 0.0
        for t in times:
            at_risk = sum(a == arm and s >= t for a, _, s in known)
            events = sum(a == arm and s == t and e for a, e, s in known)
            alive = alive * (1 - events / at_risk) if at_risk else None
            if alive:
                spread += events / (at_risk * (at_risk - events))
            curves[arm, t] = (at_risk, events, alive, alive * math.sqrt(spread) if alive else None)
    assert got.keys() == curves.keys()
    for (arm, t), (at_risk, events, alive, error) in curves.items():
        row, base = got[arm, t], curves[1, t]
        assert (row["at_risk"], row["events"]) == (at_risk, events)
        effect = None if arm == 1 or alive is None or base[2] is None else alive - base[2]
        margin = None if None in (effect, error, base[3]) else 1.96 * math.hypot(error, base[3])
        expected = [alive, error, effect, None if margin is None else effect - margin, None if margin is None else effect + margin]
        for found, value in zip(row[4:], expected):
            assert found is None if value is None else found == pytest.approx(value)
    assert got[2, 5.0]["survival"] is None


def test_costliest_policies_come_first(spark):
    rows = [("c", 5.0), ("a", 5.0), ("b", None), ("e", 9.0), ("d", None), ("f", 0.0)]
    ranked = retention_jobs.rank_by_loss(spark.createDataFrame(rows, f"{ENTITY} string, expected_loss double"))
    assert [r[0] for r in ranked.orderBy("risk_rank").collect()] == ["e", "a", "c", "f", "b", "d"]
    assert sorted(r["risk_rank"] for r in ranked.collect()) == [1, 2, 3, 4, 5, 6]


def test_churn_of_the_scored_year_never_changes_the_list(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    raw = read_table(spark, folder, "policy_years")
    other = F.when((F.col(VERSION_YEAR) == 2024) & (F.crc32(ENTITY) % 2 == 0), 1 - F.col(EVENT)).otherwise(F.col(EVENT))
    raw.withColumn(EVENT, other).write.parquet(str(tmp_path / "policy_years.parquet"))
    read_table(spark, folder, "segment_labels").write.parquet(str(tmp_path / "segment_labels.parquet"))
    plain, changed = ({r[ENTITY]: r for r in retention_jobs.renewal_risk_list(spark, path).collect()} for path in (folder, str(tmp_path)))
    both = plain.keys() & changed.keys()
    assert plain.keys() != changed.keys() and len(both) > 100
    for key in both:
        assert plain[key][ROW_ID] == changed[key][ROW_ID]
        one, two = plain[key]["churn_probability"], changed[key]["churn_probability"]
        assert one is two is None or one == pytest.approx(two, rel=1e-6)
    for row in plain.values():
        assert (row["expected_loss"] is None) == (None in (row["churn_probability"], row["premium"]))
        if row["expected_loss"] is not None:
            assert 0 <= row["churn_probability"] <= 1 and row["expected_loss"] == pytest.approx(row["churn_probability"] * row["premium"])
    losses = [r["expected_loss"] for r in sorted(plain.values(), key=lambda r: r["risk_rank"])]
    known = [loss for loss in losses if loss is not None]
    assert losses[: len(known)] == sorted(known, reverse=True)


def test_scored_design_keeps_its_facts_without_a_join(spark, data_root):
    panel = panel_jobs.imputed_survival_panel(spark, f"{data_root}/sf0.001")
    rows, fit = retention_jobs.fit_until(panel, F.col(VERSION_YEAR) < 2024, F.col(VERSION_YEAR) == 2024)
    assert fit.converged and {"_year", "period", "premium"} <= set(rows.columns)
    assert "Join" not in optimized_plan(rows)
    expected = panel.where(F.col(VERSION_YEAR) == 2024).select(ROW_ID, F.exp("log_total_premium").alias("premium"))
    assert sorted(rows.select(ROW_ID, "premium").collect()) == sorted(expected.collect())
