"""Churn after changes, restated retention, arm balance, payback and forecasts, against plain Python."""

from __future__ import annotations

import math
import random
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from churnscope.plans import change_jobs, retention_jobs
from churnscope.schema import ENTITY, EVENT, MUTATION_AMOUNTS, MUTATION_SLOTS, PERIOD, VERSION_YEAR
from churnscope.session import cut_lineage


def _same(found, expected):
    assert (found is None) == (expected is None)
    assert found is None or found == pytest.approx(expected)


def test_churn_after_each_change(spark):
    random.seed(3)
    rows = []
    for policy in range(60):
        for period in sorted(random.sample(range(1, 6), random.randint(1, 4))):
            held = [(random.choice(["car", "Car", "", "iban"]), random.choice([None, 1.5, -2.0])) for _ in range(random.randint(0, 12))]
            slots = held + [(None, random.choice([None, 9.0]))] * (12 - len(held))
            random.shuffle(slots)
            rows.append((str(policy), period, random.choice([0, 0, 1]), *[c for c, _ in slots], *[a for _, a in slots]))
    columns = [f"{ENTITY} string", f"{PERIOD} int", f"{EVENT} int", *[f"{c} string" for c in MUTATION_SLOTS], *[f"{c} double" for c in MUTATION_AMOUNTS]]
    found = {r["code"]: r for r in change_jobs.churn_by_change(spark.createDataFrame(rows, ", ".join(columns))).collect()}
    churn = {(r[0], r[1]): r[2] for r in rows}
    assert found.keys() == {None, "car", "Car", "", "iban"}
    for code, row in found.items():
        years = [r for r in rows if (code in r[3:15] if code is not None else set(r[3:15]) == {None})]
        amounts = [a for r in years for c, a in zip(r[3:15], r[15:]) if c == code and code is not None and a is not None]
        followed = [r for r in years if r[2] == 0 and (r[0], r[1] + 1) in churn]
        left = sum(churn[r[0], r[1] + 1] for r in followed)
        assert (row["policy_years"], row["followed"], row["churned_next"]) == (len(years), len(followed), left)
        _same(row["mean_change"], mean(amounts) if amounts else None)
        _same(row["churn_rate"], left / len(followed) if followed else None)


def test_balance_does_not_depend_on_units(spark):
    random.seed(5)
    rows = [(random.choice([1, 2, 3, None]), random.choice([None, *range(9)]), 7) for _ in range(200)] + [(4, 3, 7), (5, None, 7)]
    starts = spark.createDataFrame(rows, "eligibility_cat int, years int, same int").withColumn("months", F.col("years") * 12)
    found = {(r[0], r[1]): r for r in retention_jobs.covariate_balance(starts, ["years", "months", "same"]).collect()}
    assert len(found) == 15
    values = {arm: [y for a, y, _ in rows if a == arm and y is not None] for arm in (1, 2, 3, 4, 5)}
    for arm, ages in values.items():
        row = found[arm, "years"]
        assert row["policies"] == len(ages)
        _same(row["mean"], mean(ages) if ages else None)
        _same(row["std"], stdev(ages) if len(ages) > 1 else None)
        known = arm in (2, 3)
        _same(row["difference"], (mean(ages) - mean(values[1])) / math.sqrt((stdev(ages) ** 2 + stdev(values[1]) ** 2) / 2) if known else None)
        _same(found[arm, "months"]["difference"], row["difference"])
        assert found[arm, "same"]["difference"] is None


def test_premium_collected_per_started_policy(spark):
    rows = [(1, 0, 0, 100.0), (1, 0, 1, 300.0), (1, 1, 0, 50.0), (2, 0, 0, 80.0), (2, 0, 0, None), (2, 1, 1, None), (2, 2, 0, 10.0), (None, 0, 0, 1.0)]
    table = spark.createDataFrame(rows, f"eligibility_cat int, {PERIOD} int, {EVENT} int, premium double")
    found = [tuple(r) for r in retention_jobs.premium_per_start(table).orderBy("eligibility_cat", "period").collect()]
    assert found == [
        (1, 0, 2, 1, 200.0, 1.0, 200.0, None), (1, 1, 1, 0, 50.0, 0.5, 225.0, None),
        (2, 0, 2, 0, 80.0, 1.0, 80.0, -120.0), (2, 1, 1, 1, None, 1.0, None, None), (2, 2, 1, 0, 10.0, 0.0, None, None),
    ]


def test_forecast_scores(spark):
    random.seed(8)
    rows = [(2020, random.choice([2021, 2022]), random.randint(0, 1), random.choice([None, 0.1, 0.25, 0.5, 0.7])) for _ in range(120)]
    rows += [(2021, 2022, 0, 0.5), (2022, 2023, 1, None)]
    found = {(r[0], r[1]): r for r in retention_jobs.forecast_quality(spark.createDataFrame(rows, f"cutoff int, test_year int, {EVENT} int, p double")).collect()}
    for (cutoff, year), row in found.items():
        own = [r[2:] for r in rows if r[:2] == (cutoff, year)]
        scored = [(y, p) for y, p in own if p is not None]
        pairs = [(p > q) + (p == q) / 2 for y, p in scored if y for z, q in scored if not z]
        assert (row["rows"], row["churned"]) == (len(own), sum(y for y, _ in own))
        _same(row["expected"], sum(p for _, p in scored) if scored else None)
        _same(row["brier"], mean((p - y) ** 2 for y, p in scored) if scored else None)
        _same(row["auc"], mean(pairs) if pairs else None)


def test_later_churn_changes_no_forecast(spark, data_root):
    panel = cut_lineage(retention_jobs.imputed_survival_panel(spark, f"{data_root}/sf0.01"))
    other = panel.withColumn(EVENT, F.when(F.col(VERSION_YEAR) > 2022, 1 - F.col(EVENT)).otherwise(F.col(EVENT)))
    plain, changed = (sorted(r["p"] for r in retention_jobs.later_years(p, 2022, 2024).where("p is not null").collect()) for p in (panel, other))
    assert len(plain) > 100 and plain == pytest.approx(changed)
