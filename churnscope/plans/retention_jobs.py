"""What the survival data and the churn logit say to those who run the portfolio."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.ordered import running_totals
from churnscope.operators import features as fe
from churnscope.operators import logit as lg
from churnscope.operators import snapshots as sn
from churnscope.operators import survival as sv
from churnscope.operators.cleaning import keep_last_per_key
from churnscope.operators.metrics import auc_by_group
from churnscope.plans.panel_jobs import imputed_survival_panel, prepare_survival_panel
from churnscope.schema import CORE, COVERAGE, ENTITY, EVENT, PERIOD, ROW_ID, VERSION_YEAR
from churnscope.session import cut_lineage

#: Arms of the welcome discount and the second programme: 1 was offered neither, 4 both.
ARMS = (1, 2, 3, 4)
NORMAL_95 = 1.96


def survival_by_arm(targets: DataFrame) -> DataFrame:
    """Survival of each arm at every time of ``targets`` (eligibility_cat, event, time), and its difference from arm 1.

    Intervals follow from the variance of a Kaplan-Meier curve. Survival is null once no policy of
    the arm is left, and its standard error where survival is 0 or null.
    """
    counts = sv.risk_set_counts(targets.where("eligibility_cat is not null"), ["eligibility_cat"])
    grid = counts.select("time").distinct().select("time", F.explode(F.array(*map(F.lit, ARMS))).alias("eligibility_cat"))
    grid = grid.join(counts.select("eligibility_cat").distinct(), "eligibility_cat", "left_semi")
    rows = grid.join(counts, ["eligibility_cat", "time"], "left").fillna(0, ["_n", "events"])
    later = Window.partitionBy("eligibility_cat").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("eligibility_cat").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at_risk", F.sum("_n").over(later))
    left = F.col("at_risk") - F.col("events")
    stay = F.when(F.col("at_risk") > 0, left / F.col("at_risk"))
    spread = F.when(left > 0, F.col("events") / (F.col("at_risk") * left))
    rows = rows.withColumn("survival", F.when(F.col("at_risk") > 0, F.product(stay).over(earlier)))
    rows = rows.withColumn("std_error", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(F.sum(spread).over(earlier))))
    neither = lambda c: F.max(F.when(F.col("eligibility_cat") == 1, F.col(c))).over(Window.partitionBy("time"))
    rows = rows.withColumns({"_survival": neither("survival"), "_error": neither("std_error")})
    rows = rows.withColumn("effect", F.when(F.col("eligibility_cat") != 1, F.col("survival") - F.col("_survival")))
    margin = NORMAL_95 * F.sqrt(F.col("std_error") ** 2 + F.col("_error") ** 2)
    return rows.select(
        F.col("eligibility_cat").cast("int"), F.col("time").cast("double"), F.col("at_risk").cast("long"), F.col("events").cast("long"),
        "survival", "std_error", "effect", (F.col("effect") - margin).alias("effect_low"), (F.col("effect") + margin).alias("effect_high"),
    )


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the welcome discount and the second programme do to retention, with intervals."""
    snapshot = sn.terminal_snapshot(prepare_survival_panel(spark, data_dir))
    event = F.when(F.col(EVENT) == 1, True).when(F.col(EVENT) == 0, False)
    return survival_by_arm(snapshot.select("eligibility_cat", event.alias("event"), F.col(PERIOD).cast("double").alias("time")))


def rank_by_loss(scored: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 for the greatest expected_loss, nulls last, ties by policy. No task sorts all rows."""
    keyed = scored.withColumns({"_none": F.col("expected_loss").isNull(), "_minus": -F.col("expected_loss"), "_one": F.lit(1)})
    ranked = running_totals(keyed, [], ["_none", "_minus", ENTITY], ["_one"])
    return ranked.withColumn("risk_rank", F.col("_one_cum").cast("long")).drop("_none", "_minus", "_one", "_one_cum")


def fit_until(panel: DataFrame, trained: Column, scored: Column) -> tuple[DataFrame, lg.LogitFit | None]:
    """The churn logit of the ``trained`` rows of the imputed ``panel``, and the design of the ``scored`` ones.

    A period that the trained rows lack takes the baseline of the latest one they have. The fit is
    None if there are no trained rows.
    """
    known = sorted(r[0] for r in panel.where(trained & F.col(PERIOD).isNotNull()).select(PERIOD).distinct().collect())
    if not known:
        return panel.where(scored), None
    period = F.when(F.col(PERIOD).isNull() | F.col(PERIOD).isin(known), F.col(PERIOD)).otherwise(F.lit(known[-1]))
    facts = {
        "_trained": trained, "_scored": scored, "_year": F.col(VERSION_YEAR), "period": F.col(PERIOD), "premium": F.exp("log_total_premium"),
    }
    used = panel.where(trained | scored).withColumns(facts).withColumn(PERIOD, period)
    rows, features = fe.person_period_design(used, carried=tuple(facts))
    return rows.where("_scored"), lg.fit_logit(rows.where("_trained"), features, EVENT)


def renewal_risk_list(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Policies in force in ``year``, ranked by the premium expected to be lost to churn.

    The churn logit is fitted on earlier years.
    """
    panel = cut_lineage(imputed_survival_panel(spark, data_dir).select(*fe.DESIGN_INPUTS, VERSION_YEAR))
    rows, fit = fit_until(panel, F.col(VERSION_YEAR) < year, F.col(VERSION_YEAR) == year)
    if fit is None:
        schema = f"{ENTITY} string, {ROW_ID} long, period int, premium double, churn_probability double, expected_loss double, risk_rank long"
        return spark.createDataFrame([], schema)
    last = F.row_number().over(Window.partitionBy(ENTITY).orderBy(F.desc(ROW_ID)))
    current = lg.predict_hazard(rows, fit, "churn_probability").withColumn("_last", last)
    current = current.where((F.col("_last") == 1) & (F.col(EVENT) == 0))
    current = current.withColumn("expected_loss", F.col("churn_probability") * F.col("premium"))
    columns = [ENTITY, ROW_ID, "period", "premium", "churn_probability", "expected_loss"]
    return rank_by_loss(current.select(*columns)).select(*columns, "risk_rank")


def later_years(panel: DataFrame, cutoff: int, end_year: int) -> DataFrame:
    """(cutoff, test_year, d_churn, p) of the rows after ``cutoff`` and before ``end_year``.

    ``p`` is the churn probability by the logit of the years up to ``cutoff``: null for rows with a
    null covariate, and for all rows where those years have no finite best fit.
    """
    year = F.col(VERSION_YEAR)
    rows, fit = fit_until(panel, year <= cutoff, (year > cutoff) & (year < end_year))
    if fit is None or not fit.converged:
        scored = rows.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = lg.predict_hazard(rows, fit, "p")
    return scored.select(F.lit(cutoff).alias("cutoff"), (year if fit is None else F.col("_year")).alias("test_year"), EVENT, "p")


def forecast_quality(scored: DataFrame) -> DataFrame:
    """Expected and observed churn, Brier score and AUC per (cutoff, test_year) of ``later_years`` rows."""
    key = ["cutoff", "test_year"]
    totals = scored.groupBy(*key).agg(
        F.count("*").alias("rows"), F.count_if(F.col(EVENT) == 1).alias("churned"), F.sum("p").alias("expected"),
        F.avg((F.col("p") - F.col(EVENT)) ** 2).alias("brier"),
    )
    return totals.join(auc_by_group(scored, key, EVENT, "p").select(*key, "auc"), key, "left")


def forecast_backtest(spark: SparkSession, data_dir: str, cutoffs: tuple[int, ...] = (2020, 2021, 2022), end_year: int = 2024) -> DataFrame:
    """How well the churn logit forecasts the years after each cutoff, and how fast it ages.

    ``end_year`` is the first year that isn't complete yet.
    """
    panel = cut_lineage(imputed_survival_panel(spark, data_dir).select(*fe.DESIGN_INPUTS, VERSION_YEAR))
    return forecast_quality(cut_lineage(reduce(DataFrame.unionByName, [later_years(panel, c, end_year) for c in cutoffs])))


#: What customers of different arms should have in common at the start.
BALANCED = CORE + COVERAGE + ["n_supplementary_coverages"]


def covariate_balance(starts: DataFrame, covariates: list[str]) -> DataFrame:
    """Mean and spread of each covariate by arm, and the standardised difference from arm 1.

    ``starts`` holds one row per policy with ``eligibility_cat``. The difference is in units of the two
    arms' pooled standard deviation, so that it doesn't depend on the covariate's unit.
    """
    sums = [f(c).alias(f"_{name}_{c}") for c in covariates for name, f in (("n", F.count), ("mean", F.avg), ("std", F.stddev_samp))]
    wide = starts.where("eligibility_cat is not null").groupBy("eligibility_cat").agg(*sums)
    each = [
        F.struct(F.lit(c).alias("covariate"), F.col(f"_n_{c}").alias("policies"), F.col(f"_mean_{c}").alias("mean"), F.col(f"_std_{c}").alias("std"))
        for c in covariates
    ]
    rows = wide.select(F.col("eligibility_cat").cast("int"), F.inline(F.array(*each)))
    neither = lambda c: F.max(F.when(F.col("eligibility_cat") == 1, F.col(c))).over(Window.partitionBy("covariate"))
    spread = F.sqrt((F.col("std") ** 2 + neither("std") ** 2) / 2)
    return rows.withColumn("difference", F.when((F.col("eligibility_cat") != 1) & (spread > 0), (F.col("mean") - neither("mean")) / spread))


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the programme arms had similar customers at the start, before their retention is compared."""
    starts = prepare_survival_panel(spark, data_dir).where(F.col(PERIOD) == 0)
    return covariate_balance(keep_last_per_key(starts, [ENTITY]), BALANCED)


def premium_per_start(rows: DataFrame) -> DataFrame:
    """Premium collected per started policy up to each period of each arm, and its gain over arm 1.

    ``rows`` hold one row per policy and period with ``eligibility_cat``, the period, churn and
    ``premium``. A period's premium counts by the share of policies that get there.
    """
    totals = rows.where("eligibility_cat is not null").groupBy(F.col("eligibility_cat").cast("int"), F.col(PERIOD).cast("int").alias("period")).agg(
        F.count("*").alias("policies"), F.count_if(F.col(EVENT) == 1).alias("churned"), F.avg("premium").alias("mean_premium")
    )
    # One row per arm and period is left, so these windows are tiny.
    so_far = Window.partitionBy("eligibility_cat").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("eligibility_cat").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    stay = 1 - F.col("churned") / F.col("policies")
    totals = totals.withColumn("reach", F.coalesce(F.product(stay).over(before), F.lit(1.0)))
    gaps = F.count_if(F.col("mean_premium").isNull()).over(so_far)
    totals = totals.withColumn("premium_per_start", F.when(gaps == 0, F.sum(F.col("reach") * F.col("mean_premium")).over(so_far)))
    neither = F.max(F.when(F.col("eligibility_cat") == 1, F.col("premium_per_start"))).over(Window.partitionBy("period"))
    return totals.withColumn("gain", F.when(F.col("eligibility_cat") != 1, F.col("premium_per_start") - neither))


def discount_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the premium kept through retention outweighs the premium given up by the programmes."""
    panel = imputed_survival_panel(spark, data_dir).withColumn("premium", F.exp("log_total_premium"))
    return premium_per_start(keep_last_per_key(panel, [ENTITY, PERIOD]))
