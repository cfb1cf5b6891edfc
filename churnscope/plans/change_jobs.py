"""What changes to policies announce, and what corrections to the data move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.aggregates import observed_retention
from churnscope.operators.cleaning import clean_cohort_panel, treatment_variables
from churnscope.schema import ENTITY, EVENT, MUTATION_AMOUNTS, MUTATION_SLOTS, PERIOD, VERSION_YEAR
from churnscope.sources.deliveries import current_rows, fold, start_state
from churnscope.sources.tables import read_table


def churn_by_change(panel: DataFrame) -> DataFrame:
    """Churn in the year after each kind of change, and the mean premium change that went with it.

    Each row of ``panel`` is a policy year with its change codes in slots, whose order doesn't matter.
    Years without any change are counted under a null code. Only years that a policy survived and
    that another one follows tell about churn.
    """
    next_year = Window.partitionBy(ENTITY).orderBy(PERIOD).rangeBetween(1, 1)
    slots = F.array(*[F.struct(F.col(code).alias("code"), F.col(amount).alias("amount")) for code, amount in zip(MUTATION_SLOTS, MUTATION_AMOUNTS)])
    years = panel.select(
        F.filter(slots, lambda s: s["code"].isNotNull()).alias("changes"),
        ((F.col(EVENT) == 0) & (F.count("*").over(next_year) > 0)).alias("followed"),
        (F.count_if(F.col(EVENT) == 1).over(next_year) > 0).alias("churns_next"),
    )
    codes = F.array_distinct(F.transform("changes", lambda s: s["code"]))
    held = years.withColumn("code", F.explode_outer(codes))
    amounts = F.transform(F.filter("changes", lambda s: (s["code"] == F.col("code")) & s["amount"].isNotNull()), lambda s: s["amount"])
    held = held.withColumn("amounts", amounts)
    totals = held.groupBy("code").agg(
        F.count("*").alias("policy_years"),
        F.try_divide(F.sum(F.aggregate("amounts", F.lit(0.0), lambda a, b: a + b)), F.sum(F.size("amounts"))).alias("mean_change"),
        F.count_if("followed").alias("followed"),
        F.count_if(F.col("followed") & F.col("churns_next")).alias("churned_next"),
    )
    return totals.withColumn("churn_rate", F.try_divide("churned_next", "followed"))


def churn_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which changes to a policy announce a departure."""
    return churn_by_change(clean_cohort_panel(read_table(spark, data_dir, "policy_years"), 2019, 2024))


def restated_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Observed retention on two states of the panel, side by side, and how far it moved.

    Both have one row per policy and version year. Groups that one state lacks have no rows there.
    """
    def counts(panel: DataFrame, state: str) -> DataFrame:
        cleaned = treatment_variables(clean_cohort_panel(panel, 2019, latest_by=VERSION_YEAR))
        return observed_retention(cleaned).select("by", "period", "group_value", "rows", "churned", F.lit(state).alias("state"))

    both = counts(before, "before").unionByName(counts(after, "after"))
    of = lambda c, state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col(c))), F.lit(0)).alias(f"{c}_{state}")
    sums = both.groupBy("by", "period", "group_value").agg(*[of(c, state) for state in ("before", "after") for c in ("rows", "churned")])
    for state in ("before", "after"):
        sums = sums.withColumn(f"retention_{state}", 1 - F.try_divide(f"churned_{state}", f"rows_{state}"))
    columns = [f"{c}_{state}" for state in ("before", "after") for c in ("rows", "churned", "retention")]
    return sums.select("by", "period", "group_value", *columns, (F.col("retention_after") - F.col("retention_before")).alias("change"))


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the corrections in the change feed move the reported yearly retention."""
    state = start_state(read_table(spark, data_dir, "policy_years"))
    corrected = fold(state, read_table(spark, data_dir, "panel_deliveries"))
    return restated_retention(current_rows(state), current_rows(corrected))
