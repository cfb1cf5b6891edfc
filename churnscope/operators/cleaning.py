"""Panel repair: cohort filters, deduplication, event and discount repair, penalties.

Every operator maps a panel DataFrame to a panel DataFrame. Windows are always
partitioned by the policy key, whose groups hold one row per policy year, so
they stay small and spread evenly however large the panel grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scalar import eligibility_flag, has_ncb_code, strip_quotes
from churnscope.schema import (
    END_YEAR,
    ENTITY,
    EVENT,
    MUTATION_AMOUNTS,
    PERIOD,
    ROW_ID,
    START_YEAR,
    SURVIVAL_DROPPED,
    VERSION_YEAR,
)


def cohort_filter(df: DataFrame, min_year: int, drop_version_year: int | None = None) -> DataFrame:
    """Keep policies started in or after ``min_year``; optionally drop one version year.

    A null start year is dropped; a null version year stays. Both predicates reach
    the Parquet scan as pushed filters.
    """
    out = df.filter(F.col(START_YEAR) >= F.lit(min_year))
    if drop_version_year is not None:
        out = out.filter(~F.coalesce(F.col(VERSION_YEAR) == F.lit(drop_version_year), F.lit(False)))
    return out


def require_origin(df: DataFrame, origin: int = 0) -> DataFrame:
    """Keep every row of the policies that have a row at period ``origin``.

    Written as a left-semi join against the distinct keys with an origin row;
    Catalyst shuffles both sides on the policy key once.
    """
    keys = df.filter(F.col(PERIOD) == F.lit(origin)).select(ENTITY).distinct()
    return df.join(keys, on=ENTITY, how="left_semi")


def keep_last_per_key(df: DataFrame, keys: list[str], order_col: str = ROW_ID) -> DataFrame:
    """Keep the row with the largest ``order_col`` within each key group."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_exact_repeats(df: DataFrame, ignore: str = ROW_ID) -> DataFrame:
    """Rows equal in all columns except ``ignore`` (nulls equal) count once; the smallest id is kept."""
    data_cols = [c for c in df.columns if c != ignore]
    kept = df.groupBy(*data_cols).agg(F.min(ignore).alias(ignore))
    return kept.select(*df.columns)


def repair_event_flag(df: DataFrame) -> DataFrame:
    """Churn is 1 where the version year equals the end year; never cleared."""
    return df.withColumn(
        EVENT, F.when(F.col(VERSION_YEAR) == F.col(END_YEAR), F.lit(1)).otherwise(F.col(EVENT))
    )


def reset_discount(df: DataFrame, origin: int) -> DataFrame:
    """The discount multiplier holds only in the first period; elsewhere (null included) it is 1."""
    return df.withColumn(
        "welcome_discount",
        F.when(F.col(PERIOD).eqNullSafe(F.lit(origin)), F.col("welcome_discount")).otherwise(F.lit(1.0)),
    )


def mutation_penalty(df: DataFrame, amount: int = 5) -> DataFrame:
    """Take ``amount`` accident-free years once from hand-added rows with a no-claim change code."""
    hit = F.col("premium_main_coverages").isNull() & has_ncb_code()
    return df.withColumn(
        "accident_free_years",
        F.when(hit, F.col("accident_free_years") - F.lit(amount)).otherwise(F.col("accident_free_years")),
    )


def zero_premium_churn_2019() -> Column:
    return F.coalesce(
        (F.col("total_premium") == 0) & (F.col(EVENT) == 1) & (F.col(VERSION_YEAR) == 2019), F.lit(False)
    )


def clean_panel(df: DataFrame, latest_by: str = ROW_ID) -> DataFrame:
    """Repair for the segmentation and Bayesian paths (1-based periods).

    In order: keep the last row by ``latest_by`` per (policy, raw period); period =
    version year - start year + 1; drop end year 2018; repair churn; discount only
    in period 1; no-claim penalty; drop zero-premium churn rows of 2019.
    """
    out = keep_last_per_key(df, [ENTITY, PERIOD], latest_by)
    out = out.withColumn(PERIOD, (F.col(VERSION_YEAR) - F.col(START_YEAR) + F.lit(1)).cast("int"))
    out = out.filter(~F.coalesce(F.col(END_YEAR) == 2018, F.lit(False)))
    out = repair_event_flag(out)
    out = reset_discount(out, origin=1)
    out = mutation_penalty(out)
    return out.filter(~zero_premium_churn_2019())


def clean_survival_panel(df: DataFrame) -> DataFrame:
    """Repair for the survival path (0-based periods as delivered).

    In order: drop exact repeats; strip apostrophes from postcodes; repair churn;
    discount only in period 0; no-claim penalty; drop zero-premium churn rows of 2019.
    """
    out = drop_exact_repeats(df)
    out = out.withColumn("postcode", strip_quotes(F.col("postcode")))
    out = repair_event_flag(out)
    out = reset_discount(out, origin=0)
    out = mutation_penalty(out)
    return out.filter(~zero_premium_churn_2019())


def sum_columns(cols: list[str]) -> Column:
    """Row-wise sum skipping nulls; all null gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def treatment_variables(df: DataFrame) -> DataFrame:
    """Eligibility flags and arm from the programme label; discount level and receipt per policy.

    wd_level is the smallest non-null multiplier over the policy's rows, taken with
    one window partitioned by policy; wd_received is 1 when it is below 1.
    """
    label = F.col("welcome_discount_control_group")
    wd = eligibility_flag(label, "no WD")
    lpa = eligibility_flag(label, "no LPA")
    level = F.min("welcome_discount").over(Window.partitionBy(ENTITY))
    return (
        df.withColumn("wd_eligible", wd)
        .withColumn("lpa_eligible", lpa)
        .withColumn("eligibility_cat", F.lit(1) + F.col("wd_eligible") + F.lit(2) * F.col("lpa_eligible"))
        .withColumn("wd_level", level)
        .withColumn("wd_received", F.coalesce((F.col("wd_level") < 1).cast("int"), F.lit(0)))
    )


def prepare_survival_panel(df: DataFrame) -> DataFrame:
    """The 0-based survival panel: cohort 2019 on, whole policies with a period 0,
    survival cleaning, summed mutation premiums and treatment flags."""
    out = cohort_filter(df, 2019)
    out = require_origin(out, 0).select(*df.columns)
    out = clean_survival_panel(out)
    out = out.withColumn("premium_mutations", sum_columns(MUTATION_AMOUNTS))
    order = [c for c in df.columns if c not in SURVIVAL_DROPPED] + ["premium_mutations"]
    return treatment_variables(out.select(*order))


def clean_cohort_panel(df: DataFrame, min_year: int, drop_version_year: int | None = None, latest_by: str = ROW_ID) -> DataFrame:
    """Cohort filter followed by the 1-based cleaning of ``clean_panel``."""
    return clean_panel(cohort_filter(df, min_year, drop_version_year), latest_by)
