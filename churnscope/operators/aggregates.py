"""Aggregations over the panel: summaries, retention tables, audits, approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.ordered import running_totals
from churnscope.functions.scalar import clean_postcode_text, has_ncb_code
from churnscope.schema import END_YEAR, ENTITY, EVENT, PERIOD, ROW_ID, VERSION_YEAR

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (ROW_ID,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows for the given numeric columns, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per column.

    Values are counted per distinct value first (partial aggregation), then the
    cumulative counts are taken blockwise per column; each quantile reads the
    two order statistics around rank q * (n - 1). Returns (column_name, q, value).
    """
    long = _long_form(df, cols)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, ["column_name"], ["value"], ["_c"])
    cum = cum.withColumn("_lo_rank", F.col("_c_cum") - F.col("_c"))  # 0-based rank of first copy
    n = counts.groupBy("column_name").agg(F.sum("_c").alias("_n"))
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    targets = n.select("column_name", "_n", q).withColumn("_pos", F.col("q") * (F.col("_n") - 1))
    targets = targets.withColumn("_k", F.floor("_pos").cast("long")).withColumn("_frac", F.col("_pos") - F.col("_k"))
    # Order statistic k lies in the distinct value whose copies span ranks [lo, cum).
    # targets has (columns x quantiles) rows, a fixed bound, so it is broadcast and
    # the cumulative counts are never shuffled by column name.
    j = cum.alias("c").join(
        F.broadcast(targets).alias("t"),
        (F.col("c.column_name") == F.col("t.column_name"))
        & (
            ((F.col("t._k") >= F.col("c._lo_rank")) & (F.col("t._k") < F.col("c._c_cum")))
            | ((F.col("t._k") + 1 >= F.col("c._lo_rank")) & (F.col("t._k") + 1 < F.col("c._c_cum")))
        ),
    )
    picked = j.groupBy(F.col("t.column_name").alias("column_name"), F.col("t.q").alias("q")).agg(
        F.max(F.when((F.col("t._k") >= F.col("c._lo_rank")) & (F.col("t._k") < F.col("c._c_cum")), F.col("c.value"))).alias("_v0"),
        F.max(F.when((F.col("t._k") + 1 >= F.col("c._lo_rank")) & (F.col("t._k") + 1 < F.col("c._c_cum")), F.col("c.value"))).alias("_v1"),
        F.first("t._frac").alias("_frac"),
    )
    value = F.when(F.col("_v1").isNull(), F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")
    )
    return picked.select("column_name", "q", value.alias("value"))


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of every numeric column."""
    cols = cols or numeric_columns(df)
    long = _long_form(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = (
        exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        .groupBy("column_name")
        .pivot("q", [0.25, 0.5, 0.75])
        .agg(F.first("value"))
        .withColumnsRenamed({"0.25": "q25", "0.5": "q50", "0.75": "q75"})
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def observed_retention(panel: DataFrame) -> DataFrame:
    """Churn and retention by (period, arm) and (period, discount received), as grouping sets."""
    grouped = panel.groupingSets(
        [[PERIOD, "eligibility_cat"], [PERIOD, "wd_received"]], PERIOD, "eligibility_cat", "wd_received"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(EVENT) == 1).alias("churned"),
        F.grouping("eligibility_cat").alias("_g_arm"),
    )
    by = F.when(F.col("_g_arm") == 0, F.lit("arm")).otherwise(F.lit("received"))
    value = F.when(F.col("_g_arm") == 0, F.col("eligibility_cat")).otherwise(F.col("wd_received"))
    rate = F.col("churned") / F.col("rows")
    return grouped.select(
        by.alias("by"),
        F.col(PERIOD).cast("int").alias("period"),
        value.cast("int").alias("group_value"),
        F.col("rows").cast("long"),
        F.col("churned").cast("long"),
        rate.alias("churn_rate"),
        (F.lit(1.0) - rate).alias("retention"),
    )


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles in one pass: rank error at most n / accuracy, exact counts."""
    aggs = []
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q_{c}"))
        aggs.append(F.count(c).alias(f"_n_{c}"))
    found = [F.struct(F.lit(c).alias("column_name"), F.col(f"_q_{c}").alias("values"), F.col(f"_n_{c}").cast("long").alias("n")) for c in cols]
    columns = df.agg(*aggs).select(F.inline(F.array(*found)))
    out = columns.select("column_name", "n", F.posexplode("values").alias("_i", "value"))
    qarr = F.array(*[F.lit(float(p)) for p in probs])
    return out.select("column_name", F.element_at(qarr, F.col("_i") + 1).alias("q"), "n", "value")


def approx_policies_per_postcode(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct policies per cleaned postcode (HyperLogLog++).

    Sketches merge map-side, so a postcode holding a large share of all rows is
    reduced in every task before the shuffle instead of in one task.
    """
    pc = clean_postcode_text(F.col("postcode")).alias("postcode")
    return df.groupBy(pc).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(ENTITY, rsd).cast("long").alias("policies")
    )


def repair_rule_counts(df: DataFrame) -> DataFrame:
    """How many raw rows each repair rule touches (one flag pass and three keyed aggregates)."""
    data_cols = [c for c in df.columns if c != ROW_ID]
    flags = df.agg(
        F.count_if(F.col(END_YEAR) == 2018).alias("end_year_2018"),
        F.count_if(F.col(END_YEAR).isNull()).alias("end_year_null"),
        F.count_if((F.col(VERSION_YEAR) == F.col(END_YEAR)) & (F.col(EVENT) == 0)).alias("missed_churn"),
        F.count_if((F.col("welcome_discount") != 1) & (F.col(PERIOD) != 0)).alias("stray_discount"),
        F.count_if(F.col("premium_main_coverages").isNull() & has_ncb_code()).alias("ncb_penalty"),
        F.count_if(F.col("total_premium") == 0).alias("zero_premium"),
        F.count_if((F.col("total_premium") == 0) & (F.col(EVENT) == 1) & (F.col(VERSION_YEAR) == 2019)).alias(
            "zero_premium_churn_2019"
        ),
        F.count_if(F.col("postcode").contains("'")).alias("quoted_postcode"),
        F.count_if(F.col("postcode").isNull()).alias("null_postcode"),
        F.count_if(F.col("welcome_discount_control_group").isNull()).alias("null_control_group"),
    )
    repeated_key = df.groupBy(ENTITY, PERIOD).count().agg(F.sum(F.col("count") - 1).alias("repeated_key"))
    exact_repeat = df.groupBy(*data_cols).count().agg(F.sum(F.col("count") - 1).alias("exact_repeat"))
    no_origin = (
        df.groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("_n"), F.max((F.col(PERIOD) == 0).cast("int")).alias("_has0"))
        .agg(F.sum(F.when(F.coalesce(F.col("_has0"), F.lit(0)) == 0, F.col("_n")).otherwise(0)).alias("no_origin"))
    )

    def long(wide: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(
            *[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows")) for r in names]
        )
        return wide.select(F.explode(pairs).alias("_r")).select("_r.*")

    flag_names = [f.name for f in flags.schema.fields]
    return (
        long(repeated_key, ["repeated_key"])
        .unionByName(long(exact_repeat, ["exact_repeat"]))
        .unionByName(long(flags, flag_names))
        .unionByName(long(no_origin, ["no_origin"]))
    )
