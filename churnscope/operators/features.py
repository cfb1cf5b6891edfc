"""Feature engineering: scaling, dummies, label codes, premium imputation, model designs."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.ordered import running_totals
from churnscope.functions.scalar import strip_quotes
from churnscope.operators.cleaning import clean_cohort_panel, cohort_filter, treatment_variables
from churnscope.operators.segments_io import attach_segments, split_by_manifest
from churnscope.schema import CORE, COVERAGE, ENTITY, EVENT, PERIOD, ROW_ID, VERSION_YEAR
from churnscope.session import cut_lineage

# ---------------------------------------------------------------- scaling


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column over non-null values (one aggregate).

    The fitted state is two numbers per column; it is returned to the driver and
    applied as literals, so transforming needs no join.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """z = (x - mean) / std; a constant column gives 0; null stays null."""
    out = df
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        out = out.withColumn(c, z)
    return out


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    return apply_standardizer(df, fit_standardizer(df, cols))


# ---------------------------------------------------------------- dummies


def dummy_name(prefix: str, value) -> str:
    return f"{prefix}_{re.sub(r'[^a-zA-Z0-9]', '_', str(value))}"


def fit_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Distinct non-null levels of each categorical column (a small vocabulary per column)."""
    levels = {}
    for c in cols:
        levels[c] = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect())
    return levels


def one_hot(df: DataFrame, levels: dict[str, list], drop_levels: dict[str, object] | None = None) -> DataFrame:
    """One 0/1 column per level; null gives zeros; the named base levels get no column."""
    drop_levels = drop_levels or {}
    named: dict[str, list[tuple[str, object]]] = {}
    for c, values in levels.items():
        for v in values:
            if c not in drop_levels or v != drop_levels[c]:
                named.setdefault(dummy_name(c, v), []).append((c, v))
    shared = {name: pairs for name, pairs in named.items() if len(pairs) > 1}
    if shared:
        raise ValueError(f"levels that need the same column name: {shared}")
    return df.withColumns({name: F.col(c).eqNullSafe(F.lit(v)).cast("int") for name, [(c, v)] in named.items()})


# The levels that always have a column, in the order the report shows them; other levels follow sorted.
FUEL_ORDER = ["benzine", "diesel", "electro", "gas", "hybride"]
CHANNEL_ORDER = ["Online", "Comparer"]


def _ordered(found: list, preferred: list) -> list:
    return preferred + [v for v in found if v not in preferred]


def one_hot_categories(df: DataFrame) -> DataFrame:
    """fuel_type and sales_channel dummies without the base levels 'anders' and 'Other'."""
    levels = fit_levels(df, ["fuel_type", "sales_channel"])
    levels = {
        "fuel_type": _ordered([v for v in levels["fuel_type"] if v != "anders"], FUEL_ORDER),
        "sales_channel": _ordered([v for v in levels["sales_channel"] if v != "Other"], CHANNEL_ORDER),
    }
    out = one_hot(df, levels)
    names = [dummy_name(c, v) for c, vs in levels.items() for v in vs]
    return out.select(ROW_ID, *names)


# ---------------------------------------------------------------- label codes


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code) with codes 0..n-1 in sorted value order over the distinct non-null values.

    The distinct values are ranked range by range, so no single task sorts the whole vocabulary.
    """
    values = df.select(F.col(col).cast("string").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranked = running_totals(values.withColumn("_one", F.lit(1)), [], ["_v"], ["_one"])
    return ranked.select(F.col("_v").alias(col), (F.col("_one_cum") - 1).cast("int").alias(f"{col}_label"))


def label_encode(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_label`` codes fitted on ``fit_on`` (default: ``df``); unseen or null gives null."""
    source = fit_on if fit_on is not None else df
    out = df
    for c in cols:
        codes = label_codes(source, c)
        out = out.join(codes, on=out[c].cast("string").eqNullSafe(codes[c]), how="left").drop(codes[c])
    return out


def encode_panel(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unquote postcodes and add label codes of the given category columns."""
    out = df.withColumn("postcode", strip_quotes(F.col("postcode")))
    return label_encode(out, cols)


# ---------------------------------------------------------------- premium imputation


def impute_premium(panel: DataFrame, labels_cluster: DataFrame) -> DataFrame:
    """Replace zero and missing premiums, then take logs.

    ``panel`` is the survival panel, ``labels_cluster`` the same rows with a
    ``cluster`` column. Initial price is the first row's premium; a zero one
    takes the mean non-zero initial price of its cluster (each policy once). A
    zero period-0 premium takes the initial price; remaining zeros and nulls
    take the last earlier non-zero value of the policy (a leading gap stays null).
    """
    w_order = Window.partitionBy(ENTITY).orderBy(PERIOD, ROW_ID)
    df = labels_cluster.withColumn("_first", F.first("total_premium").over(w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    per_policy = df.select(ENTITY, "cluster", "_first").distinct()
    means = (
        per_policy.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.avg(F.nullif(F.col("_first"), F.lit(0.0))).alias("_cluster_mean"))
    )
    # One row per cluster, so the panel stays where it is: dealt out by cluster, most of it would be in a few tasks.
    df = df.join(F.broadcast(means), on="cluster", how="left")
    initial = F.when(F.col("_first") == 0, F.col("_cluster_mean")).otherwise(F.col("_first"))
    df = df.withColumn("initial_price", initial)
    fixed = F.when((F.col(PERIOD) == 0) & (F.col("total_premium") == 0), F.col("initial_price")).otherwise(
        F.col("total_premium")
    )
    df = df.withColumn("_p", fixed)
    filled = F.last(F.nullif(F.col("_p"), F.lit(0.0)), ignorenulls=True).over(
        w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("total_premium", filled).withColumn("log_total_premium", F.log(F.col("total_premium")))
    return df.drop("_first", "_cluster_mean", "_p")


# ---------------------------------------------------------------- model designs

PANEL_COVARIATES = [
    "log_total_premium", "accident_free_years", "car_value", "customer_age", "age_car", "n_supplementary_coverages",
    "wd_eligible", "lpa_eligible",
]
REGIME_COVARIATES = (
    PANEL_COVARIATES
    + ["cluster_1"]
    + [f"fuel_type_{v}" for v in FUEL_ORDER]
    + [f"sales_channel_{v}" for v in CHANNEL_ORDER]
    + COVERAGE
)
#: What the person-period design takes from the panel.
DESIGN_INPUTS = [
    ROW_ID, ENTITY, PERIOD, EVENT, "wd_received", "welcome_discount", "cluster", "fuel_type", "sales_channel", *PANEL_COVARIATES, *COVERAGE
]


def regime_interactions(df: DataFrame, cols: list[str], treatment: str = "wd_received") -> DataFrame:
    """For each covariate x: WD_x = x * w and x is overwritten with x * (1 - w)."""
    w = F.col(treatment).cast("double")
    out = df.withColumns({f"WD_{c}": F.col(c).cast("double") * w for c in cols})
    return out.withColumns({c: F.col(c).cast("double") * (F.lit(1.0) - w) for c in cols})


def recombine_regimes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Undo ``regime_interactions``: x = x + WD_x."""
    return df.withColumns({c: F.col(c) + F.col(f"WD_{c}") for c in cols}).drop(*[f"WD_{c}" for c in cols])


class DesignRecord(NamedTuple):
    """How a design was made: the dummies of each encoded column with their levels, and the columns split by treatment."""

    dummies: dict[str, dict[str, object]]
    split: list[str]


def decode_dummies(record: DesignRecord, col: str, none: object = None) -> Column:
    """The level of ``col`` whose dummy is 1, the first if several are; ``none`` if no dummy is."""
    found = [F.when(F.col(name) == 1, F.lit(level)) for name, level in record.dummies[col].items()]
    return F.coalesce(*found, F.lit(none))


def decode_design(design: DataFrame, record: DesignRecord) -> DataFrame:
    """Add what the panel said before encoding: each dummy column's level as ``decoded_<col>``, and split columns whole."""
    out = recombine_regimes(design, record.split)
    return out.withColumns({f"decoded_{col}": decode_dummies(record, col) for col in record.dummies})


def person_period_design(
    imputed: DataFrame, scale_cols: tuple[str, ...] = ("car_value",), carried: tuple[str, ...] = ()
) -> tuple[DataFrame, list[str]]:
    """The rows and feature names of ``recorded_design``."""
    return recorded_design(imputed, scale_cols, carried)[:2]


def recorded_design(
    imputed: DataFrame, scale_cols: tuple[str, ...] = ("car_value",), carried: tuple[str, ...] = ()
) -> tuple[DataFrame, list[str], DesignRecord]:
    """The discrete-time design: period dummies, discount depth and regime-split covariates.

    Returns rows, feature names, and the record from which the rows can be decoded. Rows keep the policy key, line number, period,
    event and treatment; the input is already one row per policy period, so no
    rows are added. Levels of the period, fuel and channel dummies are fitted
    from the data; base levels anders, Other and cluster 0 get no column.
    ``carried`` names other columns of ``imputed`` to keep, last: the design is several times as
    wide as the panel, so what belongs to its rows is better carried along than joined to them.

    The columns it needs are stored once. Levels and scales are then read from there, and the design
    is a projection of them, however often it is used.
    """
    imputed = cut_lineage(imputed.select(*DESIGN_INPUTS, *[c for c in (*scale_cols, *carried) if c not in DESIGN_INPUTS]))
    levels = fit_levels(imputed, [PERIOD, "fuel_type", "sales_channel"])
    fuels = _ordered([v for v in levels["fuel_type"] if v != "anders"], FUEL_ORDER)
    channels = _ordered([v for v in levels["sales_channel"] if v != "Other"], CHANNEL_ORDER)
    df = one_hot(imputed, {PERIOD: levels[PERIOD], "fuel_type": fuels, "sales_channel": channels})
    for v in FUEL_ORDER:
        if v not in fuels:
            df = df.withColumn(f"fuel_type_{v}", F.lit(0))
    for v in CHANNEL_ORDER:
        if v not in channels:
            df = df.withColumn(f"sales_channel_{v}", F.lit(0))
    df = df.withColumn("cluster_1", F.col("cluster").eqNullSafe(F.lit(1)).cast("int"))
    df = df.withColumn("discount_depth", F.lit(1.0) - F.col("welcome_discount"))
    df = standardize(df, list(scale_cols))
    extra = [dummy_name("fuel_type", v) for v in fuels if v not in FUEL_ORDER] + [
        dummy_name("sales_channel", v) for v in channels if v not in CHANNEL_ORDER
    ]
    covariates = REGIME_COVARIATES + extra
    df = regime_interactions(df, covariates)
    period_terms = [dummy_name(PERIOD, p) for p in levels[PERIOD]]
    features = period_terms + ["discount_depth"] + covariates + [f"WD_{c}" for c in covariates]
    keep = [ROW_ID, ENTITY, PERIOD, EVENT, "wd_received"] + features
    encoded = {PERIOD: levels[PERIOD], "fuel_type": fuels, "sales_channel": channels}
    dummies = {col: {dummy_name(col, level): level for level in found} for col, found in encoded.items()}
    return df.select(*keep, *carried), features, DesignRecord(dummies, covariates)


def hierarchical_design(raw: DataFrame, labels: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bayesian cohort rows indexed by period t and arm e, with covariates i_1..i_4 and k_1..k_5.

    Cohort 2021 on without version year 2024, 1-based cleaning, treatment flags,
    shifted segment labels (0 unmatched) and the manifest with unlisted policies
    in training. Rows with a null arm are excluded.
    """
    panel = clean_cohort_panel(raw, 2021, 2024)
    panel = treatment_variables(panel)
    panel = attach_segments(panel, labels, mode="shifted")
    panel = split_by_manifest(panel, manifest, unlisted="train")
    panel = panel.filter(F.col("eligibility_cat").isNotNull())
    cols = [
        F.col(ROW_ID),
        F.col("cluster").cast("int").alias("c"),
        F.col(PERIOD).cast("int").alias("t"),
        F.col("eligibility_cat").cast("int").alias("e"),
        F.col(EVENT).cast("int").alias("y"),
    ]
    cols += [F.col(c).cast("double").alias(f"i_{j + 1}") for j, c in enumerate(CORE)]
    cols += [
        F.col(c).cast("double").alias(f"k_{j + 1}") for j, c in enumerate(COVERAGE + ["n_supplementary_coverages"])
    ]
    cols += [F.col("tt_split").cast("int"), F.col(ENTITY), F.col("wd_received"), F.col(VERSION_YEAR).cast("int").alias("version_year")]
    return panel.select(*cols)
