"""Panel preparation jobs: cleaning, cross-sections, features, splits and audits."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.scalar import postcode_digit, shorten_postcode
from churnscope.operators import aggregates as agg
from churnscope.operators import cleaning as cl
from churnscope.operators import features as fe
from churnscope.operators import segments_io as sio
from churnscope.operators import snapshots as sn
from churnscope.operators import splits as sp
from churnscope.schema import ENTITY, PANEL_SCHEMA, PERIOD, ROW_ID
from churnscope.session import cut_lineage, published_path
from churnscope.sources.delimited import read_text, write_sorted_text
from churnscope.sources.tables import read_table, write_manifest
from churnscope.sources.versions import publish

PANEL_OUT = PANEL_SCHEMA.fieldNames()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_years")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract repaired for the segmentation and Bayesian paths."""
    return cl.clean_panel(_raw(spark, data_dir)).select(*PANEL_OUT)


def clean_survival_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract repaired for the survival path."""
    return cl.clean_survival_panel(_raw(spark, data_dir)).select(*PANEL_OUT)


def cohort_panel(spark: SparkSession, data_dir: str, min_year: int = 2021, drop_version_year: int | None = 2024) -> DataFrame:
    """Policies of the Bayesian cohort (2021 on), without the incomplete version year 2024."""
    return cl.cohort_filter(_raw(spark, data_dir), min_year, drop_version_year).select(*PANEL_OUT)


def require_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole policies that have a period-0 row."""
    return cl.require_origin(_raw(spark, data_dir), 0).select(*PANEL_OUT)


def prepare_survival_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-based survival panel with treatment flags."""
    return cl.prepare_survival_panel(_raw(spark, data_dir))


def survival_panel_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = cl.prepare_survival_panel(_raw(spark, data_dir))
    return sio.attach_segments(panel, read_table(spark, data_dir, "segment_labels"), mode="keep_null")


def imputed_survival_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = survival_panel_with_cluster(spark, data_dir)
    return fe.impute_premium(panel, panel)


def impute_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival panel premiums with zeros and gaps imputed, in logs."""
    out = imputed_survival_panel(spark, data_dir)
    return out.select(ROW_ID, ENTITY, PERIOD, F.col("cluster").cast("int"), "initial_price", "log_total_premium")


def export_survival_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival panel with imputed log premiums and segments, handed over to other studies as sorted text.

    The text is a published table: each run replaces it. The result is what the text gives back.
    """
    order = [ENTITY, PERIOD, ROW_ID]
    panel = imputed_survival_panel(spark, data_dir)
    kept = [c for c in panel.columns if c not in ("total_premium", "initial_price", "log_total_premium", "cluster")]
    names = [*kept[: kept.index("premium_supplementary_coverages") + 1], "total_premium", *kept[kept.index("premium_supplementary_coverages") + 1 :]]
    rows = panel.withColumns({"total_premium": F.col("log_total_premium"), "cluster": F.col("cluster").cast("int")})
    rows = cut_lineage(rows.select(ROW_ID, *[c for c in names if c != ROW_ID], "cluster"))
    folder = publish(rows, published_path(spark, data_dir, "survival_panel_text"), lambda df, path: write_sorted_text(df, path, order))
    return read_text(spark, folder, rows.schema)


def postcode_features(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Shortened numeric postcode area and single digits of every raw row."""
    raw = _raw(spark, data_dir)
    pc = F.col("postcode")
    return raw.select(
        ROW_ID, shorten_postcode(pc, digits).alias("postcode_short"), *[postcode_digit(pc, i).alias(f"digit_{i}") for i in range(4)]
    )


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the raw extract."""
    return agg.describe_numeric(_raw(spark, data_dir))


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-year rows of the cleaned 2019-on cohort."""
    return sn.segmentation_baseline(_raw(spark, data_dir)).select(*PANEL_OUT)


def terminal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known non-null value of every column per policy of the survival panel."""
    return sn.terminal_snapshot(cl.prepare_survival_panel(_raw(spark, data_dir)))


def temporal_split(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Bayesian cohort rows labelled train or forecast test for horizon h."""
    panel = cl.clean_cohort_panel(_raw(spark, data_dir), 2021, 2024)
    return sp.temporal_split(panel, h).select(*PANEL_OUT, "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores (population std) of six numeric columns over all raw rows."""
    cols = ["customer_age", "accident_free_years", "car_value", "age_car", "weight", "n_supplementary_coverages"]
    return fe.standardize(_raw(spark, data_dir), cols).select(ROW_ID, *cols)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel type and sales channel dummies of every raw row."""
    return fe.one_hot_categories(_raw(spark, data_dir))


def survival_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = sn.terminal_snapshot(cl.prepare_survival_panel(_raw(spark, data_dir)))
    return sn.survival_target(snap)


def survival_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-policy churn event and last observed period."""
    return survival_targets(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of survival policies by discount receipt, saved as a manifest."""
    split = sp.stratified_split(survival_targets(spark, data_dir), "wd_received", test_fraction, seed)
    return write_manifest(split, posixpath.join(published_path(spark, data_dir, "manifests"), f"seed={seed}"))


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds of the training policies."""
    split = sp.stratified_split(survival_targets(spark, data_dir), "wd_received", 0.3, seed)
    return sp.assign_folds(split.filter(F.col("split") == "train"), k, seed)


def attach_segments(spark: SparkSession, data_dir: str, label_col: str = "cluster_k_prototypes_2", mode: str = "keep_null") -> DataFrame:
    """Each raw row with its policy's segment label."""
    out = sio.attach_segments(_raw(spark, data_dir), read_table(spark, data_dir, "segment_labels"), label_col, mode)
    return out.select(ROW_ID, ENTITY, "cluster")


def split_by_manifest(spark: SparkSession, data_dir: str, unlisted: str = "test") -> DataFrame:
    """Each raw row tagged train or test from the holdout manifest."""
    out = sio.split_by_manifest(_raw(spark, data_dir), read_table(spark, data_dir, "holdout_keys"), unlisted)
    return out.select(ROW_ID, ENTITY, "split", "tt_split")


def bayes_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.hierarchical_design(
        _raw(spark, data_dir), read_table(spark, data_dir, "segment_labels"), read_table(spark, data_dir, "holdout_keys")
    )


HIER_COLUMNS = [ROW_ID, "c", "t", "e", "y", "i_1", "i_2", "i_3", "i_4", "k_1", "k_2", "k_3", "k_4", "k_5", "tt_split"]


def hierarchical_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian cohort rows indexed by period and arm with their covariates."""
    return bayes_design(spark, data_dir).select(*HIER_COLUMNS)


def observed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn and retention by period and arm, and by discount received."""
    panel = cl.treatment_variables(cl.clean_cohort_panel(_raw(spark, data_dir), 2019))
    return agg.observed_retention(panel)


def repair_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw extract that each repair rule touches."""
    return agg.repair_rule_counts(_raw(spark, data_dir))


def approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of premiums, car value and age."""
    probs = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]
    cols = ["total_premium", "premium_main_coverages", "car_value", "customer_age"]
    return agg.approx_quantiles(_raw(spark, data_dir), cols, probs)


def approx_policies_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct policies and exact rows per cleaned postcode."""
    return agg.approx_policies_per_postcode(_raw(spark, data_dir))


def retention_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of policies surviving each year, with and without a welcome discount.

    Survival panel, terminal snapshot and survival target per policy, then a
    Kaplan-Meier table per discount group.
    """
    from churnscope.operators.survival import kaplan_meier

    return kaplan_meier(survival_targets(spark, data_dir), by=["wd_received"])


def ingest_policy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated panel written with its quarantine table, re-read from storage."""
    from churnscope.sources.ingest import ingest_policy_panel_job

    return ingest_policy_panel_job(spark, data_dir)


def kaplan_meier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk sets, Kaplan-Meier, Nelson-Aalen and censoring curves of the survival targets."""
    from churnscope.operators.survival import kaplan_meier

    return kaplan_meier(survival_targets(spark, data_dir))


def logrank_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best log-rank threshold of customer age, accident-free years, car value and car age."""
    from churnscope.operators.survival import logrank_splits as splits

    feats = ["customer_age", "accident_free_years", "car_value", "age_car"]
    snap = sn.terminal_snapshot(cl.prepare_survival_panel(_raw(spark, data_dir)))
    targets = sn.survival_target(snap).join(snap.select(ENTITY, *feats), on=ENTITY)
    return splits(targets, feats)


def model_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Brier of the logit, forest and Bayesian models by aligned time."""
    from churnscope.operators.reports import model_metric_comparison as compare

    return compare(read_table(spark, data_dir, "model_results"))


def survival_curve_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves of the three models with and without the discount."""
    from churnscope.operators.reports import survival_curve_comparison as compare

    return compare(read_table(spark, data_dir, "model_results"))


def merge_panel_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel table as of the extract, fold the whole change feed into it, and return its rows."""
    from churnscope.sources.deliveries import current_rows, fold_into_extract

    state = fold_into_extract(_raw(spark, data_dir), read_table(spark, data_dir, "panel_deliveries"))
    return current_rows(spark.read.parquet(publish(state, published_path(spark, data_dir, "merged_panel"))))


def stream_panel_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the panel table current from the change feed read as a restartable stream, and return its rows."""
    from churnscope.streaming.deliveries import PanelTable

    table = PanelTable(spark, published_path(spark, data_dir, "streamed_panel"))
    table.start(_raw(spark, data_dir))
    table.follow(data_dir, glob="panel_deliveries.parquet")
    return table.rows()
