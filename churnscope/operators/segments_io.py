"""Joins of the panel with the label table and the train/test manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.schema import ENTITY


def policy_label(labels: DataFrame, label_col: str = "cluster_k_prototypes_2") -> DataFrame:
    """One label per policy; a policy whose label rows disagree gets null (unmatched)."""
    return labels.groupBy(ENTITY).agg(
        F.when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias("_label")
    )


def attach_segments(
    df: DataFrame, labels: DataFrame, label_col: str = "cluster_k_prototypes_2", mode: str = "keep_null"
) -> DataFrame:
    """Left-join a policy's segment label onto each panel row as ``cluster``.

    mode 'keep_null' keeps the label and null when unmatched; 'shifted' gives
    label + 1 and 0 when unmatched. The label table is reduced to one row per
    policy first, so panel rows are never multiplied. Both sides grow with the
    data, so the join is left to Catalyst and AQE rather than forced to broadcast.
    """
    lab = policy_label(labels, label_col)
    out = df.join(lab, on=ENTITY, how="left")
    if mode == "keep_null":
        cluster = F.col("_label")
    elif mode == "shifted":
        cluster = F.coalesce(F.col("_label") + 1, F.lit(0))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.withColumn("cluster", cluster.cast("int")).drop("_label")


def split_by_manifest(df: DataFrame, manifest: DataFrame, unlisted: str = "test") -> DataFrame:
    """Tag rows 'train' or 'test' from the manifest; ``unlisted`` decides absent policies.

    A policy listed as test anywhere is test. tt_split is 1 for test rows.
    """
    if unlisted not in ("train", "test"):
        raise ValueError("unlisted must be 'train' or 'test'")
    keys = manifest.groupBy(ENTITY).agg(F.max((F.col("split") == "test").cast("int")).alias("_is_test"))
    out = df.join(keys, on=ENTITY, how="left")
    is_test = F.coalesce(F.col("_is_test"), F.lit(1 if unlisted == "test" else 0))
    return (
        out.withColumn("split", F.when(is_test == 1, F.lit("test")).otherwise(F.lit("train")))
        .withColumn("tt_split", is_test.cast("int"))
        .drop("_is_test")
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys.select(ENTITY), on=ENTITY, how="left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys.select(ENTITY), on=ENTITY, how="left_anti")
