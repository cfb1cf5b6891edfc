"""Ingest the raw policy-year extract: declared schema, quarantine of invalid rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.scalar import clean_postcode_text
from churnscope.schema import PANEL_SCHEMA
from churnscope.sources.tables import table_path


def invalid_reason():
    """The first validity rule a raw row breaks, or null for a valid row."""
    return (
        F.when(F.col("policy_nr_hashed").isNull(), F.lit("null_policy"))
        .when(F.col("year_initiation_policy").isNull(), F.lit("null_start_year"))
        .when(F.col("year_initiation_policy_version").isNull(), F.lit("null_version_year"))
        .when(F.col("year_initiation_policy_version") < F.col("year_initiation_policy"), F.lit("version_before_start"))
        .when(~F.coalesce(F.col("d_churn").isin(0, 1), F.lit(False)), F.lit("bad_churn_flag"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid panel rows, quarantined rows with a reason).

    Both sides come from one tagged projection; valid rows get a cleaned postcode
    (text, apostrophes removed, trimmed), quarantined rows keep the raw one.
    """
    tagged = raw.withColumn("_reason", invalid_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    valid = valid.withColumn("postcode", clean_postcode_text(F.col("postcode")))
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid.select(*PANEL_SCHEMA.fieldNames()), quarantine


def ingest_policy_panel(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Load the extract under the declared schema and publish the panel and its quarantine.

    Writes ``<out_dir>/panel`` and ``<out_dir>/quarantine`` with overwrite, so a
    rerun replaces both tables; returns the panel as re-read from storage.
    """
    raw = spark.read.schema(PANEL_SCHEMA).parquet(source_path)
    valid, quarantine = split_valid(raw)
    panel_path = posixpath.join(out_dir, "panel")
    quarantine_path = posixpath.join(out_dir, "quarantine")
    valid.write.mode("overwrite").parquet(panel_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(panel_path)


def ingest_policy_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.session import published_path

    return ingest_policy_panel(spark, table_path(data_dir, "policy_years"), published_path(spark, data_dir, "ingest"))
