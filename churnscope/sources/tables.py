"""Scans and sinks: Parquet tables by name, and the split manifest."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schema import DELIVERY_SCHEMA, PANEL_SCHEMA

# Declared schemas of the side tables; the panel and feed schemas live in churnscope.schema.
SEGMENT_LABELS_SCHEMA = T.StructType(
    [T.StructField("policy_nr_hashed", T.StringType())]
    + [T.StructField(f"cluster_k_prototypes_{k}", T.IntegerType()) for k in range(2, 8)]
    + [T.StructField("cluster_dbscan_3", T.IntegerType()), T.StructField("cluster_dbscan_4", T.IntegerType())]
)
HOLDOUT_SCHEMA = T.StructType(
    [T.StructField("policy_nr_hashed", T.StringType()), T.StructField("split", T.StringType())]
)
MODEL_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("discount_group", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "policy_years": PANEL_SCHEMA,
    "panel_deliveries": DELIVERY_SCHEMA,
    "segment_labels": SEGMENT_LABELS_SCHEMA,
    "holdout_keys": HOLDOUT_SCHEMA,
    "model_results": MODEL_RESULTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` under its declared schema.

    Declaring the schema keeps column types stable across extracts and lets the
    scan prune columns and push filters without a schema-inference pass.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_manifest(split: DataFrame, path: str) -> DataFrame:
    """Save a (policy, split) manifest partitioned by split and return it re-read.

    Partitioning by split lets a model job read only its side with partition pruning.
    """
    split.select("policy_nr_hashed", "split").write.mode("overwrite").partitionBy("split").parquet(path)
    return read_manifest(split.sparkSession, path)


def read_manifest(spark: SparkSession, path: str, side: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if side is not None:
        df = df.filter(F.col("split") == side)
    return df.select("policy_nr_hashed", "split")
