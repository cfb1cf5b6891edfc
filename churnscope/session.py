"""Session-level settings the jobs share: checkpoint and table folders."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TABLES_CONF = "churnscope.tables.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, registered with the context.

    The cluster names the folder in ``spark.checkpoint.dir``; without it we fall
    back to a folder under the SQL warehouse, which is shared storage on a cluster.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def tables_dir(spark: SparkSession) -> str:
    """Folder where jobs write the tables they publish (panel, manifests, labels)."""
    path = spark.conf.get(TABLES_CONF, None)
    if path:
        return path
    return posixpath.join(checkpoint_dir(spark), "tables")


def published_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the table ``name`` that a job publishes for the data in ``data_dir``.

    Data sets in different places have different folders, even if theirs have the same name.
    """
    source = data_dir.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return posixpath.join(tables_dir(spark), name, f"{posixpath.basename(source)}-{digest}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Used inside iterative jobs so that a lost executor recomputes from the
    checkpoint instead of replaying every earlier iteration.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
