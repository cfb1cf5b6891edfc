"""Running totals over an ordered column without a single-task window.

A window partitioned only by a handful of groups (a period, a stratum) would put every row
of a group into one task. Instead the rows are range-partitioned by group and order, so that a
large group spreads over many tasks. Each partition's share of each group is totalled, and the
small table of these totals tells where each share's running sum begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import cut_lineage


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str], sum_cols: list[str], suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums ``<col><suffix>`` of ``sum_cols`` within each group.

    Rows are ordered by ``order_cols``; give a unique order so that the running sum is well
    defined. A null group is a group like any other. The number of ranges follows Spark's
    shuffle partitions.
    """
    # Stored, because ranges are cut by a sample and must be the same for totals and rows.
    dealt = cut_lineage(df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_range").alias("_range_of"), *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    same = F.col("_range") == F.col("_range_of")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    within = Window.partitionBy("_range", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"{c}{suffix}": F.col(f"_o_{c}") + F.sum(c).over(within) for c in sum_cols}
    return dealt.join(offsets, same).withColumns(sums).select(*df.columns, *sums)


def keyed_rank(df: DataFrame, group_cols: list[str], uniform_col: str, tie_col: str) -> DataFrame:
    """0-based rank of each row within its group, ordered by a uniform hash then a key."""
    ranked = running_totals(df.withColumn("_one", F.lit(1)), group_cols, [uniform_col, tie_col], ["_one"])
    return ranked.withColumn("rank", (F.col("_one_cum") - 1).cast("long")).drop("_one", "_one_cum")
