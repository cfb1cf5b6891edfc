"""Cross-sections of the panel: first-year rows, last known values, survival targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.cleaning import clean_cohort_panel
from churnscope.schema import ENTITY, EVENT, PERIOD, ROW_ID


def baseline_snapshot(panel: DataFrame, origin: int = 1) -> DataFrame:
    """Rows at the first period; after 1-based cleaning a policy has at most one."""
    return panel.filter(F.col(PERIOD) == F.lit(origin))


def segmentation_baseline(raw: DataFrame) -> DataFrame:
    """Cohort 2019 on, 1-based cleaning, first-year rows: the segmentation cross-section."""
    return baseline_snapshot(clean_cohort_panel(raw, 2019))


def terminal_snapshot(panel: DataFrame, order_by: tuple[str, ...] = (PERIOD, ROW_ID)) -> DataFrame:
    """One row per policy holding each column's value from its last row where it is non-null.

    One aggregation by policy with ``max_by`` per column; rows whose value is
    null carry a null ordering key and are skipped, so values may come from
    different rows. Aggregates partially before the shuffle on the policy key.
    """
    key = F.struct(*[F.col(c) for c in order_by])
    cols = [c for c in panel.columns if c not in (ENTITY, ROW_ID)]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(c) for c in cols]
    return panel.groupBy(ENTITY).agg(*aggs)


def survival_target(snapshot: DataFrame) -> DataFrame:
    """Right-censored target per policy: event flag, last observed period as a double."""
    return snapshot.select(
        ENTITY,
        F.when(F.col(EVENT) == 1, F.lit(True)).when(F.col(EVENT) == 0, F.lit(False)).alias("event"),
        F.col(PERIOD).cast("double").alias("time"),
        F.col("wd_received").cast("int").alias("wd_received"),
    )
