"""Groups of linked records found through shared buckets, without writing out all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import releasing, stored
from churnscope.operators.pairwise import connected_components

#: Pivots tried in each bucket and turn, after the first turn's single one.
PIVOTS = 4
#: Pivot turns go on while at least this share of the compared pairs is linked.
WORTHWHILE = 0.1
#: So many links are joined to groups in one task; more take a distributed loop, with equal results.
TASK_LINKS = 200_000


def shared_buckets(members: DataFrame) -> DataFrame:
    """Rows of ``members`` (bucket long, node long) whose bucket holds more than one node, each once."""
    ends = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    return stored(members.join(ends.where("low != high").select("bucket"), "bucket").distinct(), "buckets")


def linked_groups(
    members: DataFrame, confirm: Callable[[DataFrame], DataFrame], facts: DataFrame, possible: Callable[[str, str], Column]
) -> DataFrame:
    """Group (node, label) of every node that has a link; the label is the group's smallest node.

    ``members`` comes from ``shared_buckets``. ``confirm`` takes distinct pairs (a, b) and returns
    those that are linked. Any two linked nodes must share a bucket. ``facts`` has a row for each node
    with a struct column ``fact``; ``possible`` names two such columns and says whether a link can't
    be ruled out by them.

    All nodes of a bucket are first compared with a few pivots, each turn only where a bucket still
    holds several groups. When that no longer finds many links, every remaining possible pair from
    different groups is compared, so that no link between groups is missed.
    """
    members = members.join(facts, "node")
    links, groups, turn, going = None, None, 0, True
    while going:
        state = _mixed(members, groups)
        seeds = range(PIVOTS * turn, PIVOTS * turn + (PIVOTS if turn else 1))
        picks = [F.min_by("node", F.xxhash64("node", F.lit(seed))).alias(f"p{seed}") for seed in seeds]
        pivots = state.groupBy("bucket").agg(*picks).select("bucket", F.explode(F.array_distinct(F.array(*[f"p{s}" for s in seeds]))).alias("node"))
        pairs = _possible_pairs(state, state.join(pivots, ["bucket", "node"], "left_semi"), possible, F.col("node") != F.col("other"))
        found = stored(confirm(pairs), "links")
        new = found.count()
        going = new > 0 and new >= WORTHWHILE * pairs.count()
        links, groups = _joined(links, found, groups, new)
        turn += 1
    state = _mixed(members, groups)
    found = stored(confirm(_possible_pairs(state, state, possible, F.col("group") < F.col("other_group"))), "links")
    return _joined(links, found, groups, found.count())[1]


def _mixed(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members of buckets that hold several groups, with their group."""
    if groups is None:
        return members.withColumn("group", F.col("node"))
    state = members.join(groups, "node", "left").withColumn("group", F.coalesce("label", "node")).drop("label")
    ends = state.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return stored(state.join(ends.where("low != high").select("bucket"), "bucket"), "mixed")


def _possible_pairs(left: DataFrame, right: DataFrame, possible: Callable[[str, str], Column], chosen: Column) -> DataFrame:
    """Distinct pairs from different groups of a bucket whose facts allow a link."""
    right = right.select(F.col("bucket").alias("_bucket"), F.col("node").alias("other"), F.col("group").alias("other_group"), F.col("fact").alias("other_fact"))
    apart = F.col("group") != F.col("other_group")
    met = left.join(right, (F.col("bucket") == F.col("_bucket")) & apart & chosen & possible("fact", "other_fact"))
    return stored(met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "pairs")


def _joined(links: DataFrame | None, found: DataFrame, groups: DataFrame | None, new: int) -> tuple[DataFrame, DataFrame]:
    links = found if links is None else links.unionByName(found)
    if new or groups is None:
        few = links.count() <= TASK_LINKS
        groups = stored(links.coalesce(1).mapInPandas(releasing(_groups_of), "node long, label long"), "groups") if few else connected_components(
            links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
    return links, groups


def _groups_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pd.DataFrame({"node": list(above), "label": [top(node) for node in list(above)]}, dtype="int64")
