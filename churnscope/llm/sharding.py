"""Reproducible global shuffle into shards, where a row's number alone gives its shard and slot.

Rows are numbered 0..N-1 in doc_id order. A keyed Feistel network permutes the smallest grid of
a x b cells that holds N; a number that lands outside 0..N-1 is sent through again until it
lands inside (cycle walking), which makes the whole map a permutation of the row numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import stored, text_or_empty

FEISTEL_ROUNDS = 6


def _feistel(number: Column, wide: int, high: int, seed: int) -> Column:
    """A bijection of 0..wide*high-1: each round shifts one coordinate by a keyed hash of the other."""

    def step(cell: Column, turn: Column) -> Column:
        left, right = cell["left"], cell["right"]
        shift = lambda other, size: F.pmod(F.xxhash64(other, turn, F.lit(seed)), F.lit(size).cast("long"))
        return F.when(
            turn % 2 == 0, F.struct(F.pmod(left + shift(right, wide), F.lit(wide).cast("long")).alias("left"), right.alias("right"))
        ).otherwise(F.struct(left.alias("left"), F.pmod(right + shift(left, high), F.lit(high).cast("long")).alias("right")))

    right = ((number - number % wide) / wide).cast("long")
    start = F.struct((number % wide).alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), start, step, lambda cell: cell["right"] * wide + cell["left"])


def permuted(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The keyed permutation of 0..rows-1 at ``number``.

    How often the walk may have to repeat is found exactly: fewer than ``wide`` cells lie
    outside 0..rows-1, and those are walked until each has come back inside.
    """
    wide = math.isqrt(max(rows - 1, 0)) + 1
    high = -(-rows // wide)
    outside = spark.range(rows, wide * high).select(_feistel(F.col("id"), wide, high, seed).alias("at")).where(F.col("at") >= rows)
    repeats = 1
    while not outside.isEmpty():
        outside = outside.select(_feistel(F.col("at"), wide, high, seed).alias("at")).where(F.col("at") >= rows)
        repeats += 1
    inside = lambda at, _: F.when(at < rows, at).otherwise(_feistel(at, wide, high, seed))
    return F.aggregate(F.sequence(F.lit(1), F.lit(repeats)), _feistel(number, wide, high, seed), inside)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number`` counting them from 0 in the given order, without sorting in one task."""
    ranked = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranked = stored(ranked.withColumn("_part", F.shiftright("_at", 33)), "numbered")
    parts = ranked.groupBy("_part").agg(F.count("*").alias("_rows"))  # one row for each partition
    bases = parts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_base"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.join(F.broadcast(bases), "_part").withColumn("number", F.col("_base") + inside).drop("_at", "_part", "_base")


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal every row of ``docs`` (doc_id, text) into ``shards``; their row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes and 8 more), text_crc32, number, shard and slot; slots count
    from 0 without gaps. A null text has no bytes and checksum 0. Rows without a doc_id are
    numbered first; equal rows are interchangeable. The result depends only on the rows and ``seed``.
    """
    text = text_or_empty()
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    ranked = numbered(rows, "doc_id", "text_crc32", "size")
    place = permuted(docs.sparkSession, F.col("number"), ranked.count(), seed)
    slot = ((F.col("_place") - F.col("_place") % shards) / shards).cast("long")
    return ranked.withColumn("_place", place).withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": slot}).drop("_place")
