"""Benchmark passages in documents, by SimHash over item-sized windows.

A window that shares no word shingle with an item can't resemble it, so windows are laid only where
a document has a shingle of an item, as long as that item and aligned with it. Window and item are
compared by SimHash: fingerprints within ``radius`` bits agree in at least one of ``radius + 1``
blocks, so looking the blocks up finds them all. The weighted similarity of the shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, stored, text_or_empty

FINGERPRINT_BITS = 64


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda word: word != "")


def shingles_of(words: Column, width: int) -> Column:
    """Runs of ``width`` words in order; fewer words are one shingle, none give no shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.array_join(F.slice(words, i, width), " "))).otherwise(F.array().cast("array<string>"))


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint; a shingle weighs as many as it has characters."""
    hashed = F.transform(shingles, lambda s: F.struct(F.xxhash64(s).alias("hash"), F.length(s).alias("weight")))
    bit = lambda i: F.aggregate(
        hashed, F.lit(0), lambda total, s: total + F.when(F.getbit(s["hash"], i) == 1, s["weight"]).otherwise(-s["weight"])
    )
    return F.transform(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)), lambda i: (bit(i) > 0).cast("int"))


def blocks_of(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's bits in ``radius + 1`` numbered blocks, as strings."""
    cuts = [FINGERPRINT_BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.concat(F.lit(f"{i}:"), F.array_join(F.slice(fingerprint, a + 1, b - a), "")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Characters of the shingles in common over those of all shingles of either."""
    weight = lambda shingles: F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))
    return weight(F.array_intersect(left, right)) / weight(F.array_union(left, right))


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """Items of ``items`` (item_id, text) that appear in ``docs`` (doc_id, text), edited or not.

    Returns doc_id, item_id, first_word (where the most similar window starts, from 0), n_words and
    similarity, one row for each document and item. Rows without text match nothing; repeated rows
    are one. An item of fewer than ``width`` words only matches a document of just these words: inside
    longer texts, so few words often stand by chance. Rows without a doc_id or item_id count as one document or item whose id is null.
    """
    item_words = items.select("item_id", words_of(text_or_empty()).alias("words")).where(F.size("words") > 0)
    known = item_words.select("item_id", F.size("words").alias("n_words"), shingles_of(F.col("words"), width).alias("shingles"))
    known = stored(known.withColumn("blocks", blocks_of(simhash(F.col("shingles")), radius)), "items")
    places = known.select("n_words", F.posexplode("shingles").alias("place", "shingle"))
    places = places.select("n_words", "place", F.xxhash64("shingle").alias("shingle")).distinct()

    row = F.xxhash64("doc_id", text_or_empty())
    hashes = F.transform(shingles_of(F.col("words"), width), lambda s: F.xxhash64(s))
    found = docs.select(row.alias("row"), words_of(text_or_empty()).alias("words")).select("row", F.posexplode(hashes).alias("at", "shingle"))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = found.join(broadcast_if_small(places), "shingle").groupBy("row", start.alias("start"), "n_words").agg(F.count("*").alias("shared"))
    laid = stored(windows.groupBy("row").agg(F.collect_set(F.struct("start", "n_words")).alias("windows")), "windows")

    texts = docs.select("doc_id", text_or_empty().alias("text"), row.alias("row")).join(broadcast_if_small(laid), "row")
    windows = texts.select("doc_id", words_of(F.col("text")).alias("words"), "windows").select("doc_id", "words", F.explode("windows").alias("w"))
    window = F.slice("words", F.col("w.start") + 1, F.col("w.n_words"))
    windows = windows.select("doc_id", F.col("w.start").alias("first_word"), F.col("w.n_words").alias("n_words"), shingles_of(window, width).alias("window"))
    probes = stored(windows.withColumn("blocks", blocks_of(simhash(F.col("window")), radius)), "windows")
    looked_up = known.select("item_id", "n_words", "shingles", F.explode("blocks").alias("block"), F.col("blocks").alias("own"))
    pairs = probes.withColumn("block", F.explode("blocks")).join(looked_up, ["n_words", "block"])
    # A pair that agrees in several blocks is judged once, in the first of them.
    agreed = F.array_min(F.array_intersect("blocks", "own"))
    pairs = pairs.where(F.col("block") == agreed).withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles")))
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best")
    matches = pairs.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
    return matches.select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.similarity")
