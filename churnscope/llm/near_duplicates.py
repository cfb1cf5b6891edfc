"""Near-duplicate documents by MinHash, with odd sketches to judge candidates.

A document's MinHash samples make band keys, and are folded into a parity bitmap: each sample flips
one bit. Equal samples cancel in the XOR of two bitmaps, so its set bits count the samples that
differ, most precisely where texts are very similar. A second bitmap folds in all shingles; its XOR
never has more set bits than the sets differ in. Candidates share a band; those whose bitmaps rule
out the wanted similarity are dropped, and the rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, releasing, stored, text_or_empty
from churnscope.llm.linking import linked_groups, shared_buckets
from churnscope.llm.shingles import mixed, shingle_set

#: A pair of similarity 0.8 shares none of the bands once in 300,000 pairs.
BANDS, BAND_ROWS, SKETCH_BITS = 32, 5, 1024
SAMPLES = BANDS * BAND_ROWS
#: A pair goes on to the exact test unless its estimate lies five standard errors under the threshold.
MARGIN_ERRORS = 5
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_PLACES = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 512):
        least = np.minimum(least, (values[start : start + 512, None] * _FACTORS + _SHIFTS).min(axis=0))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples as 64-bit words."""
    bits = mixed(samples.astype(np.uint64) ^ _PLACES) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def odd_set(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of a whole set as 64-bit words."""
    return np.packbits(np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    key = _PLACES[:BANDS].copy()
    for column in samples.reshape(BANDS, BAND_ROWS).T:
        key = mixed(key + column)
    return key.view(np.int64)


def _odd_bits(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)


def estimated_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity that the XOR of two odd sketches suggests."""
    odd = F.least(_odd_bits(left, right) / F.lit(SKETCH_BITS / 2), F.lit(1 - 1e-9))
    return 1 + F.log(1 - odd) * F.lit(SKETCH_BITS / 4 / SAMPLES)


def _possible(percent: int):
    """Condition on two facts (n, sketch, all): the similarity may reach ``percent``."""
    share = percent / 100
    least = share - MARGIN_ERRORS * math.sqrt(share * (1 - share) / SAMPLES)

    def condition(left: str, right: str) -> Column:
        one, two = F.col(f"{left}.n"), F.col(f"{right}.n")
        differing = (one + two) * F.lit((1 - share) / (1 + share)) + F.lit(1e-6)  # at most, for linked sets
        likely = (1 - F.exp(-2 * differing / SKETCH_BITS)) * F.lit(SKETCH_BITS / 2)
        spread = F.sqrt(1 - F.exp(-4 * differing / SKETCH_BITS)) * F.lit(MARGIN_ERRORS * math.sqrt(SKETCH_BITS) / 2)
        sizes = F.least(one, two) >= F.greatest(one, two) * F.lit(share - 1e-9)
        return (
            sizes & (_odd_bits(F.col(f"{left}.all"), F.col(f"{right}.all")) <= F.least(differing, likely + spread))
            & (estimated_similarity(F.col(f"{left}.sketch"), F.col(f"{right}.sketch")) >= least)
        )

    return condition


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    schema = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>, all array<long>"

    def sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                if not len(shingles):
                    out.append((0, None, None, None, None, None))
                    continue
                high, low = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64).tolist()
                samples = min_hashes(shingles)
                out.append((len(shingles), high, low, band_keys(samples), odd_sketch(samples), odd_set(shingles)))
            many = pa.list_(pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), many, many, many))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.replace(",", "").split()[::2])

    return stored(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(releasing(sign), schema), "signatures")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    text = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = lru_cache(maxsize=64)(lambda text: shingle_set(text, width))
        for batch in rows:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, two = recent(left.as_py()), recent(right.as_py())
                common = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(releasing(compare), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents, one row for each row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have at least ``percent`` %
    of their union in common. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether the document stands for its component). Texts without
    words are linked with nothing. Rows without a doc_id stay alone with a null component and are
    kept; different texts under one doc_id count as linked. Other columns are ignored.
    """
    signed = _signatures(docs, width)
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    copies = stored(sets.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("node")), "copies")
    members = sets.join(copies.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = shared_buckets(members.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")))
    nodes = broadcast_if_small(members.select("node").distinct())
    text = docs.select(F.col("doc_id").cast("long").alias("node"), text_or_empty().alias("text"))
    texts = stored(text.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "texts")
    fact = F.struct(F.col("n_shingles").alias("n"), "sketch", "all").alias("fact")
    facts = stored(sets.select(F.col("doc_id").alias("node"), fact).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "facts")
    groups = linked_groups(members, lambda pairs: _confirmed(pairs, texts, width, percent), facts, _possible(percent))
    labels = copies.join(groups, "node", "left").select("set_high", "set_low", F.coalesce("label", "node").alias("label"))
    out = signed.drop("bands", "sketch", "all").join(labels, ["set_high", "set_low"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == component, F.lit(True))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
