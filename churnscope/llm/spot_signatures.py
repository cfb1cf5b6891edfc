"""Document fingerprints from spot signatures: the content words that follow common words.

Running text is full of common words, page furniture isn't, and an edit changes only the signatures
around it. A fingerprint is the set of a text's signatures. Sets whose sizes differ too much can't be
similar, so a search compares only sets of neighbouring sizes, and those only through shared signatures.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import stored, text_or_empty
from churnscope.llm.linking import linked_groups, shared_buckets
from churnscope.llm.shingles import chained, word_hashes

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et la le les ne par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
)
CHAIN = 2
_PUNCTUATION = b".,;:!?\"'()[]{}<>*_"


@lru_cache(maxsize=1)
def _anchor_hashes() -> np.ndarray:
    return np.unique(word_hashes([word.encode() for word in ANCHORS.split()]))


def signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit signatures: each anchor with the ``chain`` content words after it.

    A text without any is taken by its runs of ``chain`` words, a shorter one as a whole.
    """
    words = text.lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION).split()
    if not words:
        return np.empty(0, "<u4")
    hashes, anchors = word_hashes(words), _anchor_hashes()
    common = anchors[np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)] == hashes
    content = np.flatnonzero(~common)
    spots = np.flatnonzero(common)
    follows = np.searchsorted(content, spots)
    whole = follows <= len(content) - chain
    if whole.any():
        runs = chained(hashes[content], chain)
        found = chained(np.stack([hashes[spots[whole]], runs[follows[whole]]], axis=1).ravel(), 2)[::2]
    else:
        found = chained(hashes, min(chain, len(hashes)))
    return np.unique((found >> np.uint64(32)).astype("<u4"))


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where their sizes already rule out ``least``."""
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (small + large - common)


def fingerprinted(texts: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add fingerprints of text columns, and how alike two texts of a row are.

    ``columns`` names a new column for each text column to fingerprint, ``pairs`` a new column for
    each two text columns to compare. The text columns themselves are left out. A fingerprint is the
    base64 text of the signatures; null and empty texts have an empty one and are wholly alike.
    """
    wanted = list(dict.fromkeys([*columns, *(c for pair in pairs.values() for c in pair)]))
    kept = [c for c in texts.columns if c not in wanted]
    plain = texts.select(*kept, *[text_or_empty(c).alias(c) for c in wanted])
    types = {f.name: f.dataType.simpleString() for f in plain.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in kept] + [f"`{c}` string" for c in columns.values()] + [f"`{c}` double" for c in pairs])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = lru_cache(maxsize=8)(signatures)  # a text often returns in the next row
        for batch in rows:
            prints, alike = {c: [] for c in columns}, {c: [] for c in pairs}
            for i in range(batch.num_rows):
                own = {c: recent(batch.column(c)[i].as_py()) for c in wanted}
                for c in columns:
                    prints[c].append(base64.b64encode(own[c].tobytes()).decode())
                for name, (left, right) in pairs.items():
                    alike[name].append(likeness(own[left], own[right]))
            arrays = [batch.column(c) for c in kept] + [pa.array(v, pa.string()) for v in prints.values()] + [pa.array(v, pa.float64()) for v in alike.values()]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *columns.values(), *pairs])

    return plain.mapInArrow(add, schema)


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents (doc_id, text) whose signature sets reach the similarity ``least``.

    Returns doc_id and component_id, the smallest doc_id reachable over such pairs. Sets are
    partitioned by the logarithm of their size to the base 1/``least``, so that partners lie in the
    same or the next partition. There they meet in the first signatures by hash order, of which two
    similar sets must share one. Rows without doc_id or words are left out; other columns are ignored.
    """

    def sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [signatures(text.as_py()).astype(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "spots"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    spotted = stored(rows.mapInArrow(sets, "doc_id long, spots array<long>").where(F.size("spots") > 0), "spots")
    copies = stored(spotted.groupBy("spots").agg(F.min("doc_id").alias("node")), "spot-classes")
    size = F.size("spots")
    prefix = F.slice("spots", F.lit(1), (size - F.ceil(size * F.lit(least)) + 1).cast("int"))
    level = F.floor(F.log(size) / F.lit(-math.log(least)) + F.lit(1e-9))
    keyed = copies.select("node", F.explode(F.array(level, level - 1)).alias("level"), prefix.alias("prefix"))
    members = shared_buckets(keyed.select(F.col("node"), "level", F.explode("prefix").alias("spot")).select(F.xxhash64("level", "spot").alias("bucket"), "node"))

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda name: copies.select(F.col("node").alias(name), F.col("spots").alias(f"spots_{name}"))
        one, two = F.size("spots_a"), F.size("spots_b")
        common = F.size(F.array_intersect("spots_a", "spots_b"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(common >= F.lit(least) * (one + two - common)).select("a", "b")

    facts = copies.select("node", F.struct(size.alias("size")).alias("fact"))
    fits = lambda a, b: F.least(f"{a}.size", f"{b}.size") >= F.greatest(f"{a}.size", f"{b}.size") * F.lit(least)
    groups = copies.join(linked_groups(members, confirm, facts, fits), "node", "left").select("spots", F.coalesce("label", "node").alias("component_id"))
    return spotted.join(groups, "spots").select("doc_id", "component_id")
