"""Repeated and nearly repeated lines by a segment-partition edit join.

Two lines within ``edits`` edits of each other, cut into one segment more than that, must have a
whole segment in common, shifted by no more than the edits explain. So each line is indexed by its own
segments and probes the substrings that such a partner's segments could sit at, for every length the
partner may have. What meets in an index entry is confirmed by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, releasing, stored, text_or_empty
from churnscope.llm.linking import linked_groups, shared_buckets
from churnscope.llm.shingles import mixed


def segment_keys(line: str, edits: int, least_chars: int) -> set[int]:
    """Index entries of a line: its own segments, and the substrings where a partner's segments may be.

    Partners are at most as long as the line; a longer one finds this line's own segments.
    """
    keys = set()
    size, parts = len(line), edits + 1
    for other in range(max(size - edits, least_chars), size + 1):
        longer, width, start = size - other, other // parts, 0
        for part in range(parts):
            end = start + width + (part >= parts - other % parts)  # the last segments take the remainder
            # Edits before the segment bound the shift from the left, those after it from the right.
            first = max(start - part, start + longer - (edits - part), 0)
            last = min(start + part, start + longer + (edits - part), size - (end - start))
            for at in range(first, last + 1):
                keys.add(xxhash.xxh3_64_intdigest(f"{other} {part} {line[at : at + end - start]}".encode("utf-8", "surrogatepass")) - (1 << 63))
            start = end
    return keys


def odd_pairs(line: str) -> list[int]:
    """Parity bitmap of the line's pairs of neighbouring characters; one edit changes at most four bits."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = mixed(codes[:-1] << np.uint64(32) | codes[1:]) % np.uint64(512)
    return np.packbits(np.bincount(pairs.astype(np.int64), minlength=512) & 1).view(np.int64).tolist()


def within_edits(left: str, right: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``: bit-parallel columns, only matches near the diagonal."""
    if abs(len(left) - len(right)) > edits:
        return False
    start, most = 0, min(len(left), len(right))
    while start < most and left[start] == right[start]:
        start += 1
    end = 0
    while end < most - start and left[-1 - end] == right[-1 - end]:
        end += 1
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    if not left or not right:
        return len(left) + len(right) <= edits
    places: dict[str, int] = {}
    for i, char in enumerate(left):
        places[char] = places.get(char, 0) | 1 << i
    full, last, band = (1 << len(left)) - 1, 1 << (len(left) - 1), (1 << (2 * edits + 1)) - 1
    rises, falls, score = full, 0, len(left)
    for column, char in enumerate(right):
        near = band << (column - edits) if column >= edits else band >> (edits - column)
        equal = places.get(char, 0) & near
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises), diagonal & rises
        score += bool(up & last) - bool(down & last)
        if score - (len(right) - column - 1) > edits:
            return False
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal & full
    return score <= edits


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0), the text's hash and each line's text and hash."""
    text = text_or_empty()
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
    return rows.withColumn("node", F.xxhash64("words"))


def repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20, short_copies: bool = False) -> DataFrame:
    """Classes of equal and nearly equal lines, one row for each line of ``docs`` (doc_id, text).

    Lines of at least ``least_chars`` characters belong together if they are within ``edits`` edits,
    directly or over other lines. Shorter ones are in a class with their exact copies; each counts as a
    first appearance unless ``short_copies`` is set. Returns doc_id, line (from
    0), text_key, n_chars, class_id, first_doc and first_line (where the class appears first, by
    doc_id and line) and kept, which is false for every later appearance. A null text is one empty
    line. Lines are told apart by 64-bit hashes; other columns are ignored.
    """
    lines = _lines(docs)
    long_lines = lines.where(F.length("words") >= least_chars)

    def index(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in rows:
            nodes, buckets = [], []
            for node, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node not in seen:
                    keys = segment_keys(words, edits, least_chars)
                    nodes += [node] * len(keys)
                    buckets += keys
                    seen.add(node)
            if len(seen) > 1 << 20:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(nodes, pa.int64())], ["bucket", "node"])

    members = shared_buckets(stored(long_lines.select("node", "words").mapInArrow(releasing(index), "bucket long, node long"), "line-index"))
    wanted = broadcast_if_small(members.select("node").distinct())
    texts = stored(long_lines.select("node", "words").join(wanted, "node", "left_semi").dropDuplicates(["node"]), "lines")

    def confirm(pairs: DataFrame) -> DataFrame:
        def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                near = [within_edits(a, b, edits) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
                yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

        side = lambda name: texts.select(F.col("node").alias(name), F.col("words").alias(f"words_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "words_a", "words_b").mapInArrow(releasing(compare), "a long, b long")


    def describe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            words = batch.column(1).to_pylist()
            found = [pa.array([len(w) for w in words], pa.int64()), pa.array([odd_pairs(w) for w in words], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["node", "size", "odd"])

    facts = stored(texts.mapInArrow(releasing(describe), "node long, size long, odd array<long>").select("node", F.struct("size", "odd").alias("fact")), "facts")

    def possible(one: str, two: str) -> Column:
        differing = F.aggregate(F.zip_with(f"{one}.odd", f"{two}.odd", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)
        return (F.abs(F.col(f"{one}.size") - F.col(f"{two}.size")) <= edits) & (differing <= 4 * edits)

    groups = broadcast_if_small(linked_groups(members, confirm, facts, possible))
    short = F.lit(False) if short_copies else F.length("words") < least_chars
    own = stored(lines.select("doc_id", "text_key", "line", F.length("words").alias("n_chars"), "node", short.alias("short")), "line-keys")
    own = own.join(groups, "node", "left").withColumn("class_id", F.coalesce("label", "node")).drop("label", "node")
    first = own.where("not short").groupBy("class_id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
    first = broadcast_if_small(stored(first.where("times > 1").drop("times"), "first-lines"))
    out = own.join(first, "class_id", "left").withColumn("first", F.when(~F.col("short"), F.col("first")))
    out = out.withColumns({"first_doc": F.coalesce("first.doc_id", "doc_id"), "first_line": F.coalesce("first.line", "line")})
    kept = F.col("first").isNull() | (F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.line") == F.col("line")))
    return out.withColumn("kept", kept).select("doc_id", "line", "text_key", "n_chars", "class_id", "first_doc", "first_line", "kept")


def without_lines(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` without the lines whose numbers the array ``column`` lists, and without that column.

    ``n_chars``, if there, follows the new text. Where the array is null, the row stays as it is.
    """
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(column, i))
    out = docs.withColumn("text", F.when(F.col(column).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(column).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.drop(column)


def without_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20, put_off: str | None = None) -> DataFrame:
    """``docs`` with every repeated line cut out of its text but where it appears first.

    A document that is mostly repeated lines may be a copy of another: it stays whole, for
    deduplication of documents to judge. With ``put_off``, a new column of that name lists the
    repeated lines of such documents (null for others), so that ``without_lines`` can cut them from
    those that turn out to be no copies. ``n_chars``, if there, follows the new text. All columns
    and rows of ``docs`` stay.
    """
    lines = repeated_lines(docs, edits, least_chars)
    chars = lines.groupBy("doc_id", "text_key").agg(
        F.sum("n_chars").alias("all_chars"), F.sum(F.when(~F.col("kept"), F.col("n_chars"))).alias("cut_chars"),
        F.collect_set(F.when(~F.col("kept"), F.col("line"))).alias("lines"),
    )
    part = F.expr("2 * cut_chars < all_chars")
    cut = chars.where("cut_chars > 0" if put_off else part).select(
        F.xxhash64("doc_id", "text_key").alias("_row"), F.when(part, F.col("lines")).alias("_cut"), F.when(~part, F.col("lines")).alias("_put_off")
    )
    row = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    out = docs.withColumn("_row", row).join(broadcast_if_small(stored(cut, "cut-lines")), "_row", "left")
    late = [F.col("_put_off").alias(put_off)] if put_off else []
    return without_lines(out.select(*docs.columns, "_cut", *late), "_cut")
