"""Exact passages that repeat anywhere in a corpus, found by prefix-free parsing.

A rolling hash picks trigger strings, and the triggers cut every text into short overlapping phrases. As
a trigger depends on nearby bytes only, a repeated passage is cut alike wherever it stands. The corpus is
thereby a parse, the phrases in order, over a dictionary of distinct phrases. A phrase that the parse had
before is repeated as a whole. What is left are the edges of repeated passages: distinct phrases around the
same trigger. Their suffixes are sorted, which brings equal strings together across phrases. The sorted
order is needed only as deep as the shortest passage, so no order of the whole corpus is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, releasing, stored, text_or_empty
from churnscope.llm.shingles import mixed

PASSAGE = 100
#: Bytes of a trigger, a power of two. Every passage holds at least one trigger.
TRIGGER = 32
#: Texts are parsed in pieces of this size, and phrases compared within so many bytes before they are shuffled.
PIECE_BYTES, PARSED_BYTES = 1 << 20, 1 << 24
#: Phrases around one trigger whose suffixes are sorted together; bytes sorted at a time.
MOST_PHRASES, SORTED_BYTES = 2000, 1 << 20
#: Positions in documents that may be broadcast, in bytes.
BROADCAST_BYTES = 1 << 26

_FACTOR = 0x9E3779B97F4A7C15
_AT = ["doc", "version", "start"]
_PARSE = "doc long, version int, start int, count int, gram long, phrase long"
_PHRASES = "gram long, part int, parts int, doc long, version int, start int, phrase binary"
_REPEATS = "doc long, version int, start int, count int, high long, low long"


def trigger_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash of every ``TRIGGER`` bytes."""
    hashes, factor, width = mixed(np.arange(1, 257, dtype=np.uint64))[data], _FACTOR, 1
    while width < TRIGGER:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    return mixed(hashes)


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Where the first smallest of every ``span`` neighbouring values stands."""
    at, width = np.arange(len(values), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        right = values[step:] < values[:-step]
        values, at = (np.where(right, v[step:], v[:-step]) for v in (values, at))
        width += step
    return at


def phrases(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, given one after another, at their triggers.

    Each phrase stands for the passages of ``length`` bytes that have the same lowest trigger hash.
    Returns where its first passage starts, how many passages there are, and the trigger's hash.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = trigger_hashes(data)
    at = lowest(hashes, length - TRIGGER + 1)
    ends = np.cumsum(sizes)
    stops = np.repeat(ends - length + 1, sizes)[: len(at)]  # passages end within their text
    begins = np.append(True, at[1:] != at[:-1])
    first = (ends - sizes)[sizes > 0]
    begins[first[first < len(at)]] = True
    starts = np.flatnonzero(begins & (np.arange(len(at)) < stops))
    counts = np.minimum(np.append(starts[1:], len(at)), stops[starts]) - starts
    return starts, counts, hashes[at[starts]]


def joined_runs(doc: np.ndarray, version: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    """Runs of repeated strings, those that follow each other as one; the last two columns are null."""
    order = np.lexsort((start, version, doc))
    doc, version, start, count = (v[order] for v in (doc, version, start, count))
    joins = (doc[1:] == doc[:-1]) & (version[1:] == version[:-1]) & (start[1:] == start[:-1] + count[:-1])
    at = np.flatnonzero(np.append(True, ~joins)[: len(doc)])
    count = np.add.reduceat(count, at) if len(at) else count
    return [pa.array(v) for v in (doc[at], version[at], start[at].astype(np.int32), count.astype(np.int32))] + [pa.nulls(len(at), pa.int64())] * 2


def repeated_passages(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) with the bytes that repeat something before them.

    A byte is repeated if it lies in a string of ``length`` UTF-8 bytes that also starts earlier: in the
    same document, or in one with a smaller doc_id. Strings may overlap, don't cross documents, and are
    judged on the texts as given. Returns doc_id, n_bytes, spans (start and end of each longest run of
    repeated bytes) and kept, the other bytes.

    Null texts are empty. Rows without doc_id come first. Rows with the same doc_id and text are one
    document and have equal results; different texts with the same doc_id follow each other in a fixed
    order. Other columns are ignored. ``length`` must be at least ``TRIGGER``.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select("doc_id", doc.alias("doc"), F.hash(text_or_empty()).alias("version"), text_or_empty().cast("binary").alias("text"))
    parse = stored(texts.select("doc", "version", "text").mapInArrow(releasing(_parser(length)), _PARSE), "parse")
    runs = [parse.where("gram is null").select(*_AT, "count")]

    # The dictionary: only triggers that occur again matter, and distinct phrases only if they share one.
    fresh = parse.where("gram is not null")
    again = fresh.groupBy("gram").count().where("count > 1").select("gram")
    order = Window.partitionBy("gram", "phrase").orderBy(*_AT)
    seen = fresh.join(broadcast_if_small(stored(again, "triggers")), "gram").withColumn("rank", F.rank().over(order))
    seen = stored(seen, "phrases")
    runs.append(seen.where("rank > 1").select(*_AT, "count"))
    first = seen.where("rank = 1")
    differ = first.groupBy("gram").agg((F.min("phrase") != F.max("phrase")).alias("differ")).where("differ").select("gram")
    edges = first.join(broadcast_if_small(stored(differ, "edge-triggers")), "gram").select("gram", *_AT, "count").distinct()

    # Many phrases around one trigger are sorted in several parts.
    crowded = edges.groupBy("gram").count().where(F.col("count") > MOST_PHRASES)
    crowded = crowded.select("gram", F.ceil(F.col("count") / MOST_PHRASES).cast("int").alias("parts"))
    edges = edges.join(broadcast_if_small(stored(crowded, "crowded")), "gram", "left").fillna(1, "parts")
    edges = edges.withColumn("part", F.pmod(F.xxhash64(*_AT), F.col("parts")).cast("int"))
    marks = edges.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "count", "gram", "part", "parts")).alias("marks"))
    suffixes = _with_marks(texts.drop("doc_id"), marks, "inner").select("doc", "version", "text", "marks").mapInArrow(_phrase_reader(length), _PHRASES)
    suffixes = suffixes.repartition("gram", "part").sortWithinPartitions("gram", "part", *_AT)
    equal = stored(suffixes.mapInArrow(releasing(_suffix_sorter(length)), _REPEATS), "suffixes")
    runs.append(equal.where("high is null").select(*_AT, "count"))
    between = equal.where("high is not null").withColumn("rank", F.rank().over(Window.partitionBy("high", "low").orderBy(*_AT)))
    runs.append(between.where("rank > 1").select(*_AT, "count"))

    every = runs[0]
    for more in runs[1:]:
        every = every.unionByName(more)
    lists = every.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    marks = lists.mapInArrow(_spans_of(length), "doc long, version int, marks array<struct<start:long,end:long>>")
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return _with_marks(texts, marks, "left").select(F.col("doc_id").cast("long"), "text", "marks").mapInArrow(_cut, schema)


def _with_marks(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join positions to their texts; the texts are shuffled only if the positions are too many to broadcast."""
    marks = stored(marks, "marks")
    size = marks.agg(F.sum(F.size("marks") * 24 + 64)).first()[0] or 0
    return texts.join(F.broadcast(marks) if size <= BROADCAST_BYTES else marks, ["doc", "version"], how)


def _parser(length: int):
    """Cut texts into phrases. Phrases that a text near by had before become runs without a trigger."""
    names = [c.split()[0] for c in _PARSE.split(", ")]

    def told_apart(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc, version, start, count, gram, phrase = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((start, version, doc, phrase, gram))
        doc, version, start, count, gram, phrase = (v[order] for v in (doc, version, start, count, gram, phrase))
        new = np.append(True, (gram[1:] != gram[:-1]) | (phrase[1:] != phrase[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (doc != doc[first]) | (version != version[first]) | (start != start[first])
        yield pa.RecordBatch.from_arrays([pa.array(v[new]) for v in (doc, version, start, count, gram, phrase)], names)
        yield pa.RecordBatch.from_arrays(joined_runs(doc[later], version[later], start[later], count[later]), names)

    def parsed(pieces: list[tuple[int, int, int, bytes]]) -> tuple:
        docs, versions, offsets, texts = zip(*pieces)
        raw = b"".join(texts)
        sizes = np.array([len(t) for t in texts])
        starts, counts, grams = phrases(np.frombuffer(raw, np.uint8), sizes, length)
        own = np.searchsorted(np.cumsum(sizes), starts, "right")
        spans = zip(starts.tolist(), (starts + counts + length - 1).tolist())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans), np.uint64, len(starts))
        inside = starts - (np.cumsum(sizes) - sizes)[own] + np.array(offsets)[own]
        return (np.array(docs, np.int64)[own], np.array(versions, np.int32)[own], inside.astype(np.int32), counts.astype(np.int32), grams.view(np.int64), hashes.view(np.int64))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, found, size, done = [], [], 0, 0
        for batch in batches:
            for doc, version, text in zip(*batch.columns):
                doc, version, text = doc.as_py(), version.as_py(), text.as_py()
                for offset in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
                    pieces.append((doc, version, offset, text[offset : offset + PIECE_BYTES + length - 1]))
                    size += len(pieces[-1][3])
                    if size >= PIECE_BYTES:
                        found.append(parsed(pieces))
                        pieces, size, done = [], 0, done + size
                        if done >= PARSED_BYTES:
                            yield from told_apart(found)
                            found, done = [], 0
        if pieces:
            found.append(parsed(pieces))
        if found:
            yield from told_apart(found)

    return parse


def _phrase_reader(length: int):
    """The bytes of marked phrases."""
    names = [c.split()[0] for c in _PHRASES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text, marks in zip(*batch.columns):
                doc, version, text = doc.as_py(), version.as_py(), text.as_py()
                for m in marks.as_py():
                    rows.append((m["gram"], m["part"], m["parts"], doc, version, m["start"], text[m["start"] : m["start"] + m["count"] + length - 1]))
                if len(rows) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    return read


def _suffix_sorter(length: int):
    """Sort the suffixes of phrases and report those that begin like one of an earlier position.

    Phrases around the same trigger come together. If they come in several parts, each part's first
    strings are given a hash, to be compared between the parts.
    """
    names = [c.split()[0] for c in _REPEATS.split(", ")]

    def compared(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        _, _, parts, doc, version, start, texts = zip(*rows)
        parts, doc, version, start = np.array(parts), np.array(doc, np.int64), np.array(version, np.int32), np.array(start, np.int64)
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        counts = sizes - length + 1
        own = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = np.lib.stride_tricks.sliding_window_view(data, length)[(np.cumsum(sizes) - sizes)[own] + inside]
        at = start[own] + inside
        # Earlier positions first, so that a stable sort puts the first of equal strings in front.
        order = np.lexsort((at, version[own], doc[own]))
        order = order[np.argsort(strings[order].view(f"V{length}").ravel(), kind="stable")]
        own, at, strings = own[order], at[order], strings[order]
        repeats = np.append(False, (strings[1:] == strings[:-1]).all(axis=1))
        yield pa.RecordBatch.from_arrays([*joined_runs(doc[own[repeats]], version[own[repeats]], at[repeats], np.ones(repeats.sum(), np.int64))], names)
        asked = ~repeats & (parts[own] > 1)
        if asked.any():
            own, at = own[asked], at[asked]
            hashes = [xxhash.xxh3_128_intdigest(s.tobytes()) for s in strings[asked]]
            halves = [np.array([h >> shift & (2**64 - 1) for h in hashes], np.uint64).view(np.int64) for shift in (64, 0)]
            columns = [doc[own], version[own], at.astype(np.int32), np.ones(len(own), np.int32), *halves]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[:-1] == rows[-1][:-1]:
                    continue  # read from a repeated row
                if size >= SORTED_BYTES and row[:2] != rows[-1][:2]:
                    yield from compared(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield from compared(rows)

    return sort


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _spans_of(length: int):
    """The longest runs of bytes that repeated strings cover."""

    def spans(runs: list[dict]) -> list[dict]:
        found = []
        for start, end in sorted((run["start"], run["start"] + run["count"] + length - 1) for run in runs):
            if found and start <= found[-1]["end"]:
                found[-1]["end"] = max(end, found[-1]["end"])
            else:
                found.append({"start": start, "end": end})
        return found

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = pa.array([spans(runs.as_py()) for runs in batch.column(2)], _SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), covered], ["doc", "version", "marks"])

    return cover


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = [spans or [] for spans in batch.column(2).to_pylist()]
        kept, sizes = [], []
        for text, gone in zip(batch.column(1), removed):
            text, edges = text.as_py(), [0, *(edge for span in gone for edge in (span["start"], span["end"]))]
            sizes.append(len(text))
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], [*edges[1::2], len(text)])))
        arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "spans", "kept"])
