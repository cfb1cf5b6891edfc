"""Token-id files: fixed-size id blocks transposed into planes, each plane compressed on its own.

The most significant bytes of ids hardly vary, so a plane of them shrinks to almost nothing, which
row-wise ids don't. A store is a folder with two Parquet tables. ``chunks`` holds runs of whole
documents in ascending ``doc_id`` order, each with its compressed planes; ``index`` says where in
the global id sequence each chunk starts and which documents it covers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import text_or_empty
from churnscope.llm.tokens import batches_of, encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNK_SCHEMA = (
    "part int, chunk int, part_start long, n_ids long, first_doc long, last_doc long, "
    "doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: np.ndarray, kind: str = "byte", block: int = BLOCK_IDS, level: int = 1) -> list[bytes]:
    """Compressed planes of each block in turn: 4 byte planes or 32 bit planes, lowest first."""
    pack = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for start in range(0, len(ids), block):
        columns = np.ascontiguousarray(ids[start : start + block].astype("<u4")).view(np.uint8).reshape(-1, 4)
        if kind == "byte":
            planes += [pack(columns[:, i].tobytes()) for i in range(4)]
        else:
            bits = np.unpackbits(columns, axis=1, bitorder="little")
            planes += [pack(plane.tobytes()) for plane in np.packbits(bits.T, axis=1)]
    return planes


def from_planes(planes: list[bytes], n_ids: int, kind: str = "byte", block: int = BLOCK_IDS) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    width = 4 if kind == "byte" else 32
    blocks = []
    for i in range(0, len(planes), width):
        size = min(block, n_ids - i // width * block)
        raw = np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes[i : i + width]])
        if kind == "bit":
            raw = np.packbits(np.unpackbits(raw, axis=1, count=size).T, axis=1, bitorder="little").T
        blocks.append(np.ascontiguousarray(raw.T).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, planes: str = "byte") -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the store at ``path``.

    Every document ends with ``end_id``; a null or empty text has that id alone. Rows without a
    doc_id come first; rows with the same doc_id stay separate documents. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, done, size = TaskContext.get().partitionId(), 0, 0, 0
        ids, raws = [], []

        def row() -> pa.RecordBatch:
            lengths = [len(r) // 4 for r in raws]
            known = [i for i in ids if i is not None]
            values = {
                "part": part, "chunk": chunk, "part_start": done, "n_ids": size,
                "first_doc": min(known, default=None), "last_doc": max(known, default=None), "doc_ids": ids,
                "lengths": lengths, "planes": to_planes(np.frombuffer(b"".join(raws), "<u4"), planes),
            }
            return pa.RecordBatch.from_pylist([values], schema=_chunk_arrow)

        for batch in rows:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, some in batches_of(texts):
                for doc_id, raw in zip(doc_ids[start:], encoder(tokenizer).encode(some)):
                    ids.append(doc_id)
                    raws.append(raw + end)
                    size += len(raw) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield row()
                        chunk, done, size, ids, raws = chunk + 1, done + size, 0, [], []
        if ids:
            yield row()

    ordered = docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")
    written = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    # One row for each written partition: their running total needs no distributed window.
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    starts = parts.select("part", before.alias("base"), F.lit(planes).alias("kind"))
    index = written.select("part", "chunk", "part_start", "n_ids", "first_doc", "last_doc").join(F.broadcast(starts), "part")
    index.withColumn("start", F.col("base") + F.col("part_start")).drop("base", "part_start").write.parquet(f"{path}/index")


_chunk_arrow = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("first_doc", pa.int64()),
    ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
])


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index")
    # Where a partition starts follows from its first chunk; there is one row for each written partition.
    bases = index.where("chunk = 0").select("part", F.col("start").alias("base"), "kind")
    return chunks.join(F.broadcast(bases), "part").select(
        (F.col("base") + F.col("part_start")).alias("start"), "n_ids", "doc_ids", "lengths", "planes", "kind"
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and its ids."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def unpack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["kind"])
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                begins = ends - row["lengths"]
                raw = memoryview(ids.tobytes())
                out = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.append(begins, ends[-1]).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    return _chunks(spark, path).mapInArrow(unpack, schema)
