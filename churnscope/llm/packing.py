"""Best-fit packing of documents into fixed-length sequences, with a certified number of sequences.

Pieces are dealt evenly over partitions, and each partition packs its own by best-fit decreasing.
Dual-feasible functions give a lower bound for a partition's number of sequences. A partition that
meets its bound is finished. The others hand in the pieces of their sequences that aren't full;
these are dealt anew and packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import releasing, stored, text_or_empty
from churnscope.llm.tokens import KNOWN_WORDS, batches_of, encoder

#: About as many pieces are packed together.
GROUP_PIECES = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 2, most_known: int = KNOWN_WORDS) -> DataFrame:
    """Cut every encoded document into pieces of at most ``capacity`` ids; only the first may be shorter.

    A null or empty text is one piece holding the end id. Repeated rows give repeated pieces.
    Each worker remembers the ids of up to ``most_known`` words, which take about 130 bytes each.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at, some in batches_of(texts):
                out = []
                for doc_id, raw in zip(doc_ids[at:], encoder(tokenizer, most_known).encode(some)):
                    raw += end
                    n = len(raw) // 4
                    begins = [0, *range(n % capacity or capacity, n, capacity)]
                    for i, (a, b) in enumerate(zip(begins, [*begins[1:], n])):
                        out.append((doc_id, i, a, b - a, zlib.crc32(memoryview(raw)[4 * a : 4 * b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(releasing(cut), PIECE_SCHEMA)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound for the bins that ``lengths`` need: the best of two families of dual-feasible functions."""
    if not len(lengths):
        return 0
    size, count = np.unique(np.asarray(lengths, np.int64), return_counts=True)
    best = -(-int((size * count).sum()) // capacity)
    for k in range(1, 21):  # rounding: sizes count as whole k-ths unless they are exact (k+1)-ths
        exact = size * (k + 1) % capacity == 0
        total = np.where(exact, size * k, size * (k + 1) // capacity * capacity) * count
        best = max(best, -(-int(total.sum()) // (capacity * k)))
    for small in size[size <= capacity // 2]:  # pieces under the limit count nothing, their counterparts a whole bin
        total = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0)) * count
        best = max(best, -(-int(total.sum()) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each piece and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: dict[int, list[int]] = {}  # bins by the room they have left
    has = 0  # bit r is set if a bin has room r
    made = 0
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        need = int(lengths[i])
        fits = has >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                has &= ~(1 << left)
        else:
            left, own, made = capacity, made, made + 1
        bins[i], offsets[i] = own, capacity - left
        if left > need:
            room.setdefault(left - need, []).append(own)
            has |= 1 << (left - need)
    return bins, offsets


def _group_packer(turn: int, capacity: int):
    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        own, offset = best_fit(lengths, capacity)
        gaps = own.max() + 1 > least_bins(lengths, capacity)
        filled = np.bincount(own, lengths)[own]
        numbers = (turn << 50) + (int(key[0]) << 20) + own
        return rows.drop(columns="deal").assign(sequence_id=numbers, offset=offset, open=gaps & (filled < capacity))

    return pack_group


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id, offset to pieces (doc_id, piece, start, length, ids_crc32), none longer than ``capacity``."""
    schema = f"{PIECE_SCHEMA}, sequence_id long, offset long, open boolean"
    finished, waiting, turn, bins = [], stored(pieces, "pieces"), 0, None
    while True:
        n = waiting.count()
        groups = max(-(-n // GROUP_PIECES), 1)

        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
        packed = stored(waiting.withColumn("deal", deal).groupBy("deal").applyInPandas(_group_packer(turn, capacity), schema), "packed")
        used = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if bins is not None and used >= bins:
            finished.append(before.where("open"))
            break
        finished.append(packed.where("not open"))
        before, waiting = packed, packed.where("open").drop("sequence_id", "offset", "open")
        bins = packed.where("open").agg(F.count_distinct("sequence_id")).first()[0]
        turn += 1
        if not bins:
            break
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out.drop("open")
