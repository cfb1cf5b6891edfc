"""Hard negatives for contrastive training: rows of other labels that are nearly as close as a positive.

Every vector is rotated and written as a few one-bit codes. Each code holds the signs of what the codes
before it leave over, and is stored with its alignment, the length of the vector along it. Counting
unequal bits of two vectors' codes estimates their inner product. By the Cauchy-Schwarz inequality the
error can't exceed the length of what no code covers, so each estimate comes with an interval that
surely holds the true score. Only rows whose interval may still matter are scored in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import stored

#: Components are multiplied by this and rounded down to integers.
SCALE = 256
#: Integer components are cut off here, so that sums of products stay within 64 bits.
LARGEST_UNIT = 1 << 25
#: Codes of a stored vector, and of an anchor.
STORED_CODES, ANCHOR_CODES = 3, 6
#: Rows and anchors that one group compares with each other.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 2048

_CODED = "vec_id long, label long, units binary, codes binary, lengths binary"


@lru_cache(maxsize=2)
def _rotation(width: int, seed: int = 0) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def one_bit_codes(units: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of the rotated rows of ``units``, and the lengths that bound their errors.

    Codes have the shape (rows, codes, 64-bit words). Lengths hold the alignment of each code, then the
    length of what is left over and the length of the part that the codes describe.
    """
    left = units.astype(np.float64) @ _rotation(units.shape[1])
    covered, width = np.zeros_like(left), units.shape[1]
    codes, lengths = [], []
    for _ in range(n_codes):
        signs = np.where(left >= 0, 1.0, -1.0) / np.sqrt(width)
        along = np.einsum("nd,nd->n", left, signs)
        covered, left = covered + along[:, None] * signs, left - along[:, None] * signs
        bits = np.packbits(signs > 0, axis=1)
        codes.append(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64))
        lengths.append(along)
    lengths += [np.linalg.norm(left, axis=1), np.linalg.norm(covered, axis=1)]
    return np.stack(codes, axis=1), np.stack(lengths, axis=1)


class _Rows:
    """A block of coded vectors, ordered by label and vec_id."""

    def __init__(self, frame: pd.DataFrame, width: int):
        frame = frame.sort_values(["label", "vec_id"])
        self.ids, self.labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
        read = lambda column, kind: np.frombuffer(b"".join(frame[column]), kind).reshape(len(frame), -1)
        self.units = read("units", "<i4").astype(np.float64)
        self.codes = read("codes", np.uint64).reshape(len(frame), STORED_CODES, -1)
        self.lengths, self.width = read("lengths", np.float64), width
        self.largest = np.abs(self.units).max(initial=0)

    def bounds(self, at: slice, anchor: _Anchor) -> tuple[np.ndarray, np.ndarray]:
        """Surely enclosing bounds of the scores of the rows in ``at``, from the bits alone."""
        unequal = np.bitwise_count(self.codes[at, :, None, :] ^ anchor.codes).sum(-1, dtype=np.int64)
        along, rest, covered = self.lengths[at, :STORED_CODES], self.lengths[at, -2], self.lengths[at, -1]
        estimate = (along * ((1 - 2 * unequal / self.width) @ anchor.lengths[:-2])).sum(axis=1)
        error = rest * anchor.size + covered * anchor.lengths[-2]
        error = error * (1 + 1e-9) + 1e-9 * anchor.size * (rest + covered) + 1e-6  # rounding
        return estimate - error, estimate + error

    def scores(self, chosen: np.ndarray, anchor: _Anchor) -> np.ndarray:
        """Exact integer scores of the chosen rows."""
        if self.largest * np.abs(anchor.units).max(initial=0) * self.width < 2**53:
            return (self.units[chosen] @ anchor.units).astype(np.int64)
        return self.units[chosen].astype(np.int64) @ anchor.units.astype(np.int64)


class _Anchor:
    def __init__(self, units: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
        self.units, self.codes, self.lengths, self.size = units, codes, lengths, float(np.linalg.norm(units))


def _anchors(frame: pd.DataFrame) -> Iterator[tuple[dict, _Anchor]]:
    units = np.frombuffer(b"".join(frame["units"]), "<i4").reshape(len(frame), -1).astype(np.float64)
    codes, lengths = one_bit_codes(units, ANCHOR_CODES)
    for i, row in enumerate(frame.to_dict("records")):
        yield row, _Anchor(units[i], codes[i], lengths[i])


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:most]


def _not_ruled_out(low: np.ndarray, high: np.ndarray, sure: np.ndarray, most: int) -> np.ndarray:
    """Rows that may be among the best ``most``: no such number of sure rows surely scores more."""
    floor = low[sure]
    return high >= np.partition(floor, -most)[-most] if len(floor) >= most else np.ones(len(low), bool)


def hard_negatives(
    vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, every: int = 100
) -> DataFrame:
    """Mine negatives for each anchor of ``vectors`` (vec_id, label, embedding) and each of its positives.

    Anchors are the rows whose vec_id is divisible by ``every``. Components become floor(256 * x), and a
    score is the inner product with the anchor. Positives are the best other rows of the anchor's label.
    Negatives are the best rows of other labels that score from ``least`` to ``most`` percent of the
    positive. Equal scores are ordered by vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of rows with
    the same vec_id, the one with the smallest label and vector counts. Shorter vectors go on with zeros.
    Integer components beyond 2^25 are cut off there. Other columns are ignored.

    Anchors meet all rows in blocks of bounded size, so memory doesn't depend on the table or on how
    often a label or vector occurs.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST_UNIT))), F.lit(-float(LARGEST_UNIT)))
    units = F.transform("embedding", lambda x: F.floor(limit(x.cast("double") * SCALE)).cast("int"))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = valid.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), units.alias("units"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "units")).alias("row")).select("vec_id", "row.*")
    width = max(valid.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    coded = stored(rows.mapInArrow(_coder(width), _CODED), "coded-vectors")

    blocks = -(-coded.count() // BLOCK_ROWS) or 1
    chosen = coded.where(F.col("vec_id") % every == 0).drop("codes", "lengths")
    chunks = -(-chosen.count() // BLOCK_ANCHORS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    whole = coded.withColumn("block", part(blocks)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def compared(anchors: DataFrame, search, schema: str) -> DataFrame:
        meeting = anchors.withColumn("chunk", part(chunks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return whole.groupBy("block", "chunk").cogroup(meeting.groupBy("block", "chunk")).applyInPandas(search, schema)

    def same_label(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found, block = [], _Rows(rows, width)
        for row, anchor in _anchors(anchors) if len(rows) and len(anchors) else ():
            start, end = np.searchsorted(block.labels, [row["label"], row["label"] + 1])
            low, high = block.bounds(slice(start, end), anchor)
            other = block.ids[start:end] != row["vec_id"]
            picked = start + np.flatnonzero(other & _not_ruled_out(low, high, other, positives))
            scores = block.scores(picked, anchor)
            found += [(row["vec_id"], block.ids[picked[i]], scores[i]) for i in _best(scores, block.ids[picked], positives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    def other_labels(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found, block = [], _Rows(rows, width)
        for row, anchor in _anchors(anchors) if len(rows) and len(anchors) else ():
            low, high = block.bounds(slice(None), anchor)
            other = block.labels != row["label"]
            maybe = np.zeros(len(other), bool)
            wanted = [(p["positive_id"], p["positive_score"]) for p in row["positives"]]
            for _, score in wanted:
                sure = other & (100 * low >= least * score) & (100 * high <= most * score)
                within = other & (100 * high >= least * score) & (100 * low <= most * score)
                maybe |= within & _not_ruled_out(low, high, sure, negatives)
            picked = np.flatnonzero(maybe)
            scores = block.scores(picked, anchor)
            for positive, score in wanted:
                fits = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                best = fits[_best(scores[fits], block.ids[picked[fits]], negatives)]
                found += [(row["vec_id"], positive, score, block.ids[picked[i]], scores[i]) for i in best]
        columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(found, columns=columns, dtype="int64")

    near = compared(chosen, same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(chosen.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = compared(paired, other_labels, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _coder(width: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            units = np.zeros((len(sizes), width), "<i4")
            units[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            codes, lengths = one_bit_codes(units, STORED_CODES)
            raw = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (units, codes, lengths)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *raw], ["vec_id", "label", "units", "codes", "lengths"])

    return code
