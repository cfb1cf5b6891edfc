"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

Every turn becomes an id, so a conversation is a row of ids. Rows are dealt into shards by ranges of
their order, and each shard pads its rows to a matrix and sorts it. Two neighbouring rows share a node of
depth d unless one of their first d columns differs; these change masks mark where every node starts. As a
node's rows are neighbours, its figures are sums over a run of rows. A run that crosses shards is summed
in parts, which are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, stored, text_or_empty

#: Turns and conversations that a shard holds on average.
SHARD_SIZE = 250_000
#: Cells of the padded matrix that are filled at a time.
MATRIX_CELLS = 1 << 22
_PAD = np.iinfo(np.int64).min
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_SHARD = "shard int, convs binary, sizes binary, turns binary, chars binary, first array<long>, last array<long>"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, part_of long, child_of long, shard int, ends string"
)


class SortedRows:
    """Conversations as rows of turn ids in lexicographic order, equal ones by conv_id."""

    def __init__(self, convs: np.ndarray, sizes: np.ndarray, turns: np.ndarray, chars: np.ndarray):
        self.turns, self.chars, self.starts = turns, chars, np.cumsum(sizes) - sizes
        order = np.argsort(convs, kind="stable")
        for column in reversed(self._slabs(sizes)):
            # Rows that end before this slab are padding in it, which sorts first.
            goes_on = sizes[order] > column[0]
            rest = order[goes_on]
            matrix = self._matrix(rest, sizes, *column)
            order = np.concatenate([order[~goes_on], rest[np.lexsort(matrix.T[::-1])]])
        self.convs, self.sizes, self.starts = convs[order], sizes[order], self.starts[order]

    @staticmethod
    def _slabs(sizes: np.ndarray) -> list[tuple[int, int]]:
        """Column ranges of the padded matrix that fit the memory limit."""
        slabs, start, longest = [], 0, int(sizes.max(initial=0))
        while start < longest:
            width = max(1, min(64, MATRIX_CELLS // int((sizes > start).sum())))
            slabs.append((start, min(start + width, longest)))
            start += width
        return slabs

    def _matrix(self, rows: np.ndarray, sizes: np.ndarray, start: int, end: int) -> np.ndarray:
        columns = np.arange(start, end)
        filled = columns < sizes[rows, None]
        matrix = np.full(filled.shape, _PAD)
        matrix[filled] = self.turns[(self.starts[rows, None] + columns)[filled]]
        return matrix

    def shared(self) -> np.ndarray:
        """How many first turns each row has in common with the row before it; none for the first."""
        shared = np.zeros(len(self.sizes), np.int64)
        alike = np.arange(1, len(self.sizes))  # rows that equal the one before them so far
        for start, end in self._slabs(self.sizes):
            alike = alike[np.minimum(self.sizes[alike], self.sizes[alike - 1]) > start]
            own, before = (self._matrix(rows, self.sizes, start, end) for rows in (alike, alike - 1))
            changed = np.logical_or.accumulate((own != before) | (own == _PAD), axis=1)
            shared[alike] += (~changed).sum(axis=1)
            alike = alike[~changed[:, -1]] if len(alike) else alike
        return shared

    def row(self, i: int) -> np.ndarray:
        return self.turns[self.starts[i] : self.starts[i] + self.sizes[i]]


def _prefix_keys(turns: np.ndarray, depth: int) -> list[int]:
    """A 64-bit key for each beginning of ``turns`` with 0 to ``depth`` turns."""
    seen, keys = xxhash.xxh3_64(), []
    for i in range(depth + 1):
        keys.append(int(np.uint64(seen.intdigest()).astype(np.int64)))
        seen.update(turns[i : i + 1].tobytes())
    return keys


def shard_nodes(rows: SortedRows, before: int, after: int) -> Iterator[dict[str, np.ndarray | list]]:
    """The nodes of a shard by depth; ``before`` and ``after`` say how many turns its ends share with other shards.

    Either is -1 where no other shard is. Nodes that go on in another shard have a key in ``part_of``.
    """
    convs, sizes = rows.convs, rows.sizes
    shared = rows.shared()
    shared[0] = before
    shared_next = np.append(shared[1:], after)
    # Characters of all turns up to each one, so that a difference sums a run of turns.
    total = np.concatenate([[0], np.cumsum(rows.chars)])
    repeated = np.where(shared > 0, total[rows.starts + np.maximum(shared, 0)] - total[rows.starts], 0)
    keys_before, keys_after = _prefix_keys(rows.row(0), before), _prefix_keys(rows.row(-1), after)

    parent = np.zeros(len(convs), np.int64)  # the smallest member of each row's node one level up
    parent_key = np.zeros(len(convs), np.int64)  # and its key, if it goes on in another shard
    open_parent = np.zeros(len(convs), bool)
    active = np.arange(len(convs))
    for depth in range(int(sizes.max(initial=0)) + 1):
        active = active[sizes[active] >= depth]
        own = shared[active]
        begins = own < depth
        begins[0] = True
        at = np.flatnonzero(begins)
        heads = active[at]
        counts = np.diff(np.append(at, len(active)))
        total_of = lambda values: np.add.reduceat(values.astype(np.int64), at)
        left_out = total[rows.starts[active] + max(depth - 1, 0)] - total[rows.starts[active]]
        smallest = np.minimum.reduceat(convs[active], at)

        open_node, key = np.zeros(len(at), bool), np.zeros(len(at), np.int64)
        if before >= depth:
            open_node[0], key[0] = True, keys_before[depth]
        if after >= depth:
            open_node[-1], key[-1] = True, keys_after[depth]
        ending = sizes[active] == depth
        n_ends = total_of(ending)
        ends = [""] * len(at)
        for i in np.flatnonzero(n_ends):  # shorter rows come first in a node
            ends[i] = ",".join(map(str, convs[active[at[i] : at[i] + n_ends[i]]].tolist()))
        yield {
            "conv_id": smallest, "depth": np.full(len(at), depth),
            "parent_conv_id": pa.array(parent[heads], mask=open_parent[heads] | (depth == 0)),
            "n_convs": counts, "n_children": total_of((own <= depth) & (sizes[active] > depth)),
            "n_leaves": total_of(shared_next[active] < sizes[active]),
            "saved_tokens": total_of(np.where(own >= max(depth, 1), repeated[active] - left_out, 0)),
            "ends_sha256": [hashlib.sha256(e.encode()).hexdigest() if e else _NO_ENDS for e in ends],
            "part_of": pa.array(key, mask=~open_node), "child_of": pa.array(parent_key[heads], mask=~open_parent[heads]),
            "ends": pa.array([e if part and e else None for e, part in zip(ends, open_node)], pa.string()),
        }
        parent[active], parent_key[active], open_parent[active] = (np.repeat(v, counts) for v in (smallest, key, open_node))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of d first turns; its members are the conversations that
    begin with it. ``conversations`` (conv_id) may name more conversations, which have no turns and
    belong to the root only. Returns conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (characters of repeated turns) of the node with all below it,
    and ends_sha256, the hash of the members that end there.

    Turns are ordered by ``turn``, null first; equal numbers by their content. Null roles and texts count
    as empty. Rows without conv_id are left out, other columns ignored. Without conversations there are no
    nodes. Turns are told apart by 64-bit hashes among those that follow the same beginning. A task
    holds whole conversations, 16 bytes a turn, but never needs all members of a node.
    """
    ident = F.greatest(F.xxhash64(text_or_empty("role"), text_or_empty("text")), F.lit(int(_PAD) + 1))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", ident.alias("id"), F.length(text_or_empty()).cast("long").alias("chars")).alias("at"))
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.join(every, "conv_id", "full")
    no_turns = F.array().cast("array<long>")
    rows = stored(rows.select("conv_id", F.coalesce("at.id", no_turns).alias("ids"), F.coalesce("at.chars", no_turns).alias("chars")), "turn-ids")
    size = rows.agg(F.sum(F.size("ids") + 1)).first()[0] or 0

    ranges = rows.repartitionByRange(-(-size // SHARD_SIZE) or 1, "ids", "conv_id")
    shards = stored(ranges.mapInArrow(_sorted_shard, _SHARD), "turn-shards")
    # One row for each shard: whether it has neighbours, and what it has in common with them.
    places = shards.select("shard", F.row_number().over(Window.orderBy("shard")).alias("place"))
    edges = shards.join(F.broadcast(places), "shard").select("shard", "place", "first", "last")
    nexts = edges.select((F.col("place") - 1).alias("place"), F.col("shard").alias("next_shard"), F.col("first").alias("next"))
    differs = F.array_position(F.zip_with("last", "next", lambda a, b: a.eqNullSafe(b)), False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("next").cast("long"))
    meets = stored(edges.join(nexts, "place").select("shard", "next_shard", common.alias("common")), "shard-edges")
    bounded = shards.drop("first", "last").join(F.broadcast(meets.select("shard", F.col("common").alias("after"))), "shard", "left")
    bounded = bounded.join(F.broadcast(meets.select(F.col("next_shard").alias("shard"), F.col("common").alias("before"))), "shard", "left")
    nodes = stored(bounded.select("shard", "convs", "sizes", "turns", "chars", "before", "after").mapInArrow(_shard_nodes, _NODES), "nodes")

    parts = nodes.where("part_of is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = parts.groupBy("depth", "part_of").agg(F.min("conv_id").alias("conv_id"), F.max("child_of").alias("child_of"), *sums)
    pieces = parts.where("ends is not null").select("depth", "part_of", "shard", "ends")
    pieces = pieces.repartition("depth", "part_of").sortWithinPartitions("depth", "part_of", "shard")
    hashes = pieces.mapInArrow(_hashed_ends, "depth long, part_of long, ends_sha256 string")
    joined = stored(joined.join(hashes, ["depth", "part_of"], "left").fillna(_NO_ENDS, "ends_sha256"), "joined-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("part_of is null").drop("part_of", "shard", "ends")
    found = whole.unionByName(joined.drop("part_of").withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("part_of").alias("child_of"), F.col("conv_id").alias("parent"))
    named = found.join(broadcast_if_small(parents), ["depth", "child_of"], "left")
    return named.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(columns)


def _sorted_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, sizes, turns, chars = [], [], [], []
    for batch in batches:
        ids, lengths = batch.column(1), batch.column(2)
        convs.append(batch.column(0).to_numpy())
        sizes.append(np.diff(ids.offsets.to_numpy()).astype(np.int64))
        turns.append(ids.flatten().to_numpy())
        chars.append(lengths.flatten().to_numpy())
    if not sum(map(len, convs)):
        return
    rows = SortedRows(*map(np.concatenate, (convs, sizes, turns, chars)))
    # In sorted order, so that the next pass can slice rows as they lie.
    at = np.repeat(rows.starts - (np.cumsum(rows.sizes) - rows.sizes), rows.sizes) + np.arange(rows.sizes.sum())
    raw = [values.astype("<i8").tobytes() for values in (rows.convs, rows.sizes, rows.turns[at], rows.chars[at])]
    names = ["shard", "convs", "sizes", "turns", "chars", "first", "last"]
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    ends = [pa.array([rows.row(i)], pa.list_(pa.int64())) for i in (0, -1)]
    yield pa.RecordBatch.from_arrays([shard, *[pa.array([r], pa.binary()) for r in raw], *ends], names)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()) for name, kind in (c.split() for c in _NODES.split(", "))])
    for batch in batches:
        for i in range(batch.num_rows):
            shard, *raw, before, after = (column[i].as_py() for column in batch.columns)
            rows = SortedRows(*[np.frombuffer(r, "<i8") for r in raw])
            for nodes in shard_nodes(rows, *(-1 if edge is None else edge for edge in (before, after))):
                nodes["shard"] = np.full(len(nodes["depth"]), shard)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[f.name]).cast(f.type) for f in schema], schema=schema)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the conv_ids that end at a node, which come in ascending pieces, without holding them all."""
    node, seen = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"depth": node[0], "part_of": node[1], "ends_sha256": seen.hexdigest()}])
    for batch in batches:
        for depth, part_of, ends in zip(batch.column(0), batch.column(1), batch.column(3)):
            if (depth.as_py(), part_of.as_py()) != node:
                if node:
                    yield row()
                node, seen = (depth.as_py(), part_of.as_py()), hashlib.sha256()
            else:
                seen.update(b",")
            seen.update(ends.as_py().encode())
    if node:
        yield row()
