"""Token files, packing and sharding: exact round trips and laws of the result."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnscope.llm import packing, sharding, token_files, tokens

ODD_TEXTS = [
    "Don't  stop,\n\nit's 3.14!  ", "mixéd Имя abcдеж 　 x\x1cy", "!'sab 'tis ''re", "", " ", "\n", "日本語 text 123abc", "a" * 5000, "<|endoftext|>", "one <|endoftext|> two", "²x ½y",
]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(tokens.tokenizer_path())
    return lambda text: found.encode(text, add_special_tokens=False).ids


@given(st.lists(st.text(st.sampled_from("ab é'’s tre1²!?.\n\t\r \x85\x1c\xa0　Имя日µ́-"), max_size=30), max_size=5))
@settings(max_examples=400, deadline=None)
def test_cached_encoding_equals_the_library(texts):
    found = tokens.encoder(tokens.tokenizer_path())
    for text, raw in zip(texts, found.encode(texts)):
        assert np.frombuffer(raw, "<u4").tolist() == found.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, np.uint32)
    for n in (0, 1, 7, 8, 1003):
        assert token_files.from_planes(token_files.to_planes(ids[:n], kind, 100), n, kind, 100).tolist() == ids[:n].tolist()


def test_token_files_round_trip(spark, library, tmp_path):
    rows = [(9 - i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(20, None, "x"), (20, "again", "y")]
    path = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string"), path, tokens.tokenizer_path())
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _, _ in rows)
    assert sorted((r["doc_id"], *r["ids"]) for r in got) == sorted((i, *library(text or ""), 0) for i, text, _ in rows)
    start = 0
    for row in got:
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(row["ids"]), zlib.crc32(np.array(row["ids"], "<u4").tobytes()))
        start += row["n_tokens"]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
@settings(max_examples=200, deadline=None)
def test_lower_bound_never_exceeds_the_optimum(lengths):
    def fewest(rest, room):
        if not rest:
            return len(room)
        return min(
            [fewest(rest[1:], room[:i] + [r - rest[0]] + room[i + 1 :]) for i, r in enumerate(room) if r >= rest[0] and r not in room[:i]]
            + [fewest(rest[1:], [*room, 20 - rest[0]])]
        )

    bins, _ = packing.best_fit(np.array(lengths), 20)
    best = fewest(sorted(lengths, reverse=True), []) if len(lengths) < 7 else bins.max() + 1
    assert packing.least_bins(np.array(lengths), 20) <= best <= bins.max() + 1
    assert np.bincount(bins, lengths).max() <= 20


def test_packed_sequences_are_gapless(spark, library):
    rows = [(i, text, 1) for i, text in enumerate(ODD_TEXTS + ["word " * 70, None])] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    got = packing.pack(packing.token_pieces(docs, tokens.tokenizer_path(), 16), 16).toPandas()
    for i, text, _ in rows[:-1]:
        ids = np.array([*library(text or ""), 2], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 16).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 16
    assert packing.pack(packing.token_pieces(docs.limit(0), tokens.tokenizer_path(), 16), 16).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 5, 97])
def test_shards_are_even_gapless_and_reproducible(spark, rows):
    docs = spark.createDataFrame([(i if i else None, None if i == 3 else f"é{i}", 1) for i in range(rows)], "doc_id long, text string, shard int")
    got = sharding.shuffled_shards(docs, 4, seed=3).toPandas().sort_values("number")
    assert len(got) == rows and got.number.tolist() == list(range(rows))
    counts = got.groupby("shard").slot.agg(["count", "max"])
    assert rows < 4 or counts["count"].max() - counts["count"].min() <= 1
    assert (counts["count"] == counts["max"] + 1).all() and not got.duplicated(["shard", "slot"]).any()
    again = sharding.shuffled_shards(docs.repartition(3), 4, seed=3).toPandas().sort_values("number")
    assert again[["shard", "slot"]].values.tolist() == got[["shard", "slot"]].values.tolist()
