"""Repeated passages against a plain search of all strings, with small limits so that every way is taken."""

import random

import numpy as np
import pytest

from churnscope.llm import repeated_passages as module
from churnscope.llm.repeated_passages import lowest, repeated_passages

SCHEMA = "doc_id long, text string, doc string"


def plainly(rows, length):
    """Rows with the same doc_id and text are one document."""
    docs = sorted({(doc_id is not None, doc_id or 0, text or "") for doc_id, text, _ in rows})
    seen, found = set(), {}
    for known, doc_id, text in docs:
        raw = text.encode()
        removed = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            string = raw[start : start + length]
            if string in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(string)
        found[doc_id if known else None, text] = bytes(b for b, gone in zip(raw, removed) if not gone), sum(removed), len(bytes(removed).split(b"\0")) - bytes(removed).count(b"\0\0")
    return found


def corpus():
    """Invented texts with shared passages, edits, periodic runs and copies."""
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz éß\n") for _ in range(n))
    passage, notice = prose(300), prose(130)
    rows = [(i, prose(rng.randint(0, 500)) + passage[rng.randint(0, 80) : rng.randint(150, 300)] + prose(50), None) for i in range(60)]
    rows += [(i, prose(40) + notice + prose(40), "x") for i in range(60, 160)]
    copy = prose(700)
    rows += [(i, copy[: i * 3] + "#" + copy[i * 3 + 1 :], None) for i in range(160, 200)]
    rows += [(i, copy, None) for i in range(200, 230)]
    rows += [(300, "a" * 900, None), (301, "ab" * 300 + "a" * 200, None), (302, notice * 5, None), (303, prose(6000) + copy, None)]
    return rows + [(400, None, None), (401, "", None), (402, "a" * 99, None), (None, copy[:250], None), (403, "a" * 100, None), rows[3], rows[3]]


def check(spark, rows, length):
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert len(got) == len(rows)
    plain = {}
    for (doc_id, text), value in plainly(rows, length).items():
        plain.setdefault(doc_id, []).append((len(text.encode()), *value[:2]))
    for row in got:
        spans = [(s.start, s.end) for s in row.spans]
        assert all(a < b for a, b in spans) and all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
        assert (row.n_bytes, bytes(row.kept), sum(b - a for a, b in spans)) in plain[row.doc_id], row.doc_id


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("length", [100, 40])
def test_equals_plain_search(spark, monkeypatch, small, length):
    if small:
        for name, value in {"PIECE_BYTES": 1000, "PARSED_BYTES": 3000, "MOST_PHRASES": 3, "SORTED_BYTES": 2000, "BROADCAST_BYTES": 0}.items():
            monkeypatch.setattr(module, name, value)
    check(spark, corpus(), length)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lowest_takes_the_first_of_equals():
    values = np.random.default_rng(0).integers(0, 5, 300).astype(np.uint64)
    assert lowest(values, 69).tolist() == [i + int(values[i : i + 69].argmin()) for i in range(300 - 68)]
