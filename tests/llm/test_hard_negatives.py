"""Hard negatives against a plain search over all rows, and rows that take no part."""

import math

import numpy as np
import pytest

from churnscope.llm import hard_negatives as module
from churnscope.llm.hard_negatives import hard_negatives, one_bit_codes

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def plainly(rows, positives=5, negatives=10):
    known = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    found = set()
    for anchor, (label, units) in known.items():
        if anchor % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(units, other)), vec_id, mark) for vec_id, (mark, other) in known.items() if vec_id != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            found |= {(anchor, positive, rank, vec_id, -score, -low) for rank, (low, vec_id, _) in enumerate(fits, 1)}
    return found


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 20))
    rows = [(i, int(i % 4), (centres[(i + (i % 7 == 0)) % 4] + rng.standard_normal(20)).tolist(), "x") for i in range(600)]
    rows += [(i, i % 4, rows[200][2], None) for i in range(600, 700)]  # many equal vectors
    odd = [(None, 1, [1.0] * 20), (800, None, [1.0] * 20), (801, 1, None), (900, 1, [math.nan] * 20), (901, 1, [None] * 20), (902, 2, [math.inf]), (1000, 1, []), (1001, 1, [0.5])]
    return rows + rows[:120] + [(100, 0, rows[7][2], "other")] + [(*row, None) for row in odd]


@pytest.mark.parametrize("block", [8192, 64])
def test_equals_plain_search(spark, rows, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", max(block // 16, 1))
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plainly(rows)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_hold_the_scores():
    units = np.random.default_rng(1).integers(-300, 300, (400, 50)).astype(float)
    stored, lengths = one_bit_codes(units, module.STORED_CODES)
    frame = module.pd.DataFrame({
        "vec_id": range(400), "label": 0, "units": [u.astype("<i4").tobytes() for u in units],
        "codes": [c.tobytes() for c in stored], "lengths": [x.tobytes() for x in lengths],
    })
    block = module._Rows(frame, 50)
    for _, anchor in module._anchors(frame[["vec_id", "label", "units"]].head(20)):
        low, high = block.bounds(slice(None), anchor)
        true = units @ anchor.units
        assert (low <= true).all() and (true <= high).all()
        assert (high - low).mean() < np.linalg.norm(units, axis=1).mean() * anchor.size
