"""Near-duplicate components against a plain comparison of all documents."""

from __future__ import annotations

import random

import numpy as np

from churnscope.llm import near_duplicates as nd
from churnscope.llm import spot_signatures as ss
from churnscope.llm.linking import _groups_of
from churnscope.operators.pairwise import connected_components


def plain_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def components(ids, linked):
    group = {i: i for i in ids}

    def top(i):
        return i if group[i] == i else top(group[i])

    for i in ids:
        for j in ids:
            if j < i and linked(i, j):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: top(i) for i in ids}


def sample_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 120))] for _ in range(6)]
    texts = []
    for _ in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(50)}"
        texts.append(" ".join(words))
    return texts


def test_components_match_all_pairs(spark):
    texts = sample_texts(1, 150) + [None, "", " \t\n", "one", "ONE", "two words", "Two  words"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "again"), (None, texts[0], "no id")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string"), width=2, percent=80).collect()
    sets = [plain_set(text, 2) for text in texts]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    expected = components(range(len(texts)), linked)
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]])
            assert row["kept"] == (row["component_id"] == row["doc_id"])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).count() == 0


def test_odd_sketch_estimates_high_similarity():
    rng = np.random.default_rng(4)
    for share in (0.8, 0.9, 0.97):
        common = rng.integers(0, 1 << 63, 2000).astype(np.uint64)
        own = int(2000 * (1 - share) / share / 2)
        one, two = (np.concatenate([common, rng.integers(0, 1 << 63, own).astype(np.uint64)]) for _ in range(2))
        differing = np.unpackbits((nd.odd_sketch(nd.min_hashes(one)) ^ nd.odd_sketch(nd.min_hashes(two))).view(np.uint8)).sum()
        estimate = 1 + np.log(1 - 2 * differing / nd.SKETCH_BITS) * nd.SKETCH_BITS / 4 / nd.SAMPLES
        assert abs(estimate - share) < 0.15


def test_long_chain_is_one_component(spark):
    """Both ways of joining links agree on a chain of 300 links, a ring and a pair."""
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (1002, 1000), (5000, 4000)]
    edges = spark.createDataFrame(links, "src long, dst long")
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000, 4000: 4000, 5000: 4000}
    frames = list(_groups_of([edges.toDF("a", "b").toPandas()]))
    assert dict(zip(frames[0]["node"], frames[0]["label"])) == got


def test_spot_signature_groups_match_all_pairs(spark):
    texts = [t.replace("w1", "the w1").replace("w2", "of w2") for t in sample_texts(2, 80)] + ["", None, "alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ss.similar_documents(docs, 0.7).collect()}
    spots = [ss.signatures(text or "") for text in texts]
    expected = components([i for i in range(len(texts)) if len(spots[i])], lambda i, j: ss.likeness(spots[i], spots[j]) >= 0.7)
    assert got == expected


def test_fingerprints_follow_the_text(spark):
    rows = [(1, "The cat sat on the mat by the old door", "The cat sat on the mat by a new gate"), (2, None, ""), (3, "", "x")]
    got = ss.fingerprinted(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "print"}, {"alike": ("a", "b")}).toPandas().set_index("doc_id")
    assert 0 < got.alike[1] < 1 and got.alike[2] == 1 and got.alike[3] == 0 and got.print[2] == ""
