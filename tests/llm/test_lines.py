"""Line classes against a plain comparison of all lines, and the edit distance against its definition."""

from __future__ import annotations

import random

import corpus_pipeline
from churnscope.llm import jobs
from churnscope.llm import line_duplicates as ld


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = rng.choice([line[:at] + "x" + line[at:], line[:at] + line[at + 1 :], line[:at] + "q" + line[at + 1 :]])
    return line


def test_edit_distance_and_index_find_every_close_pair():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choice("abc é") for _ in range(rng.randrange(5, 40)))
        b = edited(a, rng.randrange(5), rng)
        for limit in (1, 2, 3):
            near = plain_distance(a, b) <= limit
            assert ld.within_edits(a, b, limit) == near
            if near:
                assert ld.segment_keys(a, limit, 1) & ld.segment_keys(b, limit, 1)
                differing = sum(bin((x ^ y) & (1 << 64) - 1).count("1") for x, y in zip(ld.odd_pairs(a), ld.odd_pairs(b)))
                assert differing <= 4 * limit


def test_line_classes_match_all_pairs(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(15, 60))) for _ in range(12)]
    lines = [edited(rng.choice(base), rng.randrange(4), rng) for _ in range(150)]
    rows = [(i, "\n".join(lines[i * 5 : i * 5 + 5]), "other") for i in range(30)] + [(30, None, "x"), (31, "", "x"), (0, "\n".join(lines[:5]), "again")]
    got = ld.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, node string")).toPandas()
    places = {(i, n): line for i, text, _ in rows for n, line in enumerate((text or "").split("\n"))}
    group = {key: key for key in places}

    def top(key):
        return key if group[key] == key else top(group[key])

    keys = sorted(places)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if min(len(places[a]), len(places[b])) >= 20 and plain_distance(places[a], places[b]) <= 2:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    assert len(got) == sum(len((text or "").split("\n")) for _, text, _ in rows)
    for row in got.itertuples():
        assert (row.first_doc, row.first_line) == top((row.doc_id, row.line))
        assert row.kept == (top((row.doc_id, row.line)) == (row.doc_id, row.line))


def test_boilerplate_goes_and_copies_stay_whole(spark):
    footer = "All rights reserved by the example company."
    own = [f"Document {i} tells a story of its own about topic number {i * 7919}, at some length." for i in range(4)]
    rows = [(i, f"{own[i]}\n{footer}", "s", 1) for i in range(3)] + [(3, own[0], "s", 1), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in ld.without_repeated_lines(docs).collect()}
    assert got == {0: f"{own[0]}\n{footer}", 1: own[1], 2: own[2], 3: own[0], 4: None}
    assert ld.without_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_go_from_documents_that_are_no_copies(spark):
    """Document 1 is mostly a passage of document 0 but no copy of it; document 2 is one."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(n))
    passage, long_text, own = words(60), words(400), words(20)
    rows = [(0, f"{passage}\n{long_text}", 1), (1, f"{passage}\n{own}", 1), (2, f"{passage}\n{long_text}", 1), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    got = corpus_pipeline.keep_one_of_each_group(spark, cut, "")
    assert got.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in got.collect()} == {0: (rows[0][1], 1), 1: (own, len(own)), 3: (None, None)}


def test_copies_of_short_lines_name_their_first_appearance(spark, tmp_path):
    spark.createDataFrame([(1, "Short.\nOther"), (2, "Short!\nShort."), (3, "Short.")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r["doc_id"], r["line"]): (r["first_doc"], r["first_line"], r["kept"]) for r in jobs.repeated_document_lines(spark, str(tmp_path)).collect()}
    assert got == {(1, 0): (1, 0, True), (1, 1): (1, 1, True), (2, 0): (2, 0, True), (2, 1): (1, 0, False), (3, 0): (1, 0, False)}
