"""Toxicity scores from a weighted lexicon, learned from labelled texts and matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for
letters become plain letters, everything else becomes a space. Terms match from the start of a word.
A term inside an exception phrase doesn't count. Matched weight is divided by the text's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, releasing, stored, text_or_empty

# Cyrillic, Greek and other letters, and the Latin ones that they look like.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
}
# Digits and signs written for letters.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Harmless phrases around words that are also used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clown nose", "pond scum", "soap scum")
#: Labelled texts that the lexicon is learned from, at most; which ones depends on doc_id alone.
TRAINING_DOCUMENTS = 20_000
SHORTEST_TERM, REJECTED = 4, 0.7


class Lexicon(NamedTuple):
    """Terms with weights; ``half`` is the weight for a text's length at which the score is one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    half: float


class _Fold(dict):
    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char) or SIGNS.get(char) or (char if char.isalpha() else " ")
        return self[code]


_fold = _Fold()


def folded(text: str) -> str:
    return f" {text.lower().translate(_fold)} "


def _matcher(lexicon: Lexicon):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        found.add_word(f" {term}", (len(term) + 1, weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase}", (len(phrase) + 1, 0.0))
    if len(found):
        found.make_automaton()
    return found


def matched_weight(text: str, matcher) -> float:
    """Weight of the terms in a text outside exception phrases, for the square root of its length in words."""
    plain = folded(text)
    found = [(end - size, end, weight) for end, (size, weight) in matcher.iter(plain)] if len(matcher) else []
    if not found:
        return 0.0
    excused = [(start, end) for start, end, weight in found if not weight]
    total = sum(w for start, end, w in found if w and not any(a <= start and end <= b for a, b in excused))
    return total / math.sqrt(len(plain.split()) or 1)


def _weighed(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The first column and the matched weight of the text in the second."""
    first = texts.columns[0]

    def weigh(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(lexicon)
        for batch in rows:
            weights = [matched_weight(text.as_py(), matcher) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], [first, "weight"])

    return texts.mapInArrow(releasing(weigh), f"{first} long, weight double")


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Terms that mark toxic texts, from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    A term is a word or the beginning of words. It must appear in toxic texts so much more often than
    in others that chance doesn't explain it, given how many terms were looked at. Its weight is the
    logarithm of that ratio. Rows without a label or doc_id are left out. Without toxic examples the
    lexicon is empty and all scores are 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id")
    texts = stored(texts.select(F.col("toxic").cast("long"), "text"), "labelled")
    clean, toxic = (texts.where(F.col("toxic") == value).count() for value in (0, 1))
    if not toxic or not clean:
        return Lexicon({}, exceptions, 1.0)

    def words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(mark, word) for mark, text in zip(*(c.to_pylist() for c in batch.columns)) for word in set(folded(text).split())]
            yield pa.RecordBatch.from_arrays([pa.array([m for m, _ in found], pa.int64()), pa.array([w for _, w in found], pa.string())], ["toxic", "word"])

    counts = texts.mapInArrow(releasing(words), "toxic long, word string").where(F.length("word") >= SHORTEST_TERM)
    vocabulary = counts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    begins = F.transform(F.sequence(F.lit(SHORTEST_TERM), F.length("word")), lambda n: F.substring("word", F.lit(1), n))
    terms = stored(vocabulary.select(F.explode(begins).alias("term"), "bad", "good").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "terms")
    ratio = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("good") + 0.5) / clean)
    share = toxic / (toxic + clean)
    chance = F.col("bad") * F.log(F.col("bad") / (F.col("bad") + F.col("good")) / share)
    marked = terms.where("bad > 0").withColumns({"weight": ratio, "evidence": chance}).where(F.col("evidence") > math.log(100 * max(terms.count(), 1)))
    # Each term stands out in the bounded sample, which bounds their number as well.
    rows = {r["term"]: r for r in marked.where(F.col("weight") > math.log(20)).collect()}
    weights = {}
    for term in sorted(rows, key=len):
        longer = [t for t in rows if len(t) == len(term) + 1 and t.startswith(term)]
        # The longest beginning that still covers the same appearances says it best.
        if any(rows[t]["bad"] >= 0.95 * rows[term]["bad"] for t in longer) or any(term.startswith(t) for t in weights):
            continue
        weights[term] = float(rows[term]["weight"])
    lexicon = Lexicon(weights, exceptions, 1.0)
    return lexicon._replace(half=_half(_weighed(texts.select("toxic", "text"), lexicon).toPandas()))


def _half(seen) -> float:
    """Place the rejection threshold at the matched weight that separates the training texts best."""
    seen = seen[seen["weight"] > 0].sort_values("weight")
    if seen.empty:
        return 1.0
    wrong = (seen["toxic"].cumsum() - seen["toxic"]) + (1 - seen["toxic"])[::-1].cumsum()[::-1]  # rejecting from here on
    return float(seen["weight"].iloc[int(wrong.to_numpy().argmin())]) / 2 * (1 - REJECTED) / REJECTED


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text); only the text counts.

    Null and empty texts score 0. Equal rows have equal scores.
    """
    weighed = _weighed(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), lexicon)
    return weighed.select("doc_id", (F.col("weight") / (F.col("weight") + F.lit(lexicon.half))).alias("score"))


def without_toxic(docs: DataFrame, lexicon: Lexicon, rejected: float = REJECTED) -> DataFrame:
    """``docs`` without the rows whose text scores ``rejected`` or more; all columns stay."""
    keyed = docs.withColumn("_text_key", F.xxhash64(text_or_empty()))
    weighed = _weighed(keyed.select("_text_key", text_or_empty().alias("text")), lexicon)
    bad = stored(weighed.where(F.col("weight") / (F.col("weight") + F.lit(lexicon.half)) >= rejected).select("_text_key").distinct(), "toxic")
    return keyed.join(broadcast_if_small(bad), "_text_key", "left_anti").select(docs.columns)
