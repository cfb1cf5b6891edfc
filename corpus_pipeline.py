"""Corpus preparation as a chain of stages, each working on all that the stage before it kept.

Toxic documents go, repeated lines are cut, one document of each near-duplicate group stays,
documents with benchmark passages go, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import contamination, jobs, line_duplicates, near_duplicates, packing, toxicity
from churnscope.llm.common import read_table, stored
from churnscope.llm.tokens import tokenizer_path

#: Words whose token ids a worker remembers; few, as the other stages' memory stays beside it.
KNOWN_WORDS = 200_000
#: Lists the repeated lines of documents that stay whole until near duplicates are removed.
REPEATED = "repeated_lines"


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon doesn't reject. It is learned from the labels of ``sf_dir``."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, lexicon)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that others had before them.

    Possible copies stay whole until they are judged; their repeated lines are listed in a column.
    """
    return line_duplicates.without_repeated_lines(docs, put_off=REPEATED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, now without any repeated line."""
    groups = near_duplicates.near_duplicates(docs)
    copies = stored(groups.where("not kept").select("doc_id").distinct(), "copies")
    left = docs.dropDuplicates(["doc_id", "text"]).join(copies, "doc_id", "left_anti").select(docs.columns)
    return line_duplicates.without_lines(left, REPEATED)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark of ``sf_dir``."""
    leaks = contamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_path(), jobs.SEQUENCE_TOKENS, jobs.SEQUENCE_END, KNOWN_WORDS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", reject_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
