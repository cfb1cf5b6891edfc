"""Corpus jobs over the tables documents, pages, labels and benchmark of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import (
    contamination, line_duplicates, near_duplicates, packing, page_text, repeated_passages, sharding, surrogates, token_files, toxicity,
)
from churnscope.llm.common import new_folder, read_table
from churnscope.llm.tokens import tokenizer_path

END_OF_TEXT, SEQUENCE_END, SEQUENCE_TOKENS, SHARDS = 0, 2, 1024, 24
SURROGATE_KEY = "documents"


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as plane-compressed files, and describe them as read back."""
    path = new_folder(spark, "token-ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(), END_OF_TEXT)
    return token_files.read_token_files(spark, path, with_ids=False)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items appear in which documents."""
    return contamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that have 80 % of their word pairs in common."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by consistent surrogates."""
    return surrogates.with_surrogates(read_table(spark, folder, "documents"), SURROGATE_KEY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extracted_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned without the held-out third of the labels."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels").where(~_held_out()))
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECTED).cast("int").alias("predicted"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all documents with its class of equal and nearly equal lines."""
    return line_duplicates.repeated_lines(read_table(spark, folder, "documents"), short_copies=True).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts in a reproducible random order."""
    placed = sharding.shuffled_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 100 bytes that stand earlier, and a hash of the rest."""
    found = repeated_passages.repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
