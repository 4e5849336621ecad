"""The training-data operators, each applied to the whole table that it is meant for.

Every function takes the session and the folder of the tables, and returns one
row per document, piece or page with keys, decisions and digests of the real
outputs, which the operators themselves return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.llm.boilerplate import without_boilerplate
from topicforge.llm.byte_bpe import decode_documents, encode_documents
from topicforge.llm.exact_dedup import exact_duplicates
from topicforge.llm.katz import fit_katz, katz_scores
from topicforge.llm.ngram_join import near_duplicates
from topicforge.llm.packing import pack_documents
from topicforge.llm.phrases import mine_phrases
from topicforge.llm.quality import quality_scores
from topicforge.llm.repetition import repetition_verdict
from topicforge.llm.sharding import assign_shards
from topicforge.llm.toxicity import toxicity_scores

WORD_BPE, END_ID = "word_bpe_49k.json", 2
BYTE_BPE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine folds in ten; fold 0 is held out."""
    docs = _table(spark, folder, "documents")
    model = fit_katz(docs.where(fold(10) != 0))
    scores = katz_scores(docs, model)
    return scores.select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three; fold 1 is held out."""
    labels = _table(spark, folder, "labels").where(fold(3) != 1)
    scores = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five; fold 0 is held out."""
    labels = _table(spark, folder, "labels").where(fold(5) != 0)
    scores = quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), END_ID)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return without_boilerplate(_table(spark, folder, "pages"))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition in every document, and whether it passes the limits."""
    return repetition_verdict(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for 16 shards of nearly equal bytes."""
    places = assign_shards(_table(spark, folder, "documents"), shards=16)
    return places.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
    tokens = decode_documents(encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of the documents with the same text stays: the largest doc_id."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, folder, "documents"))
