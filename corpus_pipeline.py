"""Clean a corpus in stages: toxicity, repeated lines, near duplicates, benchmark leaks, encoding.

``STAGES`` lists (name, function).  Each function takes (spark, docs, tables_dir), where docs
has the columns of ``documents``, and returns what goes on; each stage is written as Parquet
in the session's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, line_runs, near_duplicates, pieces, toxicity
from salesmart.llm.tables import stored


#: A character of a word.
WORD = "[^\\x20\\x09-\\x0D]"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learnt from the stored labels gives less than 0.7, each row by its own text."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.with_toxicity(docs, model).where("score < 0.7").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that repeat earlier ones.

    A document that loses all its words that way is a copy and goes.  Rows of one doc_id are
    told apart by their text.  Rows without a doc_id stay as they are.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    named = docs.where("doc_id IS NOT NULL").withColumn("key", key)
    cleaned = line_runs.drop_repeated_lines(named.select(F.col("key").alias("doc_id"), "text"))
    cleaned = cleaned.select(F.col("doc_id").alias("key"), "text")
    rest = named.withColumn("had_words", F.col("text").rlike(WORD)).drop("text", "n_chars").dropDuplicates(["key"])
    found = rest.join(cleaned, "key").where(~F.coalesce("had_words", F.lit(False)) | F.col("text").rlike(WORD))
    found = found.withColumn("n_chars", F.length("text").cast("long"))
    return found.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark; items under eight words are everyday phrases and don't count."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, benchmark).where("item_words >= 8").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
