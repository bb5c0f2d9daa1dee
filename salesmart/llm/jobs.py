"""Corpus jobs: each takes a session and the folder of the stored tables, and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language_model, line_runs, merkle, near_duplicates, pieces, quality
from salesmart.llm import repeated_passages, rule_ensemble, toxicity, whitening
from salesmart.llm import token_files as token_storage
from salesmart.llm.tables import new_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.quality_rules(read(spark, tables_dir, "documents"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier ones."""
    return line_runs.drop_repeated_lines(read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), length=3, percent=85)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the third that is held out."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = toxicity.fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(documents.where(~held_out), labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and how much the items were edited."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in binary token files, read back from them, and its checksum."""
    path = new_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_storage.write_token_files(read(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_storage.read_token_files(spark, path)


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, with a check that decoding restores it."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(read(spark, tables_dir, "documents"), model)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model learnt without the seventh that is held out."""
    documents = read(spark, tables_dir, "documents")
    held_out = toxicity.fold(F.col("doc_id"), 7) == 2
    model, counts = language_model.fit_language_model(documents.where(~held_out))
    return language_model.score_documents(documents, model, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages that also start earlier in the corpus are removed."""
    return repeated_passages.drop_repeated_passages(read(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle tree per language, and whether a tampered text shows in the root.

    The tampering, tried on the third of all documents that a checksum of their id picks, only
    lower-cases the letters A to Z.
    """
    letters = string.ascii_uppercase
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    lowered = [F.translate("text", letters, letters.lower()) if c == "text" else F.col(c) for c in fields]
    tampered = F.when(toxicity.fold(F.col("doc_id"), 3) == 0, merkle.row_digest(lowered))
    manifest = merkle.build_manifest(
        read(spark, tables_dir, "documents"),
        key="doc_id",
        group="lang",
        digest=merkle.row_digest([F.col(c) for c in fields]),
        changed=tampered,
    )
    return merkle.fold_rows(manifest).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place along the eight strongest components, in standard deviations.

    ``deviation`` is NULL where it passes 64 bits; ``exact_deviation`` holds it for any table.
    """
    found = whitening.whiten(read(spark, tables_dir, "embeddings"), components=8, scale=1024, offset=100_000)
    return found.select(
        "vec_id",
        "component",
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        "explained",
        "identity_error",
        F.col("deviation").alias("exact_deviation"),
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by rules learnt without the fifth that is held out."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = toxicity.fold(F.col("doc_id"), 5) == 0
    model = rule_ensemble.fit_rules(documents.where(~held_out), labels.where(~held_out), "quality")
    return rule_ensemble.score_rules(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
