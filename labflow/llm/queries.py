"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm import (
    context_tree, decontamination, fill_in_middle, language, line_dedup, neighbours, packing, simhash, substring_dedup, token_counts, toxicity,
)
from labflow.llm.sampling import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_level_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document after words in passages of earlier documents are cut."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), window=50)
    return cleaned.select(
        "doc_id", "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), byte_level_vocabulary(), capacity=1024, end_id=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens within and beyond every context limit."""
    lengths = token_counts.length_histogram(_table(spark, data_dir, "documents"), byte_level_vocabulary())
    return token_counts.context_totals(lengths)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same three-word shingles."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line, give or take one word."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, out = _table(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~out))
    return toxicity.score(docs, model).select(
        "doc_id", out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs, out = _table(spark, data_dir, "documents"), held_out("doc_id", 4, 2)
    found = language.identify(docs, language.train(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models of six sevenths of the corpus."""
    out = held_out("doc_id", 7, 2)
    found = context_tree.score(_table(spark, data_dir, "documents"), learn=~out)
    return found.select("doc_id", out.alias("held_out"), *found.columns[1:])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of both directions."""
    arranged = fill_in_middle.rearrange(_table(spark, data_dir, "documents"))
    return fill_in_middle.restore(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
