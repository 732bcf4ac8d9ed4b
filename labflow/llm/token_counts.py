"""Exact token statistics of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.storage import stored
from labflow.llm.tokens import token_lengths

BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many texts of ``docs`` have each encoded length."""
    return token_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a limit of ``n_tokens`` tokens keeps, for every length that occurs.

    ``histogram`` has ``n_tokens`` and ``n_docs``. Added columns: ``docs_longer`` and
    ``tokens_longer`` (documents above the limit and their tokens), ``truncated_tokens``
    (tokens left when every document is cut at the limit), ``total_tokens`` and ``quantile``
    (share of documents within the limit). For a limit L between two rows, the truncated
    total is that of the next lower row plus ``docs_longer`` for each further token.
    An empty histogram gives an empty table.

    Suffix sums run inside blocks of lengths and over the blocks' totals, so no task sorts
    the whole histogram.
    """
    table = stored(
        histogram.select("n_tokens", "n_docs", F.expr(f"n_tokens DIV {BLOCK}").alias("block"),
                         (F.col("n_tokens") * F.col("n_docs")).alias("tokens")),
        "length-histogram")
    blocks = table.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("sum").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(whole).alias("all_docs"), F.sum("sum").over(whole).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        table.join(blocks, "block")
        .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .select("n_tokens", "n_docs", "docs_longer", "tokens_longer",
                (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer"))
                .alias("truncated_tokens"),
                "total_tokens", (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"))
    )
