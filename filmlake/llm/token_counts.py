"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, whole_text
from filmlake.llm.tokens import ID_BYTES, encoder

_BAND = 1024


def encoded_length(text: str = "text", tokenizer: str | None = None) -> Column:
    """Number of token ids of each whole text; 0 for NULL and empty texts."""
    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // ID_BYTES for ids in encoder(tokenizer).encode(texts)], dtype="int64")

    return lengths(whole_text(text))


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents per encoded length: length, documents. NULL and empty texts have length 0.

    Every whole text is encoded once; equal lengths are added up before they are shuffled. Repeated
    rows count as often as they occur, and only the text column is read.
    """
    return docs.select(encoded_length("text", tokenizer).alias("length")).groupBy("length").agg(
        F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row for each length that occurs.

    Columns: context_limit, documents (of exactly that length), documents_within, documents_cut,
    tokens_kept (with longer documents truncated to the limit), tokens_cut, share_within (the
    quantile that the limit is of the document lengths). Between two limits, each total is the one
    at the lower limit plus documents_cut tokens for every token of difference.

    Suffix sums run inside bands of lengths and over the bands' totals, so no task holds all lengths.
    """
    band = F.floor(F.col("length") / _BAND)
    tokens = F.col("length") * F.col("documents")
    rows = stored(histogram.withColumn("band", band).withColumn("tokens", tokens))
    above = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bands = (rows.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .select("band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("docs_above"),
                     F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                     F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens")))
    longer = Window.partitionBy("band").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cut = (F.col("docs_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_cut")
    cut_tokens = (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("longer_tokens")
    summed = rows.join(bands, "band").select("length", "documents", "all_docs", "all_tokens", cut, cut_tokens)
    lost = F.col("longer_tokens") - F.col("length") * F.col("documents_cut")
    within = F.col("all_docs") - F.col("documents_cut")
    return summed.select(F.col("length").alias("context_limit"), "documents", within.alias("documents_within"),
                         "documents_cut", (F.col("all_tokens") - lost).alias("tokens_kept"), lost.alias("tokens_cut"),
                         (within / F.col("all_docs")).alias("share_within"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents stay within, as one row (none when empty)."""
    return totals.where(F.col("share_within") >= share).agg(F.min("context_limit").alias("length")).where(
        F.col("length").isNotNull())
