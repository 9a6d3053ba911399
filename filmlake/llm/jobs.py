"""One function per job over the text tables of a folder, with the settings used in production."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm import (
    chat_format,
    exact_duplicates,
    host_rules,
    importance_resampling,
    language_model,
    lexical_search,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    repeated_passages,
    token_counts,
    web_archive,
)
from filmlake.llm.shared import read_table
from filmlake.session import new_run_dir


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit_quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality_model.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality_model.is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules and by its source's record."""
    return host_rules.judge_documents(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and read the archives back."""
    root = new_run_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), root)
    return web_archive.read_archives(spark, root).drop("payload", "url")


_DIGESTS = T.StructType([T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
                         T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])


@F.pandas_udf(_DIGESTS)
def _chat_digests(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places in zip(formatted, spans, strict=True):
        found = chat_format.parse(text)
        turns = "".join(f"{role}\n{said}\n" for role, said in found)
        loss = chat_format.loss_text(text, places)
        rows.append((len(found), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                     len(text)))
    return pd.DataFrame(rows, columns=_DIGESTS.names)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read the turns and the loss mask back from the output, as digests."""
    formatted = chat_format.format_conversations(conversations)
    return formatted.select("conv_id", _chat_digests("formatted", "spans").alias("d")).select("conv_id", "d.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Draw all documents so that their sources reach the mix's weights."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical documents and mark the one of each group that stays."""
    return exact_duplicates.exact_groups(read_table(spark, folder, "documents"))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return token_counts.context_totals(token_counts.length_histogram(read_table(spark, folder, "documents")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a similarity of 0.8 or more in runs of five words."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier in the documents, with a digest of what is left."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_the_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are most like the benchmark's likelier than others."""
    return importance_resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-ranked documents for each benchmark item."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by an n-gram model that a seventh of them is kept out of."""
    held_out = quality_model.is_held_out(folds=7, fold=2)
    scores = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:])
