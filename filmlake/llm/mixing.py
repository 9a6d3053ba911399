"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (as
they are). The exponent is found by bisection, so that the mix reaches a target entropy without
repeating any source more often than allowed. Weights are then met by whole permutations of a
source's blocks and a part of one more, so no document is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, unused_names
from filmlake.llm.token_counts import encoded_length


def _entropy(sources: DataFrame, exponent: float) -> float:
    """Entropy of the mix as a share of the largest possible one, added up over all sources in Spark."""
    power = F.pow("share", F.lit(exponent))
    total, weighted, n = sources.agg(F.sum(power), F.sum(power * F.log("share")), F.count(F.lit(1))).first()
    return (math.log(total) - exponent * weighted / total) / math.log(n) if n > 1 else 1.0


def find_exponent(sources: DataFrame, target_entropy: float, max_repeats: float, steps: int = 12) -> float:
    """The largest exponent up to 1 that reaches the entropy; larger still if sources would repeat too often.

    ``sources`` has each source's ``share``. Flattening by exponent a repeats the smallest source
    (largest / smallest) ** (1 - a) times when the largest one is used once.
    """
    smallest, largest = sources.agg(F.min("share"), F.max("share")).first()
    if smallest is None or smallest == largest:
        return 1.0
    least = max(0.0, 1 - math.log(max_repeats) / math.log(largest / smallest))
    if _entropy(sources, least) <= target_entropy:
        return least
    low, high = least, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        if _entropy(sources, middle) >= target_entropy:
            low = middle
        else:
            high = middle
    return low


def mix_sources(docs: DataFrame, source: str = "source", tokens: Column | None = None, target_entropy: float = 0.97,
                max_repeats: float = 1.5, block_tokens: int = 1_000_000, seed: int = 17) -> DataFrame:
    """The draws of the mix, one row each: doc_id, source, tokens, weight, repeat, position.

    The most plentiful source is used once, others up to ``max_repeats`` times, so every row of
    ``docs`` occurs at least once (``repeat`` 0). ``position`` from 0 to 1 orders the mix: any stretch
    of it holds the sources in about their weights. ``tokens`` is by default the encoded length of the text.
    Rows without a source form one of their own, and texts without tokens count one. Repeated rows are drawn as often as they occur.

    Documents are dealt into blocks of about ``block_tokens`` by a hash. A last, partial permutation
    takes whole blocks and the part of one more that its budget leaves room for, so sources of any
    size are cut without sorting them.
    """
    rows = stored(docs.select("doc_id", F.col(source).cast("string").alias("source"),
                              F.greatest(encoded_length() if tokens is None else tokens, F.lit(1)).cast("long").alias("tokens"))
                  .withColumn("source", F.coalesce("source", F.lit(""))))
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    every = Window.partitionBy()
    sources = stored(totals.withColumn("share", F.col("source_tokens") / F.sum("source_tokens").over(every)))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    largest = F.max("share").over(every)
    sources = stored(sources.select(
        "source", "source_tokens", (power / F.sum(power).over(every)).alias("weight"),
        F.pow(largest / F.col("share"), F.lit(1 - exponent)).alias("repeats"),
        F.ceil(F.col("source_tokens") / block_tokens).alias("blocks")))
    dealt = rows.join(sources, "source").withColumn("whole", F.floor(F.col("repeats") + 1e-9).cast("int"))
    draws = (dealt.withColumn("repeat", F.explode(F.expr("sequence(0, whole)")))
             .withColumn("order", F.xxhash64(F.lit(seed), "repeat", "doc_id"))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "repeat", "doc_id"), "blocks")))
    full = draws.where(F.col("repeat") < F.col("whole"))
    part = draws.where((F.col("repeat") == F.col("whole")) & (F.col("repeats") - F.col("whole") > 1e-9))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(part.groupBy("source", "block").agg(F.sum("tokens").alias("block_size"))
                    .withColumn("start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
                    .drop("block_size"))
    inside = Window.partitionBy("source", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    budget = (F.col("repeats") - F.col("whole")) * F.col("source_tokens")
    part = (part.join(starts, ["source", "block"]).withColumn("end", F.col("start") + F.sum("tokens").over(inside))
            .where(F.col("end") <= budget).drop("start", "end"))
    spread = F.pmod(F.xxhash64(F.lit(seed + 2), "repeat", "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    length = F.least(F.lit(1.0), F.col("repeats") - F.col("repeat"))
    return full.unionByName(part).select(
        "doc_id", "source", "tokens", "weight", "repeat",
        ((F.col("repeat") + spread * length) / F.col("repeats")).alias("position"))


def apply_mix(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """``docs`` as often as each document is drawn, columns unchanged.

    Each row occurs once and again for every further draw of its id. Draws of an id are numbered without
    gaps, so the last one tells how many there are. Rows with a NULL id are taken once.
    """
    key, more = unused_names(docs, "key", "more")
    again = (draws.where((F.col("repeat") > 0) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias(key)).agg(F.max("repeat").cast("int").alias(more)))
    return (docs.join(again, F.col("doc_id") == F.col(key), "left")
            .withColumn(more, F.explode(F.sequence(F.lit(0), F.coalesce(more, F.lit(0)))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
