"""Quality rules judged per document and per host.

Each text is measured once. Documents that break a base rule fail. Failures are then added up by
host, each host's failure rate is shrunk towards the corpus with a beta prior fitted to the hosts
themselves, and documents of hosts that fail mostly are turned down as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm.shared import stored, whole_text

WINDOW = 8
#: Documents that the prior counts for at most, which it does where hosts don't differ by more than chance.
MOST_STRENGTH = 1e4
_SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """A document fails with fewer than ``min_words`` words or more than ``max_repeat_percent`` percent of
    its words in repeated windows. A host fails when its shrunk failure rate exceeds ``max_host_rate``."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_host_rate: float = 0.8


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` (a power of two) words that occur at least twice, the first included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:  # numbers of runs twice as long, from pairs of numbers
        pairs = codes[:-width] * (int(codes.max()) + 1) + codes[width:]
        codes = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + window, -1)
    return int((edge.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a whole text. Words are runs of anything but ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(MEASURES)
    spaces = len(raw) - len(raw.translate(None, _SPACES))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_window_words(words)


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host: documents, failed ones and the shrunk failure rate, from rows (host, base_failed).

    The prior's mean is the failure rate of all documents. Its strength follows from how much more the hosts' rates
    scatter around it than chance alone explains: a host's rate over n documents has a variance of
    mean * (1 - mean) / n by chance, and what hosts differ by comes on top. So hosts with few documents lean on the corpus
    and large ones on their own record. Hosts are added up before they are shuffled.
    """
    hosts = stored(failures.where(F.col("host").isNotNull()).groupBy("host")
                   .agg(F.count(F.lit(1)).alias("documents"),
                        F.sum(F.col("base_failed").cast("long")).alias("failed")))
    n, failed, count, squares = hosts.agg(F.sum("documents"), F.sum("failed"), F.count(F.lit(1)),
                                          F.sum(F.col("documents").cast("double") ** 2)).first()
    mean = min(max(failed / n if n else 0.5, 1e-3), 1 - 1e-3)
    spread = mean * (1 - mean)
    scatter = hosts.agg(F.sum(F.col("documents") * (F.col("failed") / F.col("documents") - mean) ** 2)).first()[0] or 0.0
    # Expected scatter: (count - 1) * spread by chance, and (n - squares / n) times the variance between hosts.
    between = (scatter - (count - 1) * spread) / (n - squares / n) if count > 1 and n > count else 0.0
    strength = min(max(spread / between - 1, 1.0), MOST_STRENGTH) if between > 0 else MOST_STRENGTH
    shrunk = (F.col("failed") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("host_rate", shrunk)


def judge_documents(docs: DataFrame, host: str = "source", rules: Rules | None = None) -> DataFrame:
    """Every document's measures and verdict: doc_id, the measures, base_failed, host_rate, kept.

    NULL and empty texts have no words and fail. A document without a host is judged on its own
    (host_rate NULL). One row comes back for each input row, repeated ones included; further columns
    of ``docs`` are not read.
    """
    rules = rules or Rules()
    measured = docs.select("doc_id", F.col(host).cast("string").alias("host"),
                           _measures(whole_text("text")).alias("m")).select("doc_id", "host", "m.*")
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    measured = stored(measured.withColumn("base_failed", failed))
    rates = host_rates(measured).select("host", "host_rate")
    accepted = ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= rules.max_host_rate)
    return (measured.join(rates, "host", "left")
            .select("doc_id", *MEASURES, "base_failed", "host_rate", accepted.alias("kept")))
