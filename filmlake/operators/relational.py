"""Relational building blocks: bridge tables, latest-row-per-key updates, ranking and picking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bridge(df: DataFrame, key: str, list_col: str, item: str, dedup: bool = False) -> DataFrame:
    """One (key, item) row per piece of a comma list. No trimming; NULL or '' gives no rows.

    With ``dedup`` repeated pairs give one row.
    """
    pieces = F.split(F.nullif(F.col(list_col), F.lit("")), ",", -1)
    rows = df.select(F.col(key), F.explode(pieces).alias(item))
    return distinct_rows(rows, key, item) if dedup else rows


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``columns``, for rows that seldom repeat.

    They are dealt out before they are compared. Otherwise each task that reads a file would first hold all its different rows
    in memory, and hardly have fewer to pass on.
    """
    return df.select(*columns).repartition(*columns).distinct()


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple, compared field by field, NULL lowest.

    Implemented as ``max(struct(...))``, a hash aggregate with map-side partial aggregation, so hot
    keys are combined before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (keep or order) if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + keep])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in order + keep])


def update_from(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of matched target rows from a source with one row per key.

    Matched rows take the source values, NULL included; other rows keep theirs. The row count never
    changes. Columns absent from the target are added (NULL for unmatched rows).
    """
    src = source.select(F.col(key), F.lit(True).alias("_matched"),
                        *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(src, on=key, how="left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"_new_{c}").alias(c) for c in columns if c not in target.columns]
    return joined.select(*out)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows numbered within each group by ``order``, keeping the first ``n``.

    The rank filter sits directly above the window so that Spark inserts a group limit before the
    shuffle, and each group reaches the final window with at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """The smallest row per group by an ascending ``order`` tuple, as a hash aggregate.

    ``order`` entries must be ascending expressions; ties are broken by the next entry. This avoids
    a window over a possibly huge group: partial aggregation keeps one row per group per task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in columns])


def nth_distinct(df: DataFrame, col: Column, n: int, name: str = "value") -> DataFrame:
    """The n-th smallest distinct value as a one-row table; no row when there are fewer."""
    values = df.select(col.alias(name)).where(F.col(name).isNotNull()).distinct()
    return values.orderBy(F.col(name).asc()).offset(n - 1).limit(1)


def count_per_key(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
