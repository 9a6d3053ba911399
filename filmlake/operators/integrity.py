"""Key and reference checks, and pruning of rows that refer to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their number of rows.

    Columns: the key columns and ``occurrences``. One aggregate with partial aggregation.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | any_null)


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference is absent from the parent key. NULLs never violate."""
    parent_keys = parent.select(F.col(pk).alias(fk))
    return child.where(F.col(fk).isNotNull()).join(parent_keys, on=fk, how="left_anti").select(*child.columns)


def prune_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose reference exists in the parent; rows with a NULL reference go too."""
    parent_keys = parent.select(F.col(pk).alias(fk))
    return child.join(parent_keys, on=fk, how="left_semi").select(*child.columns)


def orphan_counts(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """One row per dangling value with the number of child rows holding it: ``value``, ``rows``."""
    counted = child.groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))  # before the join, so that a hot value is one row
    return orphans(counted, parent, fk, pk).select(F.col(fk).alias("value"), "rows")
