"""Catalogue audits: primary-key violations and dangling references, as tables of findings."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.integrity import key_violations, orphan_counts, orphans
from filmlake.schemas import CATALOG_KEYS, CATALOG_REFERENCES

log = logging.getLogger(__name__)


def catalog_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating key value: table_name, key_values (parts as text), occurrences."""
    parts = []
    for name, keys in CATALOG_KEYS.items():
        found = key_violations(tables[name].select(*keys), keys)
        parts.append(found.select(F.lit(name).alias("table_name"),
                                  F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
                                  "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def catalog_reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dangling reference value: table_name, column_name, value, rows."""
    parts = []
    for child, column, parent, parent_column in CATALOG_REFERENCES:
        found = orphan_counts(tables[child], tables[parent], column, parent_column)
        parts.append(found.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                  "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def unknown_people_rows(rows: DataFrame, people: DataFrame, column: str = "nconst") -> DataFrame:
    """Rows whose person reference names nobody."""
    return orphans(rows, people, column, "nconst")


def report_unknown_people(rows: DataFrame, people: DataFrame, table: str, column: str = "nconst") -> int:
    """Log how many rows of ``table`` refer to unknown people; returns the number."""
    n = unknown_people_rows(rows.select(column), people, column).count()
    if n:
        log.warning("%s: %d rows refer to people that do not exist; they are kept", table, n)
    return n
