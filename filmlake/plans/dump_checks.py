"""What a new set of dumps brings: a profile of every raw column, and the titles that changed since the last release."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.casts import flag, safe_decimal, safe_int
from filmlake.functions.text import NULL_TOKEN
from filmlake.plans.catalog import Catalog, episode_links, rating_per_title, with_columns_from
from filmlake.schemas import DUMP_COLUMNS, DUMP_HEADER_LABELS
from filmlake.sources.dumps import drop_header_row
from filmlake.sources.raw import RawTables

# --- profile ---------------------------------------------------------------------------------

# Columns whose texts a load turns into typed values, with the value it gives.
TYPED_ON_LOAD = {
    ("title_basics", "is_adult"): lambda c: flag(c, "1", "0"),
    ("title_basics", "start_year"): safe_int,
    ("title_basics", "end_year"): safe_int,
    ("title_basics", "runtime_minutes"): safe_int,
    ("title_ratings", "average_rating"): safe_decimal,
    ("award_records", "is_winner"): lambda c: flag(c, "True", "False"),
}
# Longer values are told apart by their digest, so that long texts aren't sent around to be counted.
LONGEST_SENT_VALUE = 64


def _column_values(name: str, table: DataFrame) -> DataFrame:
    """(column_name, value, is_empty, is_lost, n): every distinct value of every column, from one scan of the table."""
    def entry(column: str) -> Column:
        text = F.col(column).cast("string")
        if name in DUMP_COLUMNS:
            text = F.nullif(text, F.lit(NULL_TOKEN))
        typed = TYPED_ON_LOAD.get((name, column))
        lost = text.isNotNull() & typed(text).isNull() if typed else F.lit(False)
        short = F.when(F.length(text) > LONGEST_SENT_VALUE, F.sha2(text, 256)).otherwise(text)
        return F.struct(F.lit(column).alias("column_name"), short.alias("value"), F.coalesce(text == "", F.lit(False)).alias("is_empty"),
                        lost.alias("is_lost"))

    entries = table.select(F.explode(F.array(*[entry(c) for c in table.columns])).alias("e")).select("e.*")
    return entries.groupBy("column_name", "value", "is_empty", "is_lost").agg(F.count(F.lit(1)).alias("n"))


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """One row per column of a stored raw table: table_name, column_name, row_count, null_count, empty_count,
    distinct_count and lost_count, the values that a load would turn into NULL.

    Values are counted as they are stored. Distinct values are exact: equal ones are added up first, then the
    distinct ones are counted, so a column needs no pass of its own.
    """
    if name in DUMP_COLUMNS:
        table = drop_header_row(table, DUMP_COLUMNS[name][0], DUMP_HEADER_LABELS[name])

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = _column_values(name, table).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), total(F.col("value").isNull()).alias("null_count"), total(F.col("is_empty")).alias("empty_count"),
        F.count("value").alias("distinct_count"), total(F.col("is_lost")).alias("lost_count"))
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")  # an empty table has them, too
    return columns.join(counts, "column_name", "left").na.fill(0).select(F.lit(name).alias("table_name"), *counts.columns)


def profile_raw_dumps(raw: RawTables) -> DataFrame:
    """:func:`profile_table` for the seven dumps and the award records."""
    awards = raw.stored("award_records")
    return reduce(DataFrame.unionByName, [profile_table(name, raw.stored(name).select(*columns)) for name, columns in DUMP_COLUMNS.items()]
                  + [profile_table("award_records", awards)])


# --- changes between releases ------------------------------------------------------------------


def title_records(c: Catalog) -> DataFrame:
    """Every title with its typed columns, episode numbers and rating, as one release of the dumps has it."""
    links = episode_links(c.base_titles.select("tconst"), c.raw.dump("title_episode"))
    numbered = with_columns_from(c.base_titles, links, ["season_number", "episode_number", "parent_tconst"])
    return with_columns_from(numbered, rating_per_title(c.raw.dump("title_ratings")), ["rating"])


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What differs between two versions of a table with unique keys: the key, change and changed_columns.

    ``change`` is 'added', 'removed' or 'changed'. Two NULLs are equal. ``changed_columns`` has the names of the columns that differ, in
    order, and is empty for rows that only one version has. Rows with a NULL key are left out.
    """
    columns = sorted(c for c in new.columns if c != key)
    before, after = (df.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(name)) for df, name in ((old, "old"), (new, "new")))
    differs = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    compared = before.join(after, key, "full").select(
        key, F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
        F.when(both, F.array_compact(differs)).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def title_changes(old: RawTables, new: RawTables, as_of_year: int) -> DataFrame:
    """The titles that a new release of the dumps adds, removes or changes: tconst, change, changed_columns."""
    return changed_rows(title_records(Catalog(old, as_of_year)), title_records(Catalog(new, as_of_year)), "tconst")
