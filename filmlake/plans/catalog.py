"""The ten catalogue tables, built lazily from raw inputs.

Each build is a function from DataFrames to a DataFrame. :class:`Catalog` composes them on demand,
so a report only plans the tables it reads and Catalyst prunes the columns it does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.casts import flag, safe_decimal, safe_int
from filmlake.functions.dates import age
from filmlake.functions.lookup import release_info
from filmlake.operators.integrity import prune_orphans
from filmlake.operators.relational import bridge, latest_per_key
from filmlake.schemas import CATALOG_TABLES
from filmlake.sources.dumps import decode_dump
from filmlake.sources.raw import MissingInputError, RawTables, session_for_folder

# --- title builds ---------------------------------------------------------------------------


def build_titles(basics: DataFrame) -> DataFrame:
    """Typed titles: adult flag as boolean, years and runtime as guarded integers, genres dropped."""
    return basics.select(
        "tconst", "title_type", "primary_title", "original_title",
        flag(F.col("is_adult"), "1", "0").alias("is_adult"),
        safe_int(F.col("start_year")).alias("start_year"),
        safe_int(F.col("end_year")).alias("end_year"),
        safe_int(F.col("runtime_minutes")).alias("runtime"),
    )


def episode_links(titles: DataFrame, episodes: DataFrame) -> DataFrame:
    """One (tconst, parent_tconst, season_number, episode_number) per episode title.

    An episode row counts only when its parent is a title; with several counting rows the greatest
    (parent, season, episode) text tuple wins.
    """
    counting = prune_orphans(episodes, titles.select("tconst"), "parent_tconst", "tconst")
    return latest_per_key(counting, "tconst", ["parent_tconst", "season_number", "episode_number"])


def rating_per_title(ratings: DataFrame) -> DataFrame:
    """One validated decimal rating per tconst from the row with the greatest (rating, votes) text."""
    best = latest_per_key(ratings, "tconst", ["average_rating", "num_votes"])
    return best.select("tconst", safe_decimal(F.col("average_rating")).alias("rating"))


def with_columns_from(titles: DataFrame, per_title: DataFrame, columns: list[str]) -> DataFrame:
    """Titles with columns looked up by tconst from a table with one row per tconst (NULL if none)."""
    return titles.join(per_title.select("tconst", *columns), on="tconst", how="left")


def build_title_genres(basics: DataFrame) -> DataFrame:
    """One (tconst, genre) row per piece of the genre list; repeats stay."""
    return bridge(basics, "tconst", "genres", "genre")


def build_alt_titles(akas: DataFrame) -> DataFrame:
    """Localised titles without types and attributes; rows of unknown titles stay on purpose."""
    return akas.select("title_id", "ordering", "title", "region",
                       F.col("language").alias("title_language"), "is_original_title")


# --- people builds --------------------------------------------------------------------------


def build_people(names: DataFrame, as_of_year: int, null_death_is_alive: bool = False) -> DataFrame:
    """People with an age derived from their birth and death years."""
    return names.select(
        "nconst", "primary_name", "birth_year", "death_year", "primary_profession", "known_for_titles",
        age(F.col("birth_year"), F.col("death_year"), as_of_year, null_death_is_alive).alias("age"),
    )


def build_person_professions(people: DataFrame) -> DataFrame:
    """One (nconst, profession) row per piece of the profession list; repeats stay."""
    return bridge(people, "nconst", "primary_profession", "profession")


def build_person_known_for(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (nconst, title_id) pairs of known-for titles that exist.

    Repeats go first, by both columns, so that a title many people are known for isn't gathered in one task for it.
    """
    pairs = bridge(people, "nconst", "known_for_titles", "title_id", dedup=True)
    return prune_orphans(pairs, titles, "title_id", "tconst").select("nconst", "title_id")


# --- credit builds --------------------------------------------------------------------------


def build_principals(raw_principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits whose title exists. Credits of unknown people stay; the dangling-reference audit reports them."""
    return prune_orphans(raw_principals, titles, "tconst", "tconst")


def build_crew_role(crew: DataFrame, titles: DataFrame, people: DataFrame, list_col: str, role: str) -> DataFrame:
    """Distinct (tconst, <role>) pairs from a crew list where both the title and the person exist."""
    known = prune_orphans(crew.select("tconst", list_col), titles, "tconst", "tconst")
    pairs = bridge(known, "tconst", list_col, role, dedup=True)
    return prune_orphans(pairs, people, role, "nconst")


def build_person_awards(awards: DataFrame) -> DataFrame:
    """Awards and nominations per person with a boolean winner flag; every row stays."""
    return awards.select("nconst", "award_name", "category",
                         flag(F.col("is_winner"), "True", "False").alias("is_winner"))


# --- release dates --------------------------------------------------------------------------


def extract_release_dates(titles: DataFrame, responses: DataFrame) -> DataFrame:
    """(tconst, title_type, release_date) per title from its latest stored lookup answer.

    The latest answer has the greatest fetched_at, ties by the greatest body. Unparsable answers
    and answers that resolve nothing give no row.
    """
    known = prune_orphans(responses.select("tconst", "fetched_at", "body"), titles, "tconst", "tconst")
    latest = latest_per_key(known, "tconst", ["fetched_at", "body"])
    # Unfolded to rows, so that the filter doesn't read each answer once more.
    info = latest.select("tconst", F.inline(F.array(release_info(F.col("body")))))
    return info.where("found").select("tconst", "title_type", "release_date")


def release_date_per_title(dates: DataFrame) -> DataFrame:
    """One release date per tconst from rows (tconst, title_type, release_date).

    With several rows for a tconst the greatest (type, date) text pair wins, NULL lowest.
    """
    best = latest_per_key(dates, "tconst", ["title_type", "release_date"])
    return best.select("tconst", "release_date")


# --- the catalogue --------------------------------------------------------------------------


class Catalog:
    """The catalogue tables over a set of raw inputs, each planned on first use.

    ``tables`` may preset any table (for example ones read back from storage); the rest are built
    from ``raw``. ``release_dates`` may be given as (tconst, title_type, release_date) rows, as read
    back from the CSV the lookup job writes; otherwise they are extracted from the stored answers.
    """

    def __init__(self, raw: RawTables | None, as_of_year: int, null_death_is_alive: bool = False,
                 tables: dict[str, DataFrame] | None = None, release_dates: DataFrame | None = None):
        self.raw = raw
        self.as_of_year = as_of_year
        self.null_death_is_alive = null_death_is_alive
        self._preset = dict(tables or {})
        self._release_dates = release_dates

    def _input(self, name: str) -> DataFrame:
        if self.raw is None:
            raise MissingInputError(name)
        return self.raw.dump(name) if name in _DUMP_NAMES else self.raw.stored(name)

    def _preset_or(self, name: str, build) -> DataFrame:
        return self._preset[name] if name in self._preset else build()

    # Titles as typed from the basics dump, without looked-up columns.
    @cached_property
    def base_titles(self) -> DataFrame:
        if "titles" in self._preset:
            return self._preset["titles"].select("tconst", "title_type", "primary_title", "original_title",
                                                 "is_adult", "start_year", "end_year", "runtime")
        return build_titles(self._input("title_basics"))

    def titles_of_type(self, *types: str, rated: bool = False) -> DataFrame:
        """Typed titles (with their rating when ``rated``) whose title_type is one of ``types``.

        A value free of backslashes and control characters decodes to itself only from the same
        raw text, so the type test is applied to the raw dump column before decoding. That keeps it
        a plain comparison Spark hands to the Parquet reader instead of one over decoded text.
        """
        if "titles" in self._preset or not all(_plain_text(t) for t in types):
            source = self.rated_titles if rated else self.base_titles
            return source.where(F.col("title_type").isin(*types))
        basics = self.raw.stored("title_basics").where(F.col("title_type").isin(*types))
        typed = build_titles(decode_dump(basics, "title_basics"))
        if rated:
            typed = with_columns_from(typed, rating_per_title(self._input("title_ratings")), ["rating"])
        return typed

    @cached_property
    def ratings(self) -> DataFrame:
        """(tconst, rating) for every title."""
        if "titles" in self._preset:
            return self._preset["titles"].select("tconst", "rating")
        return with_columns_from(self.base_titles.select("tconst"),
                                 rating_per_title(self._input("title_ratings")), ["rating"])

    @cached_property
    def rated_titles(self) -> DataFrame:
        """Typed titles with their rating: what the reports read."""
        if "titles" in self._preset:
            return self._preset["titles"].select(*self.base_titles.columns, "rating")
        return with_columns_from(self.base_titles, rating_per_title(self._input("title_ratings")), ["rating"])

    @cached_property
    def episodes(self) -> DataFrame:
        """(tconst, parent_tconst, season_number, episode_number) for every title."""
        if "titles" in self._preset:
            return self._preset["titles"].select("tconst", "parent_tconst", "season_number", "episode_number")
        links = episode_links(self.base_titles.select("tconst"), self._input("title_episode"))
        return with_columns_from(self.base_titles.select("tconst"), links,
                                 ["parent_tconst", "season_number", "episode_number"])

    @cached_property
    def release_dates(self) -> DataFrame:
        """(tconst, title_type, release_date) rows the lookup answers resolve."""
        if self._release_dates is not None:
            return self._release_dates
        return extract_release_dates(self.base_titles.select("tconst"), self._input("lookup_responses"))

    @cached_property
    def titles(self) -> DataFrame:
        """The full titles table: typed columns, episode links, rating and release date."""
        def build():
            # Three left joins on tconst: each looked-up side is aggregated by tconst already, and a
            # left join keeps the titles' partitioning, so no side is shuffled twice.
            links = episode_links(self.base_titles.select("tconst"), self._input("title_episode"))
            out = with_columns_from(self.base_titles, links, ["season_number", "episode_number", "parent_tconst"])
            out = with_columns_from(out, rating_per_title(self._input("title_ratings")), ["rating"])
            return with_columns_from(out, release_date_per_title(self.release_dates), ["release_date"])
        return self._preset_or("titles", build)

    @cached_property
    def title_genres(self) -> DataFrame:
        return self._preset_or("title_genres", lambda: build_title_genres(self._input("title_basics")))

    @cached_property
    def alt_titles(self) -> DataFrame:
        return self._preset_or("alt_titles", lambda: build_alt_titles(self._input("title_akas")))

    @cached_property
    def people(self) -> DataFrame:
        return self._preset_or("people", lambda: build_people(self._input("name_basics"), self.as_of_year,
                                                              self.null_death_is_alive))

    @cached_property
    def person_professions(self) -> DataFrame:
        return self._preset_or("person_professions", lambda: build_person_professions(self.people))

    @cached_property
    def person_known_for(self) -> DataFrame:
        return self._preset_or("person_known_for",
                               lambda: build_person_known_for(self.people, self.base_titles.select("tconst")))

    @cached_property
    def principals(self) -> DataFrame:
        return self._preset_or("principals", lambda: build_principals(self._input("title_principals"),
                                                                      self.base_titles.select("tconst")))

    @cached_property
    def directors(self) -> DataFrame:
        return self._preset_or("directors", lambda: build_crew_role(
            self._input("title_crew"), self.base_titles.select("tconst"), self.people.select("nconst"),
            "directors", "director"))

    @cached_property
    def writers(self) -> DataFrame:
        return self._preset_or("writers", lambda: build_crew_role(
            self._input("title_crew"), self.base_titles.select("tconst"), self.people.select("nconst"),
            "writers", "writer"))

    @cached_property
    def person_awards(self) -> DataFrame:
        return self._preset_or("person_awards", lambda: build_person_awards(self._input("award_records")))

    # Side inputs the reports read as they are stored.
    def side(self, name: str) -> DataFrame:
        if name in self._preset:
            return self._preset[name]
        return self._input(name)

    @cached_property
    def awards(self) -> DataFrame:
        """Award rows read as (tconst, nconst, award_name, issued_year, is_won)."""
        return self.side("award_records").select(
            "tconst", "nconst", "award_name", "issued_year",
            F.coalesce(F.col("is_winner") == F.lit("True"), F.lit(False)).alias("is_won"))

    def table(self, name: str) -> DataFrame:
        if name not in CATALOG_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CATALOG_TABLES}


def _plain_text(value: str) -> bool:
    return not any(ch in value for ch in ("\\", "\t", "\n", "\r"))


_DUMP_NAMES = {"title_basics", "title_akas", "name_basics", "title_episode", "title_ratings",
               "title_principals", "title_crew"}


def catalog_from_folder(spark, folder: str, as_of_year: int, null_death_is_alive: bool = False) -> Catalog:
    """A catalogue over the raw input tables stored as ``<folder>/<name>.parquet``.

    It is planned with as many shuffle partitions as the size of the tables asks for.
    """
    spark = session_for_folder(spark, folder)
    return Catalog(RawTables.from_folder(spark, folder), as_of_year, null_death_is_alive)
