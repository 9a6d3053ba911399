"""Runnable jobs: each takes a session and the folder of raw input tables and returns a DataFrame.

The reporting year used for ages and open series comes from the session setting
``spark.filmlake.asOfYear`` (default 2021, the year the bundled snapshots describe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans import analytics as A
from filmlake.plans import reports as R
from filmlake.plans.catalog import Catalog, catalog_from_folder
from filmlake.plans.release_dates import lookup_worklist as worklist
from filmlake.plans.release_dates import publish_release_dates, read_release_dates, titles_with_release_dates, write_release_dates
from filmlake.plans import graph as G
from filmlake.plans import prediction as P
from filmlake.plans import sketches as S
from filmlake.plans import casting, dump_checks, suite, trends
from filmlake.plans.audit import catalog_key_violations, catalog_reference_violations, report_unknown_people
from filmlake.plans.join_tables import open_join_tables, write_join_tables
from filmlake.plans.maintenance import write_catalog
from filmlake.session import new_run_dir, work_dir
from filmlake.sources.catalog_store import CatalogStore
from filmlake.sources.raw import RawTables, session_for_folder

AS_OF_YEAR_SETTING = "spark.filmlake.asOfYear"
DEFAULT_AS_OF_YEAR = 2021
BUSY_DIRECTOR = "nm0000001"


def as_of_year(spark: SparkSession) -> int:
    return int(spark.conf.get(AS_OF_YEAR_SETTING, str(DEFAULT_AS_OF_YEAR)))


def open_catalog(spark: SparkSession, folder: str, null_death_is_alive: bool = False) -> Catalog:
    return catalog_from_folder(spark, folder, as_of_year(spark), null_death_is_alive)


# --- the twenty reports and their options ------------------------------------------------------

def multi_director_movies(spark: SparkSession, folder: str) -> DataFrame:
    return R.multi_director_movies(open_catalog(spark, folder))


def loyal_actors(spark: SparkSession, folder: str, director: str = BUSY_DIRECTOR) -> DataFrame:
    return R.loyal_actors(open_catalog(spark, folder), director)


def loyal_actors_with_exclusive(spark: SparkSession, folder: str, director: str = BUSY_DIRECTOR) -> DataFrame:
    return R.loyal_actors(open_catalog(spark, folder), director, include_exclusive=True)


def few_award_titles(spark: SparkSession, folder: str) -> DataFrame:
    return R.few_award_titles(open_catalog(spark, folder))


def few_award_titles_with_zero(spark: SparkSession, folder: str) -> DataFrame:
    return R.few_award_titles(open_catalog(spark, folder), include_zero=True)


def rare_successful_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.rare_successful_pairs(open_catalog(spark, folder))


def rare_successful_pairs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return R.rare_successful_pairs(open_catalog(spark, folder), distinct=True)


def longest_running_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.longest_running_series(open_catalog(spark, folder), as_of_year(spark))


def nth_shortest_runtime_directors(spark: SparkSession, folder: str) -> DataFrame:
    return R.nth_shortest_runtime_directors(open_catalog(spark, folder))


def nth_shortest_runtime_directors_same_scope(spark: SparkSession, folder: str) -> DataFrame:
    return R.nth_shortest_runtime_directors(open_catalog(spark, folder), same_scope=True)


def adult_lowest_rated(spark: SparkSession, folder: str) -> DataFrame:
    return R.adult_lowest_rated(open_catalog(spark, folder))


def top_directors_by_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_directors_by_mean_rating(open_catalog(spark, folder))


def widely_produced_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.widely_produced_series(open_catalog(spark, folder))


def oscar_winners_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.oscar_winners_by_year(open_catalog(spark, folder))


def director_scores(spark: SparkSession, folder: str) -> DataFrame:
    return R.director_scores(open_catalog(spark, folder))


def most_profitable_movies(spark: SparkSession, folder: str) -> DataFrame:
    return R.most_profitable_movies(open_catalog(spark, folder))


def movie_and_series_actors(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_and_series_actors(open_catalog(spark, folder))


def shortest_episode_runtime_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.shortest_episode_runtime_per_year(open_catalog(spark, folder))


def shortest_episode_runtime_per_year_same_scope(spark: SparkSession, folder: str) -> DataFrame:
    return R.shortest_episode_runtime_per_year(open_catalog(spark, folder), same_scope=True)


def top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_titles_per_genre(open_catalog(spark, folder))


def titles_at_location(spark: SparkSession, folder: str) -> DataFrame:
    return R.titles_at_location(open_catalog(spark, folder))


def certified_movies_at_location(spark: SparkSession, folder: str) -> DataFrame:
    return R.certified_movies_at_location(open_catalog(spark, folder))


def youngest_per_profession(spark: SparkSession, folder: str) -> DataFrame:
    return R.youngest_per_profession(open_catalog(spark, folder))


def youngest_per_profession_living(spark: SparkSession, folder: str) -> DataFrame:
    return R.youngest_per_profession(open_catalog(spark, folder, null_death_is_alive=True))


def prolific_soundtrack_producers(spark: SparkSession, folder: str) -> DataFrame:
    return R.prolific_soundtrack_producers(open_catalog(spark, folder))


def actors_matching_crew_size(spark: SparkSession, folder: str) -> DataFrame:
    return R.actors_matching_crew_size(open_catalog(spark, folder))


# --- table builds ---------------------------------------------------------------------------------

def build_titles(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).base_titles


def titles_with_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).episodes


def titles_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).ratings


def build_title_genres(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).title_genres


def build_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).alt_titles


def build_people(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).people


def build_person_professions(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).person_professions


def build_person_known_for(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).person_known_for


def build_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of known titles; credits of unknown people are kept and reported."""
    c = open_catalog(spark, folder)
    report_unknown_people(c.principals, c.people, "principals")
    return c.principals


def build_directors(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).directors


def build_writers(spark: SparkSession, folder: str) -> DataFrame:
    return open_catalog(spark, folder).writers


def build_person_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Award rows with a boolean winner flag; rows of unknown people are kept and reported."""
    c = open_catalog(spark, folder)
    report_unknown_people(c.person_awards, c.people, "person_awards")
    return c.person_awards


def fetch_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve release dates from stored lookup answers, write them as the latest CSV of the shared folder and return the rows."""
    return publish_release_dates(open_catalog(spark, folder), f"{work_dir(spark)}/release_dates")


def lookup_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return worklist(open_catalog(spark, folder))


def apply_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the release-date CSV, read it back and attach each title's date as text."""
    c = open_catalog(spark, folder)
    path = new_run_dir(spark, "release_dates") + "/release_dates.csv"
    write_release_dates(c, path)
    return titles_with_release_dates(c, read_release_dates(spark, path))


# --- catalogue views ---------------------------------------------------------------------------------

def title_page_view(spark: SparkSession, folder: str) -> DataFrame:
    return A.title_page_view(open_catalog(spark, folder))


def person_filmography(spark: SparkSession, folder: str) -> DataFrame:
    return A.person_filmography(open_catalog(spark, folder))


def person_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.person_profile(open_catalog(spark, folder))


def series_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.series_season_summary(open_catalog(spark, folder))


def genre_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.genre_decade_stats(open_catalog(spark, folder))


def title_search(spark: SparkSession, folder: str, q: str = "lantern") -> DataFrame:
    return A.title_search(open_catalog(spark, folder), q)


def actor_director_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    return A.actor_director_collaborations(open_catalog(spark, folder))


def co_star_pairs(spark: SparkSession, folder: str, min_shared: int = 3) -> DataFrame:
    return A.co_star_pairs(open_catalog(spark, folder), min_shared)


def busiest_people_per_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return A.busiest_people_per_year(open_catalog(spark, folder), k)


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_person_candidates(open_catalog(spark, folder))


def company_box_office(spark: SparkSession, folder: str) -> DataFrame:
    return A.company_box_office(open_catalog(spark, folder))


def display_titles_for_region(spark: SparkSession, folder: str, region: str = "DE") -> DataFrame:
    return A.display_titles_for_region(open_catalog(spark, folder), region)


def award_summary_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return A.award_summary_per_person(open_catalog(spark, folder))


def release_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return A.release_year_mismatch(open_catalog(spark, folder))


def region_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_title_counts(open_catalog(spark, folder))


def duplicate_update_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_update_keys(open_catalog(spark, folder))


# --- charts, trends and gaps ---------------------------------------------------------------------------

def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return trends.genre_pairs(open_catalog(spark, folder))


def rating_trend_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rating_trend_per_type(open_catalog(spark, folder))


def person_career_span(spark: SparkSession, folder: str) -> DataFrame:
    return trends.person_career_span(open_catalog(spark, folder))


def character_portrayals(spark: SparkSession, folder: str) -> DataFrame:
    return casting.character_portrayals(open_catalog(spark, folder))


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    return casting.similar_titles(open_catalog(spark, folder))


def episode_numbering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return trends.episode_numbering_gaps(open_catalog(spark, folder))


def vote_weighted_chart(spark: SparkSession, folder: str) -> DataFrame:
    return trends.vote_weighted_chart(open_catalog(spark, folder))


# --- collaboration graphs ---------------------------------------------------------------------------

def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.collaboration_components(open_catalog(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str, source: str = "nm0000004") -> DataFrame:
    return G.collaboration_distance(open_catalog(spark, folder), source)


def person_rank(spark: SparkSession, folder: str) -> DataFrame:
    return G.person_rank(open_catalog(spark, folder))


# --- approximate statistics -------------------------------------------------------------------------

def approx_distinct_people_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_people_per_genre(open_catalog(spark, folder))


def approx_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_runtime_quantiles(open_catalog(spark, folder))


def approx_heavy_credited_people(spark: SparkSession, folder: str) -> DataFrame:
    return S.heavy_credited_people(open_catalog(spark, folder))


# --- rating prediction -------------------------------------------------------------------------------

def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return P.predict_ratings(open_catalog(spark, folder))


# --- loading, auditing and the report suite ---------------------------------------------------------

def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of the ten tables from the raw inputs, published only when every key holds.

    Release dates go through their CSV file as the lookup job writes it. The catalogue lives under
    ``<shared folder>/catalog``; returns table_name, row_count and key_violations.
    """
    spark = session_for_folder(spark, folder)
    raw = RawTables.from_folder(spark, folder)
    dates_path = new_run_dir(spark, "release_dates") + "/release_dates.csv"
    write_release_dates(Catalog(raw, as_of_year(spark)), dates_path)
    c = Catalog(raw, as_of_year(spark), release_dates=read_release_dates(spark, dates_path))
    stats, _ = write_catalog(spark, f"{work_dir(spark)}/catalog", c.tables())
    return stats


def audit_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_key_violations(open_catalog(spark, folder).tables())


def audit_catalog_references(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_reference_violations(open_catalog(spark, folder).tables())


def profile_raw_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return dump_checks.profile_raw_dumps(RawTables.from_folder(spark, folder))


def director_scores_over_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The director scores, read from tables stored in buckets of the title, so that the join shuffles neither side."""
    c, root = open_catalog(spark, folder), new_run_dir(spark, "join_tables")
    write_join_tables(spark, root, {"titles": c.titles, "directors": c.directors})
    return R.director_scores(Catalog(None, as_of_year(spark), tables=open_join_tables(spark, root)))


def run_report_suite(spark: SparkSession, folder: str, director: str = BUSY_DIRECTOR) -> DataFrame:
    """Build and stage the catalogue once, then run and write the twenty reports over it."""
    spark = session_for_folder(spark, folder)
    raw = RawTables.from_folder(spark, folder)
    run = new_run_dir(spark, "report_suite")
    write_catalog(spark, f"{run}/catalog", Catalog(raw, as_of_year(spark)).tables(), require_valid_keys=False)
    staged = CatalogStore(spark, f"{run}/catalog").read_all()
    c = Catalog(raw, as_of_year(spark), tables=staged)
    return suite.run_report_suite(spark, c, f"{work_dir(spark)}/reports", as_of_year(spark), director)
