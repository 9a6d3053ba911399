"""Catalogue views beyond the twenty reports: pages, profiles, summaries, search and pairings.

Every view is a function of a :class:`Catalog`. Aggregates keyed by the same id are joined on that
id, so each input is shuffled once and the joins reuse that partitioning.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.casts import safe_int
from filmlake.functions.stats import mean_as_double
from filmlake.functions.text import normalize_text_value, normalized
from filmlake.operators.integrity import prune_orphans
from filmlake.operators.relational import distinct_rows, first_per_group, latest_per_key, top_n_per_group
from filmlake.plans.catalog import Catalog
from filmlake.plans.catalog_sql import CATALOG_CTES_SQL, RELEASE_DATES_CTES_SQL, safe_int_sql

PERFORMER_CATEGORIES = ("actor", "actress")


def _empty_strings() -> F.Column:
    return F.array().cast("array<string>")


def _sorted_set(col: str) -> F.Column:
    return F.array_sort(F.collect_set(col))


def title_page_view(c: Catalog, cast_size: int = 3) -> DataFrame:
    """One row per title: basics, rating, sorted genres and directors, writer count, leading cast.

    The leading cast places each performer by their smallest numeric ordering (non-numeric last),
    then by nconst; a group limit keeps ``cast_size`` people per title before collecting.
    """
    titles = c.rated_titles.select("tconst", "primary_title", "title_type", "start_year", "rating")
    genres = c.title_genres.groupBy("tconst").agg(_sorted_set("genre").alias("genres"))
    directors = c.directors.groupBy("tconst").agg(_sorted_set("director").alias("directors"))
    writers = c.writers.groupBy("tconst").agg(F.count(F.lit(1)).alias("writer_count"))
    performers = c.principals.where(F.col("category").isin(*PERFORMER_CATEGORIES))
    pos = safe_int(F.col("ordering"))
    placed = performers.groupBy("tconst", "nconst").agg(
        F.min(F.struct(pos.isNull().alias("unplaced"), pos.alias("pos"))).alias("place"))
    leading = top_n_per_group(placed, ["tconst"], [F.col("place").asc(), F.col("nconst").asc()],
                              cast_size, "cast_rank")
    cast = leading.groupBy("tconst").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cast_rank", "nconst"))), lambda s: s["nconst"])
        .alias("top_cast"))
    out = titles
    for part in (genres, directors, writers, cast):
        out = out.join(part, "tconst", "left")
    return out.select(
        "tconst", "primary_title", "title_type", "start_year", "rating",
        F.coalesce("genres", _empty_strings()).alias("genres"),
        F.coalesce("directors", _empty_strings()).alias("directors"),
        F.coalesce("writer_count", F.lit(0)).cast("int").alias("writer_count"),
        F.coalesce("top_cast", _empty_strings()).alias("top_cast"))


def person_filmography(c: Catalog) -> DataFrame:
    """Distinct (nconst, tconst, role) of known people from credits, directors and writers, with the
    title's start year."""
    roles = (c.principals.select("nconst", "tconst", F.col("category").alias("role"))
             .unionByName(c.directors.select(F.col("director").alias("nconst"), "tconst",
                                             F.lit("director").alias("role")))
             .unionByName(c.writers.select(F.col("writer").alias("nconst"), "tconst",
                                           F.lit("writer").alias("role"))))
    # Repeats go first: after the join they would be gathered by person, and one person has very many credits.
    known = prune_orphans(roles.distinct(), c.people.select("nconst"), "nconst", "nconst")
    return known.join(c.base_titles.select("tconst", "start_year"), "tconst", "left") \
        .select("nconst", "tconst", "role", "start_year")


def person_profile(c: Catalog) -> DataFrame:
    """One summary row per person: name, age, sorted distinct professions and activity counts."""
    people = c.people.select("nconst", "primary_name", "age")
    professions = c.person_professions.groupBy("nconst").agg(_sorted_set("profession").alias("professions"))
    credits = c.principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("credit_count"))
    directed = c.directors.groupBy(F.col("director").alias("nconst")).agg(F.count(F.lit(1)).alias("directed_count"))
    awards = c.person_awards.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count(F.when(F.col("is_winner"), F.lit(1))).alias("wins"))
    out = people
    for part in (professions, credits, directed, awards):
        out = out.join(part, "nconst", "left")
    return out.select(
        "nconst", "primary_name", "age",
        F.coalesce("professions", _empty_strings()).alias("professions"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
          for n in ("credit_count", "directed_count", "nominations", "wins")])


def series_season_summary(c: Catalog) -> DataFrame:
    """Per series and season: episodes, rated episodes, mean episode rating and year range."""
    episodes = c.episodes.where(F.col("parent_tconst").isNotNull())
    rows = episodes.join(c.rated_titles.select("tconst", "start_year", "rating"), "tconst")
    seasons = rows.groupBy("parent_tconst", "season_number").agg(
        F.count(F.lit(1)).alias("episode_count"),
        F.count("rating").alias("rated_count"),
        mean_as_double(F.col("rating")).alias("mean_rating"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"))
    parents = c.base_titles.select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"))
    return seasons.join(parents, "parent_tconst", "left").select(
        "parent_tconst", "season_number", "series_title", "episode_count", "rated_count", "mean_rating",
        "first_year", "last_year")


def genre_decade_stats(c: Catalog) -> DataFrame:
    """Per genre and decade of start year: titles, rated titles and mean rating."""
    pairs = c.title_genres.distinct()
    titles = c.rated_titles.where(F.col("start_year").isNotNull()).select(
        "tconst", "rating", (F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade"))
    rows = pairs.join(titles, "tconst")
    return rows.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.count("rating").alias("rated_count"),
        mean_as_double(F.col("rating")).alias("mean_rating"))


def title_search(c: Catalog, q: str) -> DataFrame:
    """Titles whose primary, original or any localised title contains ``q``, ignoring case, spacing
    and composed versus decomposed accents."""
    needle = normalize_text_value(q) or ""
    titles = c.base_titles.select("tconst", "primary_title", "original_title")
    if not needle:
        return titles.select("tconst", "primary_title").limit(0)
    alt_hits = (c.alt_titles.select(F.col("title_id").alias("tconst"), "title")
                .where(F.contains(normalized(F.col("title")), F.lit(needle)))
                .select("tconst").distinct().withColumn("alt_hit", F.lit(True)))
    own_hit = (F.contains(normalized(F.col("primary_title")), F.lit(needle))
               | F.contains(normalized(F.col("original_title")), F.lit(needle)))
    joined = titles.join(alt_hits, "tconst", "left")
    return joined.where(F.coalesce(own_hit, F.lit(False)) | F.coalesce(F.col("alt_hit"), F.lit(False))) \
        .select("tconst", "primary_title")


def _performer_titles(c: Catalog) -> DataFrame:
    """Distinct (tconst, nconst) of actor or actress credits."""
    return (c.principals.where(F.col("category").isin(*PERFORMER_CATEGORIES))
            .select("tconst", "nconst").distinct())


def actor_director_collaborations(c: Catalog) -> DataFrame:
    """Per (performer, director) sharing titles: shared titles, their mean rating and first year."""
    shared = _performer_titles(c).join(c.directors, "tconst")
    rows = shared.join(c.rated_titles.select("tconst", "rating", "start_year"), "tconst")
    return rows.groupBy("nconst", "director").agg(
        F.count(F.lit(1)).alias("shared_titles"),
        mean_as_double(F.col("rating")).alias("mean_rating"),
        F.min("start_year").alias("first_year"))


def company_box_office(c: Catalog) -> DataFrame:
    """Per production company: its titles, how many have both figures, and these titles' budget, box office and profit.

    Companies are told apart by their normalised name. Repeated links count once, and every company of a title gets
    its full figures. The figures are those of the title's row with the greatest (budget, collections).
    """
    figures = latest_per_key(c.side("title_finance"), "tconst", ["budget", "collections"]).where(
        F.col("budget").isNotNull() & F.col("collections").isNotNull())
    links = (c.side("title_companies").where(F.col("role") == "production")
             .select(normalized(F.col("company_name")).alias("company"), "tconst").dropna().distinct())
    titled = prune_orphans(links, c.base_titles, "tconst", "tconst").join(figures, "tconst", "left")

    def total(amount: F.Column) -> F.Column:
        return F.sum(amount.cast("decimal(38,0)")).cast("decimal(38,0)")

    return titled.groupBy("company").agg(
        F.count(F.lit(1)).alias("title_count"), F.count("budget").alias("financed_count"),
        total(F.col("budget")).alias("total_budget"), total(F.col("collections")).alias("total_collections"),
        total(F.col("collections").cast("decimal(20,0)") - F.col("budget")).alias("total_profit"))


def display_titles_for_region(c: Catalog, region: str) -> DataFrame:
    """The name to show for each title in a region: its first localised title there, else the primary one.

    The first has the smallest whole-number ordering; other orderings come last, ties by their text. The case of ASCII letters in
    region codes doesn't matter.
    """
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    here = c.alt_titles.where((F.translate("region", upper, lower) == region.translate(str.maketrans(upper, lower)))
                              & (F.col("title") != "") & F.col("title_id").isNotNull())
    number = safe_int(F.col("ordering"))
    first = first_per_group(here, ["title_id"], [number.isNull(), number, F.col("ordering"), F.col("title")], ["title"])
    local = first.select(F.col("title_id").alias("tconst"), F.col("title").alias("localised"))
    return c.base_titles.select("tconst", "primary_title").join(local, "tconst", "left").select(
        "tconst", F.coalesce("localised", "primary_title").alias("display_title"), F.col("localised").isNotNull().alias("is_localised"))


def co_star_pairs(c: Catalog, min_shared: int = 3) -> DataFrame:
    """Pairs of performers (nconst_a < nconst_b) who share at least ``min_shared`` titles.

    Performers with too few titles are left out, the others are paired title by title. A title has
    about ten credits at most, so the pairs grow in line with the credits.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    performs = _performer_titles(c)
    enough = performs.groupBy("nconst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    cast = performs.join(enough.select("nconst"), "nconst", "left_semi")
    pairs = (cast.withColumnRenamed("nconst", "nconst_a").join(cast.withColumnRenamed("nconst", "nconst_b"), "tconst")
             .where(F.col("nconst_a") < F.col("nconst_b")))
    counts = pairs.groupBy("nconst_a", "nconst_b").agg(F.count(F.lit(1)).alias("shared_titles"))
    return counts.where(F.col("shared_titles") >= min_shared)


def busiest_people_per_year(c: Catalog, k: int = 3) -> DataFrame:
    """Per start year, the ``k`` people credited on the most distinct titles of that year."""
    pairs = distinct_rows(c.principals, "tconst", "nconst")
    dated = pairs.join(c.base_titles.where(F.col("start_year").isNotNull()).select("tconst", "start_year"), "tconst")
    counts = dated.groupBy("start_year", "nconst").agg(F.count(F.lit(1)).alias("title_count"))
    ranked = top_n_per_group(counts, ["start_year"], [F.col("title_count").desc(), F.col("nconst").asc()],
                             k, "year_rank")
    return ranked.select("start_year", "year_rank", "nconst", "title_count")


def duplicate_person_candidates(c: Catalog) -> DataFrame:
    """People sharing a normalised name and birth year with someone else."""
    people = c.people.select("nconst", normalized(F.col("primary_name")).alias("name_key"),
                             safe_int(F.col("birth_year")).alias("birth_year"))
    people = people.where(F.col("birth_year").isNotNull() & F.col("name_key").isNotNull())
    groups = people.groupBy("name_key", "birth_year").agg(F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") >= 2)
    return people.join(groups, ["name_key", "birth_year"]).select("nconst", "name_key", "birth_year", "group_size")


def award_summary(awards: DataFrame) -> DataFrame:
    """Per (nconst, award_name): rows, wins (is_winner exactly 'True') and the year range."""
    return awards.groupBy("nconst", "award_name").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count(F.when(F.col("is_winner") == "True", F.lit(1))).alias("wins"),
        F.min("issued_year").alias("first_year"),
        F.max("issued_year").alias("last_year"))


def award_summary_per_person(c: Catalog) -> DataFrame:
    return award_summary(c.side("award_records"))


def release_year_mismatch(c: Catalog) -> DataFrame:
    """Titles whose looked-up release year differs from their start year."""
    head = F.substring(F.col("release_date"), 1, 4)
    dates = c.release_dates.select("tconst", F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int")).alias("release_year"))
    rows = c.base_titles.select("tconst", "start_year").join(dates, "tconst")
    return rows.where(F.col("start_year").isNotNull() & F.col("release_year").isNotNull()
                      & (F.col("start_year") != F.col("release_year"))) \
        .select("tconst", "start_year", "release_year", F.try_subtract("release_year", "start_year").alias("gap"))


def region_title_counts(c: Catalog) -> DataFrame:
    """Per region: localised titles, distinct titles covered and titles marked original.

    Counted in two levels, first per (region, title) and then per region, so that a dominant region
    (most rows carry no region) is pre-aggregated before it reaches one task.
    """
    per_title = c.alt_titles.groupBy("region", "title_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_original_title") == "1", F.lit(1))).alias("n_original"))
    return per_title.groupBy("region").agg(
        F.sum("n").alias("alt_title_count"),
        F.count("title_id").alias("title_count"),
        F.sum("n_original").alias("original_count"))


def duplicate_update_keys(c: Catalog) -> DataFrame:
    """Keys repeated in the update sources: rows and distinct whole-row values per tconst."""
    raw = c.raw
    sources = {
        "title_episode": raw.dump("title_episode"),
        "title_ratings": raw.dump("title_ratings"),
        "title_crew": raw.dump("title_crew"),
        "title_finance": raw.stored("title_finance"),
        "lookup_responses": raw.stored("lookup_responses"),
    }
    parts = []
    for name, df in sources.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy("tconst").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("rows") > 1).select(F.lit(name).alias("table_name"), "tconst", "rows",
                                                             "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


# --- DuckDB SQL over the raw tables, used by the tests ---------------------------------------------------

# Characters Python counts as white space, as a DuckDB regular-expression class.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def normalized_sql(col: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({col})), '{_SPACE_CLASS}', ' ', 'g'))"


TITLE_PAGE_VIEW_SQL = CATALOG_CTES_SQL + f""",
placed as (
  select tconst, nconst, bool_and(pos is null) as unplaced, min(pos) as pos from (
    select tconst, nconst, {safe_int_sql('ordering')} as pos from c_principals
    where category in ('actor', 'actress')) group by 1, 2),
ranked as (select *, row_number() over (partition by tconst order by unplaced, pos, nconst) as rn from placed),
top_cast as (select tconst, list(nconst order by rn) as top_cast from ranked where rn <= 3 group by 1),
g as (select tconst, list_sort(list(distinct genre)) as genres from c_title_genres group by 1),
d as (select tconst, list_sort(list(distinct director)) as directors from c_directors group by 1),
w as (select tconst, count(*) as n from c_writers group by 1)
select t.tconst, t.primary_title, t.title_type, t.start_year, t.rating,
       coalesce(g.genres, []::varchar[]) as genres, coalesce(d.directors, []::varchar[]) as directors,
       coalesce(w.n, 0)::integer as writer_count, coalesce(c.top_cast, []::varchar[]) as top_cast
from c_titles t left join g on g.tconst = t.tconst left join d on d.tconst = t.tconst
left join w on w.tconst = t.tconst left join top_cast c on c.tconst = t.tconst
"""

PERSON_FILMOGRAPHY_SQL = CATALOG_CTES_SQL + """,
roles as (
  select nconst, tconst, category as role from c_principals
  union select director, tconst, 'director' from c_directors
  union select writer, tconst, 'writer' from c_writers)
select r.nconst, r.tconst, r.role, t.start_year from roles r join c_titles t on t.tconst = r.tconst
where r.nconst in (select nconst from c_people)
"""

PERSON_PROFILE_SQL = CATALOG_CTES_SQL + """
select p.nconst, p.primary_name, p.age,
  coalesce((select list_sort(list(distinct profession)) from c_person_professions x where x.nconst = p.nconst),
           []::varchar[]) as professions,
  (select count(*) from c_principals x where x.nconst = p.nconst) as credit_count,
  (select count(*) from c_directors x where x.director = p.nconst) as directed_count,
  (select count(*) from c_person_awards x where x.nconst = p.nconst) as nominations,
  (select count(*) from c_person_awards x where x.nconst = p.nconst and x.is_winner) as wins
from c_people p
"""

SERIES_SEASON_SUMMARY_SQL = CATALOG_CTES_SQL + """,
links as (
  select tconst, parent_tconst, season_number from (
    select *, row_number() over (partition by tconst order by parent_tconst desc nulls last,
             season_number desc nulls last, episode_number desc nulls last) as rn
    from d_title_episode where parent_tconst in (select tconst from c_titles_base)) where rn = 1)
select l.parent_tconst, l.season_number, p.primary_title as series_title, count(*) as episode_count,
       count(t.rating) as rated_count, avg(t.rating)::double as mean_rating,
       min(t.start_year) as first_year, max(t.start_year) as last_year
from links l join c_titles t on t.tconst = l.tconst left join c_titles p on p.tconst = l.parent_tconst
group by l.parent_tconst, l.season_number, p.primary_title
"""

GENRE_DECADE_STATS_SQL = CATALOG_CTES_SQL + """
select g.genre, (floor(t.start_year / 10) * 10)::integer as decade, count(*) as title_count,
       count(t.rating) as rated_count, avg(t.rating)::double as mean_rating
from (select distinct tconst, genre from c_title_genres) g join c_titles t on t.tconst = g.tconst
where t.start_year is not null group by 1, 2
"""

TITLE_SEARCH_SQL = CATALOG_CTES_SQL + f"""
select t.tconst, t.primary_title from c_titles t
where contains({normalized_sql('t.primary_title')}, 'lantern')
   or contains({normalized_sql('t.original_title')}, 'lantern')
   or t.tconst in (select title_id from c_alt_titles where contains({normalized_sql('title')}, 'lantern'))
"""

ACTOR_DIRECTOR_COLLABORATIONS_SQL = CATALOG_CTES_SQL + """,
perf as (select distinct tconst, nconst from c_principals where category in ('actor', 'actress'))
select p.nconst, d.director, count(*) as shared_titles, avg(t.rating)::double as mean_rating,
       min(t.start_year) as first_year
from perf p join c_directors d on d.tconst = p.tconst join c_titles t on t.tconst = p.tconst
group by 1, 2
"""

CO_STAR_PAIRS_SQL = CATALOG_CTES_SQL + """,
perf as (select distinct tconst, nconst from c_principals where category in ('actor', 'actress'))
select a.nconst as nconst_a, b.nconst as nconst_b, count(*) as shared_titles
from perf a join perf b on a.tconst = b.tconst and a.nconst < b.nconst
group by 1, 2 having count(*) >= 3
"""

BUSIEST_PEOPLE_PER_YEAR_SQL = CATALOG_CTES_SQL + """
select start_year, year_rank::integer as year_rank, nconst, title_count from (
  select t.start_year, p.nconst, count(*) as title_count,
         row_number() over (partition by t.start_year order by count(*) desc, p.nconst) as year_rank
  from (select distinct tconst, nconst from c_principals) p join c_titles t on t.tconst = p.tconst
  where t.start_year is not null group by 1, 2) where year_rank <= 3
"""

DUPLICATE_PERSON_CANDIDATES_SQL = CATALOG_CTES_SQL + f""",
keyed as (select nconst, {normalized_sql('primary_name')} as name_key, {safe_int_sql('birth_year')} as birth_year
          from c_people),
valid as (select * from keyed where birth_year is not null and name_key is not null)
select nconst, name_key, birth_year, count(*) over (partition by name_key, birth_year) as group_size
from valid qualify group_size >= 2
"""

AWARD_SUMMARY_PER_PERSON_SQL = """
select nconst, award_name, count(*) as nominations, count(*) filter (where is_winner = 'True') as wins,
       min(issued_year) as first_year, max(issued_year) as last_year
from award_records group by 1, 2
"""

RELEASE_YEAR_MISMATCH_SQL = RELEASE_DATES_CTES_SQL + """
select * from (
  select t.tconst, t.start_year,
         case when regexp_full_match(substr(r.release_date, 1, 4), '[0-9]{4}')
              then substr(r.release_date, 1, 4)::integer end as release_year,
         release_year - t.start_year as gap
  from c_titles t join c_release_dates r on r.tconst = t.tconst)
where start_year is not null and release_year is not null and start_year <> release_year
"""

REGION_TITLE_COUNTS_SQL = CATALOG_CTES_SQL + """
select region, count(*) as alt_title_count, count(distinct title_id) as title_count,
       count(*) filter (where is_original_title = '1') as original_count
from c_alt_titles group by region
"""

DUPLICATE_UPDATE_KEYS_SQL = CATALOG_CTES_SQL + """
select 'title_episode' as table_name, tconst, count(*) as rows,
       count(distinct (parent_tconst, season_number, episode_number)) as distinct_rows
from d_title_episode group by tconst having count(*) > 1
union all
select 'title_ratings', tconst, count(*), count(distinct (average_rating, num_votes))
from d_title_ratings group by tconst having count(*) > 1
union all
select 'title_crew', tconst, count(*), count(distinct (directors, writers))
from d_title_crew group by tconst having count(*) > 1
union all
select 'title_finance', tconst, count(*), count(distinct (budget, collections))
from title_finance group by tconst having count(*) > 1
union all
select 'lookup_responses', tconst, count(*), count(distinct (fetched_at, body))
from lookup_responses group by tconst having count(*) > 1
"""
