"""The catalogue builds written as DuckDB SQL over the raw tables, used to test the Spark builds.

``catalog_ctes(as_of_year)`` returns a WITH clause whose common table expressions apply the dump
rules and the build rules independently of the Spark code. Each report's DuckDB SQL appends its
own SELECT to it.
"""

from __future__ import annotations

from filmlake.schemas import DUMP_COLUMNS, DUMP_HEADER_LABELS


def decoded(col: str) -> str:
    """DuckDB expression for a dump field after the null token and escape rules."""
    return (f"case when {col} = '\\N' then null "
            f"when contains({col}, '\\') then array_to_string(list_transform(string_split({col}, '\\\\'), "
            f"lambda p: replace(replace(replace(p, '\\t', chr(9)), '\\n', chr(10)), '\\r', chr(13))), '\\') "
            f"else {col} end")


def safe_int_sql(col: str) -> str:
    return f"case when regexp_full_match({col}, '[-+0-9]+') then try_cast({col} as integer) end"


def safe_decimal_sql(col: str) -> str:
    return f"case when regexp_full_match({col}, '[0-9]+(\\.[0-9]+)?') then try_cast({col} as decimal(18,6)) end"


def age_sql(birth: str, death: str, as_of_year: int, null_death_is_alive: bool = False) -> str:
    alive = f"try_cast({as_of_year}::bigint - {safe_int_sql(birth)} as integer)"
    living = f"when {death} is null then {alive} " if null_death_is_alive else ""
    return (f"case when {birth} is null or not regexp_full_match({birth}, '[-+0-9]+') then null "
            f"when {death} is not null and not regexp_full_match({death}, '[-+0-9]+') then {alive} "
            f"{living}"
            f"else try_cast({safe_int_sql(death)}::bigint - {safe_int_sql(birth)} as integer) end")


def decoded_dump(name: str) -> str:
    cols = DUMP_COLUMNS[name]
    select = ", ".join(f"{decoded(c)} as {c}" for c in cols)
    return f"select {select} from {name} where {cols[0]} is distinct from '{DUMP_HEADER_LABELS[name]}'"


def catalog_ctes(as_of_year: int = 2021) -> str:
    """WITH clause defining c_titles (with rating), c_title_genres, c_alt_titles, c_people,
    c_people_living, c_person_professions, c_person_known_for, c_principals, c_directors,
    c_writers, c_person_awards and c_awards, plus the decoded dumps d_<name>."""
    dumps = ",\n".join(f"d_{name} as ({decoded_dump(name)})" for name in DUMP_COLUMNS)
    return f"""with
{dumps},
c_titles_base as (
  select tconst, title_type, primary_title, original_title,
         case when is_adult = '1' then true when is_adult = '0' then false end as is_adult,
         {safe_int_sql('start_year')} as start_year, {safe_int_sql('end_year')} as end_year,
         {safe_int_sql('runtime_minutes')} as runtime
  from d_title_basics),
c_rating as (
  select tconst, {safe_decimal_sql('average_rating')} as rating from (
    select *, row_number() over (partition by tconst order by average_rating desc nulls last,
                                 num_votes desc nulls last) as rn
    from d_title_ratings) where rn = 1),
c_titles as (
  select b.*, r.rating from c_titles_base b left join c_rating r on r.tconst = b.tconst),
c_title_genres as (
  select tconst, unnest(string_split(genres, ',')) as genre from d_title_basics
  where genres is not null and genres <> ''),
c_alt_titles as (
  select title_id, ordering, title, region, language as title_language, is_original_title
  from d_title_akas),
c_people as (
  select *, {age_sql('birth_year', 'death_year', as_of_year)} as age from d_name_basics),
c_people_living as (
  select *, {age_sql('birth_year', 'death_year', as_of_year, True)} as age from d_name_basics),
c_person_professions as (
  select nconst, unnest(string_split(primary_profession, ',')) as profession from c_people
  where primary_profession is not null and primary_profession <> ''),
c_person_known_for as (
  select distinct nconst, title_id from (
    select nconst, unnest(string_split(known_for_titles, ',')) as title_id from c_people
    where known_for_titles is not null and known_for_titles <> '')
  where title_id in (select tconst from c_titles_base)),
c_principals as (
  select * from d_title_principals where tconst in (select tconst from c_titles_base)),
c_crew as (
  select * from d_title_crew where tconst in (select tconst from c_titles_base)),
c_directors as (
  select distinct tconst, director from (
    select tconst, unnest(string_split(directors, ',')) as director from c_crew
    where directors is not null and directors <> '')
  where director in (select nconst from c_people)),
c_writers as (
  select distinct tconst, writer from (
    select tconst, unnest(string_split(writers, ',')) as writer from c_crew
    where writers is not null and writers <> '')
  where writer in (select nconst from c_people)),
c_person_awards as (
  select nconst, award_name, category,
         case when is_winner = 'True' then true when is_winner = 'False' then false end as is_winner
  from award_records),
c_awards as (
  select tconst, nconst, award_name, issued_year, coalesce(is_winner = 'True', false) as is_won
  from award_records)
"""


CATALOG_CTES_SQL = catalog_ctes(2021)


# --- DuckDB SQL of the single-table builds -----------------------------------------------------

BUILD_TITLES_SQL = CATALOG_CTES_SQL + "select * from c_titles_base"

BUILD_TITLE_GENRES_SQL = CATALOG_CTES_SQL + "select tconst, genre from c_title_genres"

BUILD_ALT_TITLES_SQL = CATALOG_CTES_SQL + "select * from c_alt_titles"

BUILD_PEOPLE_SQL = CATALOG_CTES_SQL + "select * from c_people"

BUILD_PERSON_PROFESSIONS_SQL = CATALOG_CTES_SQL + "select * from c_person_professions"

BUILD_PERSON_KNOWN_FOR_SQL = CATALOG_CTES_SQL + "select * from c_person_known_for"

BUILD_PRINCIPALS_SQL = CATALOG_CTES_SQL + "select * from c_principals"

BUILD_DIRECTORS_SQL = CATALOG_CTES_SQL + "select * from c_directors"

BUILD_WRITERS_SQL = CATALOG_CTES_SQL + "select * from c_writers"

BUILD_PERSON_AWARDS_SQL = CATALOG_CTES_SQL + "select * from c_person_awards"

TITLES_WITH_RATINGS_SQL = CATALOG_CTES_SQL + "select tconst, rating from c_titles"

TITLES_WITH_EPISODES_SQL = CATALOG_CTES_SQL + """,
links as (
  select tconst, parent_tconst, season_number, episode_number from (
    select *, row_number() over (partition by tconst order by parent_tconst desc nulls last,
             season_number desc nulls last, episode_number desc nulls last) as rn
    from d_title_episode where parent_tconst in (select tconst from c_titles_base)) where rn = 1)
select t.tconst, l.parent_tconst, l.season_number, l.episode_number
from c_titles_base t left join links l on l.tconst = t.tconst
"""


def _release_case() -> str:
    lists = [("movie_results", "Movie", "release_date"), ("tv_results", "TV Series", "first_air_date"),
             ("tv_episode_results", "Episode", "air_date")]
    kind, date = ["case when keys is null then null"], ["case when keys is null then null"]
    for name, label, key in lists:
        items = f"json_extract(body, '$.{name}')"
        size = f"(case when json_type({items}) = 'ARRAY' then json_array_length({items}) else 0 end)"
        first = f"json_extract(body, '$.{name}[0]')"
        has_key = f"(json_type({first}) = 'OBJECT' and list_contains(json_keys({first}), '{key}'))"
        kind.append(f"when not list_contains(keys, '{name}') then null "
                    f"when {size} > 0 then case when {has_key} then '{label}' end")
        date.append(f"when not list_contains(keys, '{name}') then null "
                    f"when {size} > 0 then case when {has_key} then "
                    f"nullif(json_extract_string({first}, '$.{key}'), '') end")
    return " ".join(kind) + " end", " ".join(date) + " end"


_KIND_SQL, _DATE_SQL = _release_case()

RELEASE_DATES_CTES_SQL = CATALOG_CTES_SQL + f""",
latest as (
  select tconst, body from (
    select *, row_number() over (partition by tconst order by fetched_at desc, body desc) as rn
    from lookup_responses where tconst in (select tconst from c_titles_base)) where rn = 1),
parsed as (
  select tconst, body,
         case when json_valid(body) and json_type(body) = 'OBJECT' then json_keys(body) end as keys
  from latest),
c_release_dates as (
  select tconst, title_type, release_date from (
    select tconst, {_KIND_SQL} as title_type, {_DATE_SQL} as release_date from parsed)
  where title_type is not null)
"""

FETCH_RELEASE_DATES_SQL = RELEASE_DATES_CTES_SQL + "select * from c_release_dates"

APPLY_RELEASE_DATES_SQL = RELEASE_DATES_CTES_SQL + """
select t.tconst, r.release_date from c_titles_base t left join c_release_dates r on r.tconst = t.tconst
"""
