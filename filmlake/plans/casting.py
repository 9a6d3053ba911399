"""Who played whom, and titles alike by the people who made and played in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import normalized
from filmlake.operators.relational import top_n_per_group
from filmlake.plans.analytics import PERFORMER_CATEGORIES, normalized_sql
from filmlake.plans.catalog import Catalog
from filmlake.plans.catalog_sql import CATALOG_CTES_SQL
from filmlake.session import work_dir

#: People on so many titles are busy: titles that share only such people are compared by crews.
BUSY_FROM = 500


def listed_texts(text: Column) -> Column:
    """The text elements of a JSON list, tabs and line breaks read as spaces. NULL if the text isn't wholly a list.

    The parser stops after the first whole value. Put inside a list and inside an object, a value with anything behind it
    fails to parse in at least one of them. A list with an object that repeats a key counts as no list.
    """
    text = F.translate(text, "\t\n\r", "   ")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    held = F.when(alone, F.try_parse_json(F.concat(F.lit('{"list":'), text, F.lit("}"))))
    items = F.try_variant_get(held, "$.list", "array<variant>")
    return F.transform(F.filter(items, lambda x: F.schema_of_variant(x) == "STRING"), lambda x: x.cast("string"))


def character_portrayals(c: Catalog) -> DataFrame:
    """Per character and person: the distinct titles, and the first and last start year of these.

    Character names are compared without regard to case and spacing. Repeated credits and names count once.
    """
    credits = c.principals.where(F.col("nconst").isNotNull() & F.col("characters").isNotNull())
    named = credits.select("tconst", "nconst", F.explode(listed_texts(F.col("characters"))).alias("name"))
    roles = (named.select(normalized(F.col("name")).alias("character"), "nconst", "tconst")
             .where(F.col("character") != "").distinct())
    return roles.join(c.base_titles.select("tconst", "start_year"), "tconst").groupBy("character", "nconst").agg(
        F.count(F.lit(1)).alias("title_count"), F.min("start_year").alias("first_year"), F.max("start_year").alias("last_year"))


def _title_people(c: Catalog) -> DataFrame:
    """Distinct (tconst, person) of performers, directors and writers."""
    cast = c.principals.where(F.col("category").isin(*PERFORMER_CATEGORIES)).select("tconst", F.col("nconst").alias("person"))
    return (cast.unionByName(c.directors.select("tconst", F.col("director").alias("person")))
            .unionByName(c.writers.select("tconst", F.col("writer").alias("person"))).dropna().distinct())


def _pairs_by_rare_people(groups: DataFrame, min_shared: int) -> DataFrame:
    """Both directions of each pair of groups that shares ``min_shared`` people, a rare one among them."""
    early = F.slice("people", F.lit(1), F.least(F.size("rare"), F.size("people") - (min_shared - 1)))
    meeting = groups.select("group", "people", F.explode(early).alias("person"))
    other = meeting.select("person", F.col("group").alias("like"), F.col("people").alias("like_people"))
    shared = F.array_intersect("people", "like_people")
    pairs = (meeting.join(other, "person").where(F.col("group") < F.col("like")).withColumn("shared", shared)
             .where((F.size("shared") >= min_shared) & (F.get("shared", F.lit(0)) == F.col("person")))  # each pair once
             .select("group", "like", F.size("shared").alias("shared_people"),
                     (F.size("people") + F.size("like_people") - F.size("shared")).alias("all_people")))
    return pairs.select(F.explode(F.array(F.struct("group", "like"), F.struct(F.col("like").alias("group"), F.col("group").alias("like"))))
                        .alias("pair"), "shared_people", "all_people").select("pair.*", "shared_people", "all_people")


def _pairs_by_busy_people(groups: DataFrame, k: int, min_shared: int) -> DataFrame:
    """For each group those that can be among its ``k`` best and share ``min_shared`` people, all of them busy.

    Groups with the same busy people form a crew. Between two crews the number of shared people is fixed, so the groups with the
    fewest people are the most alike. Hence only crews are compared, and of all groups that share one number of people with a crew
    the ``k`` + 1 smallest are passed on to its groups (one of them may be the group itself).
    """
    groups = groups.where(F.size("busy") >= min_shared).select("group", "rare", "busy", F.size("people").alias("n"))
    smallest = top_n_per_group(groups, ["busy"], [F.col("n").asc(), F.col("group").asc()], k + 1, "nth").checkpoint()
    crews = smallest.where(F.col("nth") == 1).select("busy", F.struct("n", "group").alias("first"))
    meeting = crews.select("busy", "first", F.explode(F.slice("busy", F.lit(1), F.size("busy") - (min_shared - 1))).alias("person"))
    other = meeting.select("person", F.col("busy").alias("like_busy"), F.col("first").alias("like_first"))
    shared = F.array_intersect("busy", "like_busy")
    near = (meeting.join(other, "person").withColumn("shared", shared)
            .where((F.size("shared") >= min_shared) & (F.get("shared", F.lit(0)) == F.col("person")))
            .select("busy", "like_busy", "like_first", F.size("shared").alias("shared_people")))
    near = top_n_per_group(near, ["busy", "shared_people"], [F.col("like_first").asc()], k + 1, "nth").drop("nth", "like_first")
    members = smallest.select(F.col("busy").alias("like_busy"), F.col("group").alias("like"), F.col("n").alias("like_n"),
                              F.col("rare").alias("like_rare"))
    likes = top_n_per_group(near.join(members, "like_busy"), ["busy", "shared_people"], [F.col("like_n").asc(), F.col("like").asc()],
                            k + 1, "nth")
    likes = likes.groupBy("busy").agg(F.collect_list(F.struct("like", "like_n", "like_rare", "shared_people")).alias("likes"))
    pairs = groups.join(likes, "busy").select("group", "n", "rare", F.explode("likes").alias("x")).select("group", "n", "rare", "x.*")
    return (pairs.where((F.col("group") != F.col("like")) & ~F.arrays_overlap("rare", "like_rare"))
            .select("group", "like", "shared_people", (F.col("n") + F.col("like_n") - F.col("shared_people")).alias("all_people")))


def similar_titles(c: Catalog, k: int = 10, min_shared: int = 2, busy_from: int = BUSY_FROM) -> DataFrame:
    """For each title the ``k`` titles most like it: shared people divided by the people on at least one of both.

    Titles with the same people are compared once, as one group. People are put in one order, the rarest first. Groups that
    share somebody with fewer than ``busy_from`` titles are compared one by one. Those that share only busier people
    are too many for that, and are compared by crews. ``busy_from`` changes the work, not the result. Of each group only
    its first titles can be among the best, so ``k`` + 1 of them are passed on.
    """
    if k < 1 or min_shared < 1:
        raise ValueError("k and min_shared must be at least 1")
    people = _title_people(c)
    work_dir(people.sparkSession)  # checkpoints go to the shared folder
    people = people.checkpoint()
    credits = people.groupBy("person").agg(F.count(F.lit(1)).alias("credits"))
    ordered = F.array_sort(F.collect_list(F.struct("credits", "person")))
    titles = people.join(credits, "person").groupBy("tconst").agg(ordered.alias("people")).where(F.size("people") >= min_shared)
    rare = F.size(F.filter("people", lambda x: x["credits"] < busy_from)).alias("n_rare")
    titles = titles.select("tconst", F.col("people.person").alias("people"), rare)
    groups = titles.groupBy("people").agg(F.min("tconst").alias("group"))
    titles = titles.join(groups, "people").checkpoint()
    groups = titles.where(F.col("tconst") == F.col("group")).select(
        "group", "people", F.slice("people", F.lit(1), F.col("n_rare")).alias("rare"),
        F.slice("people", F.col("n_rare") + 1, F.size("people")).alias("busy"))

    pairs = _pairs_by_rare_people(groups, min_shared).unionByName(_pairs_by_busy_people(groups, k, min_shared))
    pairs = pairs.select("group", "like", F.col("shared_people").cast("long").alias("shared_people"),
                         (F.col("shared_people") / F.col("all_people")).alias("similarity"))
    best = top_n_per_group(pairs, ["group"],
                           [F.col("similarity").desc(), F.col("like").asc()], k, "nth").drop("nth")
    itself = groups.select("group", F.col("group").alias("like"), F.size("people").cast("long").alias("shared_people"),
                           F.lit(1.0).alias("similarity"))

    first = top_n_per_group(titles.select("group", "tconst"), ["group"], [F.col("tconst").asc()], k + 1, "nth")
    members = first.select(F.col("group").alias("like"), F.col("tconst").alias("similar_tconst"))
    ranked = top_n_per_group(best.unionByName(itself).join(members, "like"), ["group"],
                             [F.col("similarity").desc(), F.col("similar_tconst").asc()], k + 1, "nth")
    lists = ranked.groupBy("group").agg(F.array_sort(F.collect_list(
        F.struct("nth", "similar_tconst", "shared_people", "similarity"))).alias("likes"))
    mine = F.slice(F.filter("likes", lambda x: x["similar_tconst"] != F.col("tconst")), 1, k)
    return (titles.select("tconst", "group").join(lists, "group").select("tconst", F.posexplode(mine).alias("place", "like"))
            .select("tconst", (F.col("place") + 1).alias("similar_rank"), "like.similar_tconst", "like.shared_people", "like.similarity"))


# --- DuckDB SQL over the raw tables, used by the tests ---------------------------------------------------

CHARACTER_PORTRAYALS_SQL = CATALOG_CTES_SQL + f""",
texts as (
  select tconst, nconst, translate(characters, chr(9) || chr(10) || chr(13), '   ') as list from c_principals
  where nconst is not null and characters is not null),
names as (
  select tconst, nconst, unnest(json_extract(list, '$[*]')) as item from texts
  where case when json_valid(list) then json_type(list) = 'ARRAY' else false end),
roles as (
  select distinct {normalized_sql("(item ->> '$')")} as character, nconst, tconst from names where json_type(item) = 'VARCHAR')
select character, nconst, count(*) as title_count, min(start_year) as first_year, max(start_year) as last_year
from roles join c_titles_base using (tconst) where character <> '' group by 1, 2
"""

SIMILAR_TITLES_SQL = CATALOG_CTES_SQL + """,
people as (
  select tconst, nconst as person from c_principals where category in ('actor', 'actress') and nconst is not null
  union select tconst, director from c_directors union select tconst, writer from c_writers),
sizes as (select tconst, count(*) as n from people group by 1),
pairs as (
  select a.tconst, b.tconst as similar_tconst, count(*) as shared_people
  from people a join people b on a.person = b.person and a.tconst <> b.tconst group by 1, 2 having count(*) >= 2),
scored as (
  select p.*, shared_people / (a.n + b.n - shared_people) as similarity
  from pairs p join sizes a on a.tconst = p.tconst join sizes b on b.tconst = p.similar_tconst)
select tconst, row_number() over (partition by tconst order by similarity desc, similar_tconst)::integer as similar_rank,
       similar_tconst, shared_people, similarity
from scored qualify similar_rank <= 10
"""
