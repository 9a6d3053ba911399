"""Reading a film-lookup service answer: which kind of title it found and its release date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The answer's result lists in the order they are examined, the kind each one reports, and the
# key of the date in its first element.
RESULT_LISTS = [
    ("movie_results", "Movie", "release_date"),
    ("tv_results", "TV Series", "first_air_date"),
    ("tv_episode_results", "Episode", "air_date"),
]

ANSWER_SCHEMA = ", ".join(f"{name} array<map<string,string>>" for name, _, _ in RESULT_LISTS)


def release_info(body: Column) -> Column:
    """Struct (found, title_type, release_date) from a JSON answer.

    The lists are examined in order. A list key that is absent when examined ends the search with
    nothing found; a null or empty list is skipped. The first non-empty list decides the kind, and
    the date comes from its first element: an absent date key means nothing found, an empty or null
    date gives NULL. A body that is not a JSON object finds nothing.

    The answer is parsed once and then looked at as an element of an array: as a plain column, each mention would parse it again.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1  # nothing follows the object
    answer = F.struct(F.when(alone, F.json_object_keys(body)).alias("keys"), F.from_json(body, ANSWER_SCHEMA).alias("lists"))
    return F.get(F.transform(F.array(answer), _found_in), 0)


def _found_in(answer: Column) -> Column:
    """The struct of :func:`release_info` from the ``keys`` and the parsed ``lists`` of an answer."""
    keys = answer["keys"]
    not_found = F.struct(F.lit(False).alias("found"), F.lit(None).cast("string").alias("title_type"),
                         F.lit(None).cast("string").alias("release_date"))
    result = F.when(keys.isNull(), not_found)
    for name, kind, date_key in RESULT_LISTS:
        items = answer["lists"][name]
        first = F.get(items, 0)
        date = F.nullif(first.getItem(date_key), F.lit(""))
        has_date = F.coalesce(F.map_contains_key(first, date_key), F.lit(False))
        found = F.struct(has_date.alias("found"), F.lit(kind).alias("title_type"),
                         F.when(has_date, date).alias("release_date"))
        result = (result.when(~F.array_contains(keys, name), not_found)
                  .when(F.coalesce(F.size(items), F.lit(0)) > 0, found))
    return result.otherwise(not_found)
