"""Cleaning, relational and integrity operators on small tables built here, odd rows included."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmlake.functions.casts import flag, safe_decimal, safe_int
from filmlake.functions.dates import age, year_span
from filmlake.functions.lookup import release_info
from filmlake.functions.text import decode_dump_field, normalize_text_value
from filmlake.operators.integrity import key_violations, orphans, prune_orphans
from filmlake.operators.relational import bridge, latest_per_key, nth_distinct, top_n_per_group, update_from


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_safe_int_accepts_only_whole_digit_text(spark):
    values = ["7", "+7", "007", "-12", " 1999", "1-2", "+", "2001.0", "99999999999", "19x5", "1e2", None, "1999\n"]
    assert _one(spark, values, safe_int) == [7, 7, 7, -12, None, None, None, None, None, None, None, None, None]


def test_safe_decimal_accepts_plain_decimals(spark):
    values = ["7.4", "10", ".5", "7.", "-1", "1e1", " 7.1", "7,5", None]
    got = _one(spark, values, safe_decimal)
    assert got == [Decimal("7.400000"), Decimal("10.000000")] + [None] * 7


def test_flag_maps_two_tokens_and_nothing_else(spark):
    got = _one(spark, ["1", "0", "x", None, "true"], lambda c: flag(c, "1", "0"))
    assert got == [True, False, None, None, None]


def test_age_rules(spark):
    rows = [("1950", "2000"), ("1950", None), ("1950", "unk"), ("n/a", "2000"), (None, "2000"), ("2000", "1990")]
    df = spark.createDataFrame(rows, "b string, d string")
    as_written = [r[0] for r in df.select(age(F.col("b"), F.col("d"), 2021)).collect()]
    alive = [r[0] for r in df.select(age(F.col("b"), F.col("d"), 2021, True)).collect()]
    assert as_written == [50, None, 71, None, None, -10]
    assert alive == [50, 71, 71, None, None, -10]


def test_year_span(spark):
    df = spark.createDataFrame([(2000, 2010), (2000, None), (None, 2010)], "s int, e int")
    assert [r[0] for r in df.select(year_span(F.col("s"), F.col("e"), 2021)).collect()] == [10, 21, 0]


def test_dump_field_decoding(spark):
    # Made-up dump fields: the null token, escaped backslash, tab and newline, and an unknown escape.
    values = ["\\N", "a\\\\b", "a\\tb", "a\\nb\\rc", "a\\\\tb", "a\\xb", "plain", ""]
    assert _one(spark, values, decode_dump_field) == [None, "a\\b", "a\tb", "a\nb\rc", "a\\tb", "a\\xb", "plain", ""]


def test_release_info_reads_first_non_empty_list(spark):
    # Made-up lookup answers covering each branch of the rules.
    bodies = [
        '{"movie_results":[{"release_date":"2001-02-03"}],"tv_results":[],"tv_episode_results":[]}',
        '{"movie_results":[],"tv_results":[{"first_air_date":""}],"tv_episode_results":[]}',
        '{"movie_results":[],"tv_results":[],"tv_episode_results":[{"air_date":null}]}',
        '{"movie_results":[],"tv_results":[],"tv_episode_results":[]}',
        '{"tv_results":[{"first_air_date":"1999"}]}',
        '{"movie_results":[{"title":"x"}],"tv_results":[],"tv_episode_results":[]}',
        'not json',
        '{"movie_results":null,"tv_results":[{"first_air_date":"1990-01-01"},{"first_air_date":"x"}]}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    infos = df.select(release_info(F.col("body")).alias("i")).select("i.*").collect()
    got = [tuple(r) if r["found"] else (False, None, None) for r in infos]
    assert got == [
        (True, "Movie", "2001-02-03"),
        (True, "TV Series", None),
        (True, "Episode", None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "TV Series", "1990-01-01"),
    ]


def test_bridge_splits_without_trimming(spark):
    df = spark.createDataFrame([("t1", "a,b,a"), ("t2", ""), ("t3", None), ("t4", " c,,d")], "k string, l string")
    rows = sorted(tuple(r) for r in bridge(df, "k", "l", "item").collect())
    assert rows == [("t1", "a"), ("t1", "a"), ("t1", "b"), ("t4", ""), ("t4", " c"), ("t4", "d")]
    deduped = sorted(tuple(r) for r in bridge(df, "k", "l", "item", dedup=True).collect())
    assert deduped == [("t1", "a"), ("t1", "b"), ("t4", ""), ("t4", " c"), ("t4", "d")]


def test_latest_per_key_takes_greatest_tuple_null_lowest(spark):
    df = spark.createDataFrame([("a", "7.4", "10"), ("a", "8", "1"), ("a", None, "99"), ("b", None, None)],
                               "k string, r string, v string")
    rows = sorted(tuple(r) for r in latest_per_key(df, "k", ["r", "v"]).collect())
    assert rows == [("a", "8", "1"), ("b", None, None)]


def test_key_violations_and_orphans(spark):
    child = spark.createDataFrame([("x", 1), ("x", 2), (None, 3), ("y", 4), ("z", 5)], "k string, n int")
    parent = spark.createDataFrame([("x",), ("y",)], "k string")
    bad = sorted(((r["k"], r["occurrences"]) for r in key_violations(child, ["k"]).collect()), key=repr)
    assert bad == sorted([(None, 1), ("x", 2)], key=repr)
    assert sorted(r["n"] for r in orphans(child, parent, "k", "k").collect()) == [5]
    assert sorted(r["n"] for r in prune_orphans(child, parent, "k", "k").collect()) == [1, 2, 4]


def test_top_n_and_nth_distinct(spark):
    df = spark.createDataFrame([("g", 3, "a"), ("g", 9, "b"), ("g", 9, "c"), ("h", 1, "d")], "g string, v int, id string")
    top = sorted(tuple(r) for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2)
                 .select("g", "id", "rank").collect())
    assert top == [("g", "b", 1), ("g", "c", 2), ("h", "d", 1)]
    assert [r[0] for r in nth_distinct(df, F.col("v"), 2).collect()] == [3]
    assert nth_distinct(df, F.col("v"), 9).count() == 0


def test_normalize_text_value():
    # Made-up names with a combining accent, a no-break space and mixed case.
    assert normalize_text_value("  Amélie  POULAIN ") == "amélie poulain"
    assert normalize_text_value(None) is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", "d"]), st.integers(0, 5)), max_size=6, unique_by=lambda t: t[0]))
def test_update_from_keeps_row_count_and_pruning_is_idempotent(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, "k string, v int")
    source = spark.createDataFrame(source_rows, "k string, v int")
    updated = update_from(target, source, "k", ["v"])
    assert updated.count() == len(target_rows)
    new = dict(source_rows)
    want = sorted(((k, new[k] if k in new else v) for k, v in target_rows), key=repr)
    assert sorted((tuple(r) for r in updated.collect()), key=repr) == want
    once = prune_orphans(target, source, "k", "k")
    twice = prune_orphans(once, source, "k", "k")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"k{i % 7}", str(i)) for i in range(200)], "k string, v string")
    one = sorted(map(tuple, latest_per_key(df.repartition(1), "k", ["v"]).collect()))
    many = sorted(map(tuple, latest_per_key(df.repartition(13), "k", ["v"]).collect()))
    assert one == many


def test_title_search_ignores_case_spacing_and_accent_composition(spark, small_dir):
    from filmlake import jobs

    def found(q):
        return sorted(r["tconst"] for r in jobs.title_search(spark, small_dir, q).collect())

    assert found("café") == found("CAFÉ") == found("  Café ") == found("cafe\u0301")
    assert found("NIGHT  river") == found("night river") == found("Night River")
    assert found("   ") == []
