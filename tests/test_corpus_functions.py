"""File-name, JSON-line, tweet-time and geo-line rules on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from tweetmood.functions.corpus import file_reject_reason, has_three_parts, movie_of, with_parsed_line
from tweetmood.functions.strings import trim_control
from tweetmood.functions.times import time_form, tweet_time
from tweetmood.operators import geo


def test_movie_names(spark):
    cases = [
        ("Black_Panther_near-a-b", "Black Panther", True),
        ("#Coco_near-a-b", "Coco", True),
        ("A_#B_near-a-b", "A  B", True),
        ("near-a-b", "", True),
        ("Spider-Man_near-a-b", "Sp", False),
        ("X-Men_near-a-b", None, False),
        ("Dunkirk.json", "Dunkirk.", False),
        ("x-y-z-", None, True),
    ]
    df = spark.createDataFrame([(n,) for n, _, _ in cases], "name string")
    rows = df.select(movie_of(F.col("name")), has_three_parts(F.col("name"))).collect()
    assert [r[0] for r in rows[:7]] == [m for _, m, _ in cases[:7]]
    assert [r[1] for r in rows] == [p for _, _, p in cases]


def test_file_reject_reasons(spark):
    paths = ["A/B/Coco_near-a-b", "A/B/C/Coco_near-a-b", "A/Coco_near-a-b", "A/B/_x_near-a-b", "A/B/.x", "A/B/X-Men"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(file_reject_reason(F.col("path"))).collect()]
    assert got == [None, "depth", "depth", "hidden", "hidden", "movie_name"]


def test_json_lines(spark):
    # Made-up corpus lines, one per rule.
    cases = [
        ('{"text":"a","datetime":"d","x":1}', None, "a", "d"),
        ('{"text":"","datetime":"d"}', None, "", "d"),
        ('{"text":"a","datetime":null}', None, "a", None),
        ('{"text":5,"datetime":7}', None, "5", "7"),
        ('  {"text":"a","datetime":"d"}\r', None, "a", "d"),
        ('{"datetime":"d","text":"\\u00e9"}', None, "é", "d"),
        ('{"text":"a"}', "no_datetime", None, None),
        ('{"datetime":"d"}', "no_text", None, None),
        ('{"text":null,"datetime":"d"}', "null_text", None, None),
        ('{"text":{"a":1},"datetime":"d"}', "bad_text", None, None),
        ('{"text":true,"datetime":"d"}', "bad_text", None, None),
        ('{"text":"a","x":1}', "no_datetime", None, None),
        ('{"text":"a","datetime":[1]}', "bad_datetime", None, None),
        ("{bad", "not_json", None, None),
        ("{'text':'a','datetime':'d'}", "not_json", None, None),
        ('{"text":"a","datetime":"d"} extra', "not_json", None, None),
        ('{"text":"a","datetime":"d"}{"b":1}', "not_json", None, None),
        ('[{"text":"a","datetime":"d"}]', "not_json", None, None),
        ('{"text":"a","datetime":"d"}] garbage', "not_json", None, None),
        ('{"text":"a","datetime":"d"}] [{"b":1}', "not_json", None, None),
        ('{"text":"a]","datetime":"d","likes":1,"likes":2}', None, "a]", "d"),
        ('{"text":"a","text":"b","datetime":"d","user":{"x":1,"x":2}}', None, "b", "d"),
        ('{"text":1.50,"datetime":1775037600.0}', None, "1.50", "1775037600.0"),
        ('{"text":7.0,"datetime": 1e3}', None, "7.0", "1e3"),
        ("", "blank", None, None),
        ("  \t", "blank", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    rows = with_parsed_line(df).select("reason", "text", "time").collect()
    for (line, reason, text, time), row in zip(cases, rows):
        assert row["reason"] == reason, line
        if reason is None:
            assert (row["text"], row["time"]) == (text, time), line


def test_tweet_times(spark):
    cases = [
        ("2026-04-01 10:00:00", "space", dt.datetime(2026, 4, 1, 10, 0, 0)),
        ("2026-04-01T10:00:00Z", "iso", dt.datetime(2026, 4, 1, 10, 0, 0)),
        ("Wed Apr 01 10:00:00 +0000 2026", "twitter", dt.datetime(2026, 4, 1, 10, 0, 0)),
        ("1775037600", "epoch", dt.datetime(2026, 4, 1, 10, 0, 0)),
        ("0001775037600", "epoch", dt.datetime(2026, 4, 1, 10, 0, 0)),
        ("99999999999999999999", "epoch", None),
        ("2026-04-01 10:00:00\n", "other", None),
        ("2026-02-30 10:00:00", "space", None),
        ("yesterday", "other", None),
        (None, "null", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "time string")
    rows = df.select(time_form(F.col("time")), tweet_time(F.col("time"))).collect()
    assert [r[0] for r in rows] == [c[1] for c in cases]
    assert [r[1] for r in rows] == [c[2] for c in cases]


def test_geo_lines(spark):
    lines = [
        " New York = 40.7,-74.0", "boston=1,1", "BOSTON=42.3,-71.0", "trail=5,5=", "blank= ", "=9,9",
        "default=0,0", "# c=1", "", "noequals", "empty=", "a=b=c", "  # x=1", "y=1,1=\r", "z=\r",
    ]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")
    got = {r["city_key"]: r["location"] for r in geo.city_geo_map(df).collect()}
    assert got == {"new york": "40.7,-74.0", "boston": "42.3,-71.0", "trail": "5,5", "blank": "", "": "9,9", "default": "0,0", "z": ""}
    dropped = {r["line_no"]: r["reason"] for r in geo.geo_lines_dropped(df).collect()}
    assert dropped == {2: "overridden", 8: "comment", 9: "empty", 10: "no_equals", 11: "parts", 12: "parts", 13: "comment", 14: "parts"}
    conflicts = geo.geo_key_conflicts(df).collect()
    assert [(r["city_key"], r["locations"], r["winner"]) for r in conflicts] == [("boston", ["1,1", "42.3,-71.0"], "42.3,-71.0")]


def test_location_lookup_keeps_rows_and_falls_back(spark):
    geo_df = spark.createDataFrame([(1, "Oslo=1,1"), (2, "Rome=")], "line_no bigint, line string")
    cities = spark.createDataFrame([("oslo ",), ("Paris",), ("Paris",)], "city string")
    located = geo.with_location(cities, "city", geo.city_geo_map(geo_df), is_default="missing").collect()
    assert len(located) == 3
    assert {(r["city"], r["location"], r["missing"]) for r in located} == {
        ("oslo ", "1,1", False), ("Paris", geo.FALLBACK_LOCATION, True)
    }


def test_line_results_are_ready_before_the_generator(spark):
    parsed = with_parsed_line(spark.createDataFrame([("{}",)], "line string"))
    generators = [step for step in parsed._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Generate" in step]
    assert len(generators) == 1 and "CASE" not in generators[0]


def test_control_characters_are_trimmed_at_both_ends_only(spark):
    texts = ["", " ", "\x00\t a b\x1f\n", "a\x00b", " a ", "\r\n\x7f "]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select(trim_control(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["", "", "a b", "a\x00b", " a ", "\x7f", None]
