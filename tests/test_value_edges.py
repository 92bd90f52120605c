"""Values at the edge of what dates, numbers and tags accept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lexiscope.functions.dates import archive_day, month_in_offset
from lexiscope.operators.keywords import post_hashtags
from lexiscope.operators.trends import daily_flagged_reach


def test_month_and_day_need_the_whole_value(spark):
    values = ["2016-06-01 10:00:00+0000", "2016-06-01 10:00:00+0000\n", "Wed Jun 01 10:00:00 +0000 2016",
              "Foo Jan 01 99:99:99 +0000 2016", "2016-06-01\n"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(month_in_offset("v"), archive_day("v")).collect()
    day = dt.date(2016, 6, 1)
    assert [tuple(r) for r in rows] == [("2016-06", day), (None, None), (None, day), (None, None), (None, None)]


def test_too_large_retweet_counts_add_nothing(spark):
    posts = spark.createDataFrame([(True, "2016-06-01", "9" * 20), (True, "2016-06-01", "5")], "flagged boolean, date string, retweet_count string")
    assert [tuple(r) for r in daily_flagged_reach(posts).collect()] == [(dt.date(2016, 6, 1), 2, 5, 1)]


def test_hashtags_keep_combining_marks(spark):
    tags = spark.createDataFrame([("#\u0939\u093f\u0928\u094d\u0926\u0940 #a",)], "t string").select(post_hashtags(F.col("t"))).first()[0]
    assert tags == ["\u0939\u093f\u0928\u094d\u0926\u0940", "a"]
