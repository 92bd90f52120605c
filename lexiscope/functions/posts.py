"""Column functions over post fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiscope.functions.text import strip_ws

# The eight columns of a crawled post file, in file order.
POST_COLUMNS = ["id", "userid", "username", "text", "hashtags", "date", "retweet_count", "label"]


def resolve_user(username: str = "username", userid: str = "userid") -> Column:
    """The author: username when present, else the user id as text."""
    return F.coalesce(F.col(username), F.col(userid).cast("string"))


def label_class(col: Column | str) -> Column:
    """Annotator label to 'hate', 'offensive' or 'neither'; other values NULL.

    Accepts the class numbers 0, 1, 2 or the class words in any case, with
    outer white space ignored.
    """
    s = F.lower(strip_ws(col))
    return (
        F.when(s.isin("0", "hate"), F.lit("hate"))
        .when(s.isin("1", "offensive"), F.lit("offensive"))
        .when(s.isin("2", "neither"), F.lit("neither"))
    )


def digits_number(col: Column | str) -> Column:
    """Trimmed text read as a whole number when it is only the digits 0-9."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
