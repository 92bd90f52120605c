"""Queries that SQL can state, compared with the same statement run by DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from lexiscope.operators import lexicon as L
from lexiscope.operators import posts as P
from lexiscope.operators import stores as S
from lexiscope.operators import trends as T
from lexiscope.plans import jobs

CASES = [
    ("daily_overall_counts", T.DAILY_OVERALL_COUNTS_SQL),
    ("daily_counts_cube", T.DAILY_COUNTS_CUBE_SQL),
    ("user_daily_counts", T.USER_DAILY_COUNTS_SQL),
    ("current_trend_store", S.CURRENT_TREND_STORE_SQL),
    ("daily_trend_report", S.DAILY_TREND_REPORT_SQL),
    ("trend_history", S.TREND_HISTORY_SQL),
    ("top_users_report", S.TOP_USERS_REPORT_SQL),
    ("posts_dedup", P.POSTS_DEDUP_SQL),
    ("limit_posts", P.LIMIT_POSTS_SQL),
    ("parse_post_dates", P.PARSE_POST_DATES_SQL),
    ("posts_in_date_range", P.POSTS_IN_DATE_RANGE_SQL),
    ("user_totals", T.USER_TOTALS_SQL),
    ("top_users", T.TOP_USERS_SQL),
    ("scan_lexicon", L.SCAN_LEXICON_SQL),
    ("lexicon_canonical", L.LEXICON_CANONICAL_SQL),
    ("lexicon_alpha_terms", L.LEXICON_ALPHA_TERMS_SQL),
    ("scan_annotated_lexicon", L.SCAN_ANNOTATED_LEXICON_SQL),
    ("lexicon_abusive_terms", L.LEXICON_ABUSIVE_TERMS_SQL),
]

TABLES = ("posts", "trend_store", "user_day_store", "lexicon_lines", "annotated_terms")


def _plain(row):
    """Time zone-aware times as naive UTC, the session's time zone in these tests."""
    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                 if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)


def _order(row):
    return tuple((v is not None, str(v) if v is not None else "") for v in row)


# The stored tables of the smaller folders end before the report range, so
# the store reports are also compared on the largest folder.
STORE_REPORTS = [(n, sql) for n, sql in CASES if n in ("daily_trend_report", "top_users_report")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES)
def test_query_equals_sql(spark, data_root, folder, name, sql):
    _compare(spark, f"{data_root}/{folder}", name, sql)


@pytest.mark.parametrize("name,sql", STORE_REPORTS)
def test_store_reports_equal_sql_with_rows(spark, data_root, name, sql):
    assert _compare(spark, f"{data_root}/sf0.1", name, sql) > 0


def _compare(spark, tables_dir, name, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    expect = sorted((_plain(r) for r in con.execute(sql).fetchall()), key=_order)
    df = getattr(jobs, name)(spark, tables_dir)
    cols = [d[0] for d in con.execute(sql).description]
    got = sorted((tuple(r) for r in df.select(*cols).collect()), key=_order)
    assert got == expect
    return len(got)
