"""Clickstream analyses against their reference SQL, plus funnel laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, spark_rows
from tillroll.plans import web

CASES = [
    (web.user_count, web.USER_COUNT_SQL),
    (web.cookies_per_user, web.COOKIES_PER_USER_SQL),
    (web.visits_by_month, web.VISITS_BY_MONTH_SQL),
    (web.events_by_type, web.EVENTS_BY_TYPE_SQL),
    (web.purchase_rate, web.PURCHASE_RATE_SQL),
    (web.checkout_dropoff, web.CHECKOUT_DROPOFF_SQL),
    (web.top_pages, web.TOP_PAGES_SQL),
    (web.category_activity, web.CATEGORY_ACTIVITY_SQL),
    (web.visit_summary, web.VISIT_SUMMARY_SQL),
    (web.product_funnel_table, web.PRODUCT_FUNNEL_SQL),
    (web.category_funnel, web.CATEGORY_FUNNEL_SQL),
    (web.top_purchased, web.TOP_PURCHASED_SQL),
    (web.funnel_leaders, web.FUNNEL_LEADERS_SQL),
    (web.most_abandoned, web.MOST_ABANDONED_SQL),
    (web.best_conversion, web.BEST_CONVERSION_SQL),
    (web.view_to_cart, web.VIEW_TO_CART_SQL),
    (web.cart_to_purchase, web.CART_TO_PURCHASE_SQL),
    (web.ingest_events, web.INGEST_EVENTS_SQL),
    (web.nightly_refresh, web.NIGHTLY_REFRESH_SQL),
    (web.campaign_effect, web.CAMPAIGN_EFFECT_SQL),
    (web.funnel_fallout, web.FUNNEL_FALLOUT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert assert_matches_sql(fn(spark, sf_dir), duck, sql, fn.__name__)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), duck_odd, sql, fn.__name__)


def test_funnel_law_and_zero_rows(spark, sf_dir):
    rows = spark_rows(web.product_funnel_table(spark, sf_dir))
    assert rows and all(r[5] + r[6] == r[4] and min(r[3:]) >= 0 for r in rows)


def _events(spark, rows):
    return spark.createDataFrame(rows, "visit_id string, cookie_id string, page_id bigint, event_type int, "
                                       "sequence_number int, event_time timestamp_ntz")


def test_visit_with_two_purchases_counts_its_cart_once(spark):
    t = dt.datetime(2020, 1, 1, 10, 0)
    pages = spark.createDataFrame([(1, "Tea", "Drinks", 10), (2, "Checkout", None, None)],
                                  "page_id bigint, page_name string, product_category string, product_id bigint")
    events = _events(spark, [("v1", "c", 1, 2, 1, t), ("v1", "c", 2, 3, 2, t), ("v1", "c", 2, 3, 3, t),
                             ("v2", "d", 1, 2, 1, t), ("v2", "d", 1, 1, 2, t)])
    got = spark_rows(web.funnel_of(events, pages))
    assert got == [(1, "Tea", "Drinks", 1, 2, 1, 1)]


def test_ingest_sets_aside_invalid_rows(spark):
    t = dt.datetime(2020, 1, 1, 10, 0)
    pages = spark.createDataFrame([(1, "Tea", "Drinks", 10)],
                                  "page_id bigint, page_name string, product_category string, product_id bigint")
    raw = _events(spark, [("v1", "c", 1, 1, 1, t), ("v1", "c", 1, 1, 1, t),  # a resent copy
                          ("v1", "c", 99, 1, 2, t), ("v1", "c", 1, 7, 3, t), (None, "c", 1, 1, 4, t)])
    valid, bad = web.split_events(raw, pages)
    assert valid.count() == 1 and bad.count() == 3


def test_approximate_distinct_counts_within_five_percent(spark, sf_dir):
    approx = {r[0]: r[1:] for r in spark_rows(web.distinct_cookies_approx(spark, sf_dir))}
    from tillroll.sources.tables import read_table
    events = read_table(spark, sf_dir, "page_events").filter(F.col("event_time").isNotNull())
    exact = events.groupBy(F.trunc(F.col("event_time").cast("date"), "month").alias("m")).agg(
        F.count_distinct("cookie_id"), F.count_distinct("visit_id"))
    for m, c, v in spark_rows(exact):
        assert abs(approx[m][0] - c) <= 0.05 * c and abs(approx[m][1] - v) <= 0.05 * v
