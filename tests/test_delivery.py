"""Delivery analyses against their reference SQL, plus cleaning rules on small rows."""

import datetime as dt

import pytest

from tests.helpers import assert_matches_sql, spark_rows
from tillroll.plans import delivery

CASES = [
    (delivery.clean_orders, delivery.CLEAN_ORDERS_SQL),
    (delivery.clean_trips, delivery.CLEAN_TRIPS_SQL),
    (delivery.delivered_by_type, delivery.DELIVERED_BY_TYPE_SQL),
    (delivery.changes_by_customer, delivery.CHANGES_BY_CUSTOMER_SQL),
    (delivery.hourly_volume, delivery.HOURLY_VOLUME_SQL),
    (delivery.weekday_volume, delivery.WEEKDAY_VOLUME_SQL),
    (delivery.order_summary, delivery.ORDER_SUMMARY_SQL),
    (delivery.pickup_minutes, delivery.PICKUP_MINUTES_SQL),
    (delivery.prep_by_size, delivery.PREP_BY_SIZE_SQL),
    (delivery.distance_by_customer, delivery.DISTANCE_BY_CUSTOMER_SQL),
    (delivery.speed, delivery.SPEED_SQL),
    (delivery.success_by_runner, delivery.SUCCESS_BY_RUNNER_SQL),
    (delivery.success_rate, delivery.SUCCESS_RATE_SQL),
    (delivery.recipe_text, delivery.RECIPE_TEXT_SQL),
    (delivery.top_extra, delivery.TOP_EXTRA_SQL),
    (delivery.top_exclusion, delivery.TOP_EXCLUSION_SQL),
    (delivery.order_labels, delivery.ORDER_LABELS_SQL),
    (delivery.ingredient_lists, delivery.INGREDIENT_LISTS_SQL),
    (delivery.ingredient_usage, delivery.INGREDIENT_USAGE_SQL),
    (delivery.revenue, delivery.REVENUE_SQL),
    (delivery.net_profit, delivery.NET_PROFIT_SQL),
    (delivery.weekly_signups, delivery.WEEKLY_SIGNUPS_SQL),
    (delivery.refresh, delivery.REFRESH_SQL),
    (delivery.order_volume, delivery.ORDER_VOLUME_SQL),
    (delivery.duration_range, delivery.DURATION_RANGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert assert_matches_sql(fn(spark, sf_dir), duck, sql, fn.__name__)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), duck_odd, sql, fn.__name__)


def test_every_missing_spelling_and_unit(spark):
    raw = spark.createDataFrame(
        [(1, 1, "2020-01-01 10:30:07", "13.5km", "120 mins", None),
         (2, 1, "null", "null", "null", "Restaurant Cancellation"),
         (3, 2, " ", "14", "25minute", "null"),   # not cancelled, no pickup: quarantined
         (4, 2, "2020-01-01 11:00:00", " 9.0 km", "25", "NaN"),
         (4, 2, "2020-01-01 11:00:00", " 9.0 km", "25", "NaN")],  # resent copy
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string")
    trips, bad = delivery.split_trips(raw)
    got = spark_rows(trips.orderBy("order_id"))
    assert got == [(1, 1, dt.datetime(2020, 1, 1, 10, 30, 7), 13.5, 120, None, False),
                   (2, 1, None, None, None, "Restaurant Cancellation", True),
                   (4, 2, dt.datetime(2020, 1, 1, 11, 0), 9.0, 25, "NaN", True)]  # NaN means missing on order lines only
    assert bad.count() == 1


def test_minutes_cross_boundaries(spark):
    lines = spark.createDataFrame([(4, 1, 7, "", "", dt.datetime(2020, 1, 1, 10, 0, 50))],
                                  "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                                  "extras string, order_time timestamp_ntz")
    raw = spark.createDataFrame([(4, 2, "2020-01-01 10:30:07", "10km", "20", None)],
                                "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                                "duration string, cancellation string")
    trips, _ = delivery.split_trips(raw)
    row = delivery.summary_rows(delivery.clean_lines(lines), trips).first()
    assert row["mins_difference"] == 30 and row["wait"] == 29 and row["avg_speed"] == 30.0


def test_ingredients_mark_doubles_and_drop_exclusions(spark):
    lines = spark.createDataFrame([(1, 1, 1, "3", "1, 5,5", dt.datetime(2020, 1, 1))],
                                  "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                                  "extras string, order_time timestamp_ntz")
    recipes = spark.createDataFrame([(1, "Test", [1, 2, 3])], "pizza_id bigint, pizza_name string, topping_ids array<bigint>")
    rows = delivery.ingredient_counts(delivery.clean_lines(lines), recipes).first()["ingredients"]
    assert [(r["topping_id"], r["n"]) for r in rows] == [(1, 2), (2, 1), (5, 2)]
