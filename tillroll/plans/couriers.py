"""Couriers: what customers thought of them, and how waiting depends on the work under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.intervals import open_at
from tillroll.plans import delivery
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table


def valid_ratings(ratings: DataFrame, delivered: DataFrame) -> DataFrame:
    """The rating that counts for each delivered order: its latest from 1 to 5, the lowest of several at one time."""
    latest = F.max_by("rating", F.struct("rated_at", -F.col("rating")))
    return (ratings.where(F.col("rating").between(1, 5) & F.col("order_id").isNotNull())
            .join(delivered.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(latest.alias("rating"), F.max("rated_at").alias("rated_at")))


def _rated(spark: SparkSession, sf_dir: str, delivered: DataFrame) -> DataFrame:
    ratings = valid_ratings(read_table(spark, sf_dir, "ratings"), delivered)
    return read_written(spark, write_table(ratings, output_dir(spark, sf_dir, "delivery_ratings")))


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the table of order ratings by the customers' valid ones, and read it back."""
    trips, _ = delivery.split_trips(read_table(spark, sf_dir, "runner_orders"))
    return _rated(spark, sf_dir, delivery.delivered_trips(trips).select("order_id").distinct())


RATINGS_SQL = delivery.CLEAN_PARTS_SQL + """
SELECT order_id, arg_max(rating, (rated_at, -rating)) AS rating, max(rated_at) AS rated_at FROM ratings
WHERE rating BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM dtrips) GROUP BY 1
"""


def scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliveries, ratings and mean wait of every courier who registered or delivered."""
    orders = delivery.order_summary(spark, sf_dir)
    scores = orders.join(_rated(spark, sf_dir, orders).select("order_id", "rating"), "order_id", "left").groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"),
        F.avg("mins_difference").alias("avg_wait"))
    runners = read_table(spark, sf_dir, "runners").where("runner_id is not null").groupBy("runner_id").agg(
        F.min("registration_date").alias("registration_date"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return runners.join(scores.where("runner_id is not null"), "runner_id", "full").select(
        "runner_id", "registration_date", zero("delivered"), zero("rated"), "avg_rating", "avg_wait")


SCORECARD_SQL = delivery.CLEAN_PARTS_SQL + delivery.SUMMARY_PARTS_SQL + """,
r AS (SELECT order_id, arg_max(rating, (rated_at, -rating)) AS rating FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
s AS (SELECT runner_id, count(*) AS delivered, count(rating) AS rated, avg(rating) AS avg_rating, avg(mins_difference) AS avg_wait
      FROM summary LEFT JOIN r USING (order_id) WHERE runner_id IS NOT NULL GROUP BY 1),
u AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners WHERE runner_id IS NOT NULL GROUP BY 1)
SELECT runner_id, registration_date, coalesce(delivered, 0) AS delivered, coalesce(rated, 0) AS rated, avg_rating, avg_wait
FROM u FULL JOIN s USING (runner_id)
"""


def load_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and mean wait by the number of other deliveries under way when the order came in."""
    orders = delivery.order_summary(spark, sf_dir)
    until = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    trips = orders.select(F.col("pickup_time").alias("since"), until.cast("timestamp_ntz").alias("until"))
    own = F.when((F.col("pickup_time") <= F.col("order_time")) & (F.col("order_time") < until), 1).otherwise(0)
    return open_at(orders, trips, "order_time", "since", "until").groupBy((F.col("open") - own).alias("load")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("mins_difference").alias("avg_wait"))


LOAD_WAIT_SQL = delivery.CLEAN_PARTS_SQL + delivery.SUMMARY_PARTS_SQL + """,
t AS (SELECT order_id, pickup_time AS since, pickup_time + to_minutes(duration::BIGINT) AS until FROM summary WHERE duration IS NOT NULL),
n AS (SELECT s.order_id, any_value(s.mins_difference) AS wait, count(t.order_id) AS load
      FROM summary s LEFT JOIN t ON t.since <= s.order_time AND s.order_time < t.until AND t.order_id <> s.order_id GROUP BY 1)
SELECT load, count(*) AS orders, avg(wait) AS avg_wait FROM n GROUP BY 1
"""
