"""Clickstream funnels: per-session flags and per-item stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEW, CART_ADD, PURCHASE, AD_IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5


def session_flags(events: DataFrame, session: str = "visit_id") -> DataFrame:
    """One row per session with ``has_purchase``."""
    return events.groupBy(session).agg(
        F.max(F.col("event_type") == PURCHASE).alias("has_purchase"))


def product_funnel(events: DataFrame, products: DataFrame, session: str = "visit_id",
                   item: str = "page_id") -> DataFrame:
    """Views, cart adds, bought and abandoned cart adds per product page.

    ``events`` should already be free of exact repeats; ``products`` lists the
    product pages (one row per ``item``) and every product gets a row, zeros
    included.  Only cart adds and purchases need their session: they are reduced
    to (session, item) grain, all other events to one row per page, with partial
    aggregation before any shuffle.  The session's purchase flag is then a window
    over that small grain, and one more aggregate gives the per-page totals.
    """
    in_cart = F.col("event_type").isin(CART_ADD, PURCHASE)
    per = events.groupBy(in_cart.alias("__in_cart"), F.when(in_cart, F.col(session)).alias("__session"), item).agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CART_ADD).alias("adds"),
        F.count_if(F.col("event_type") == PURCHASE).alias("buys"))
    bought = F.max(F.col("buys") > 0).over(Window.partitionBy("__in_cart", "__session"))
    per = per.withColumn("bought", bought)
    totals = per.groupBy(item).agg(
        F.sum("views").alias("views"),
        F.sum("adds").alias("adds"),
        F.sum(F.when(F.col("bought"), F.col("adds")).otherwise(0)).alias("purchases"),
        F.sum(F.when(~F.col("bought"), F.col("adds")).otherwise(0)).alias("abandoned"))
    joined = F.broadcast(products).join(totals, item, "left")
    return joined.select(
        *products.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("views", "adds", "purchases", "abandoned")])
