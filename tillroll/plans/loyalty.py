"""Restaurant loyalty programme: spend, favourites, membership and points.

Inputs are DataFrames in the programme's own shape:

* ``sales``: customer_id, order_date, product_id, one row per purchase
  (identical rows are separate purchases);
* ``menu``: product_id, product_name, price;
* ``members``: customer_id, join_date.

Purchases of products missing from the menu are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.events import nearest_events, score

# The product that earns double points all the time.
BONUS_PRODUCT = "blue anvil"
POINTS_PER_PRICE_UNIT = 10


def purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with their menu name and price (unknown products dropped)."""
    return sales.join(menu, "product_id")


def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spend and distinct visit days per customer."""
    return purchases(sales, menu).groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total"),
        F.count_distinct("order_date").alias("visit_days"))


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased product name(s), ties kept.

    Counts are aggregated per (customer, name) first, so the ranking window
    holds one row per distinct name a customer bought.
    """
    counts = purchases(sales, menu).groupBy("customer_id", "product_name").agg(
        F.count(F.lit(1)).alias("amount"))
    top = F.max("amount").over(Window.partitionBy("customer_id"))
    return counts.withColumn("__top", top).filter(F.col("amount") == F.col("__top")).drop("__top")


def first_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The first product each customer bought: earliest date, then smallest product id."""
    bought = purchases(sales, menu).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = F.min(F.struct("order_date", "product_id", "product_name"))
    return bought.groupBy("customer_id").agg(first.alias("first")).select("customer_id", "first.*")


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, the first product bought on or after joining and the last before.

    Both come from one aggregate with conditional ``min_by`` / ``max_by``
    (ties on the date by the smaller product id), so no row-numbering
    window or self-join is needed.
    """
    return nearest_events(purchases(sales, menu), members, "customer_id", "order_date", "join_date",
                          "product_name", tie="product_id")


def points(sales: DataFrame, menu: DataFrame, bonus: str = BONUS_PRODUCT) -> DataFrame:
    """Points per customer: 10 per price unit, doubled for the bonus product."""
    rules = [(F.col("product_name") == bonus, 2 * POINTS_PER_PRICE_UNIT)]
    return score(purchases(sales, menu), ["customer_id"], F.col("price"), rules, POINTS_PER_PRICE_UNIT)


def january_points(sales: DataFrame, menu: DataFrame, members: DataFrame,
                   start: dt.date = dt.date(1998, 1, 1), end: dt.date = dt.date(1998, 1, 31),
                   bonus: str = BONUS_PRODUCT, promo_days: int = 7) -> DataFrame:
    """Members' points from ``start`` to ``end``: double in their first week or for the bonus product.

    The date filter is applied before the joins so it reaches the scan.
    """
    window = sales.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end)))
    rows = purchases(window, menu).join(members, "customer_id")
    promo = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1))
    rules = [(promo | (F.col("product_name") == bonus), 2 * POINTS_PER_PRICE_UNIT)]
    return score(rows, ["customer_id"], F.col("price"), rules, POINTS_PER_PRICE_UNIT)


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and spend before joining; customers who never joined count in full."""
    rows = purchases(sales, menu).join(members, "customer_id", "left")
    counted = rows.filter(F.col("join_date").isNull() | (F.col("order_date") < F.col("join_date")))
    return counted.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_items"),
                                              F.sum("price").cast("bigint").alias("total_spent"))


def top_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product overall (ties by smaller product id)."""
    counts = purchases(sales, menu).groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("amount"))
    return counts.orderBy(F.desc("amount"), "product_id").limit(1)
