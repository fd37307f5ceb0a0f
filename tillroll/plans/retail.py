"""Retail sales lines: segment totals, product shares, penetration and baskets.

Input ``lines`` has one row per sold line: txn_id, prod_id, product_name,
category, segment, qty, price and discount (a whole percentage).  Revenue is
qty * price before discount.  A segment is named within its category, so
(category, segment) is its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_ratio
from tillroll.operators.baskets import top_triple as _top_triple
from tillroll.operators.core import add_share
from tillroll.operators.ranks import percentiles_by_rank


def _revenue():
    return F.col("qty").cast("bigint") * F.col("price")


def segment_totals(lines: DataFrame) -> DataFrame:
    """Quantity, gross revenue and discount per segment.

    Discount money is summed in hundredths as an integer and divided once,
    so it is exact to the cent.
    """
    return lines.groupBy("category", "segment").agg(
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(_revenue()).cast("bigint").alias("revenue"),
        (F.sum(_revenue() * F.col("discount")).cast("double") / 100.0).alias("discount"))


def penetration(lines: DataFrame) -> DataFrame:
    """Share of all transactions holding each product (2 dp)."""
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    pairs = lines.groupBy("prod_id", "txn_id").agg(F.min("product_name").alias("product_name"))
    per = pairs.groupBy("prod_id").agg(F.min("product_name").alias("product_name"),
                                       F.count(F.lit(1)).alias("product_txns"))
    return per.select("prod_id", "product_name", "product_txns", total.alias("total_txns"),
                      round_ratio(F.col("product_txns"), total).alias("penetration"))


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    """Quartiles of gross revenue per transaction (linear interpolation)."""
    per_txn = lines.groupBy("txn_id").agg(F.sum(_revenue()).alias("revenue"))
    return percentiles_by_rank(per_txn, "revenue", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def product_share(lines: DataFrame) -> DataFrame:
    """Each product's share of its segment's revenue (2 dp)."""
    per = lines.groupBy("category", "segment", "prod_id").agg(F.sum(_revenue()).cast("bigint").alias("revenue"))
    return add_share(per, "revenue", ["category", "segment"], "pct")


def top_triple(lines: DataFrame) -> DataFrame:
    """The most common set of three distinct product names in one transaction."""
    best = _top_triple(lines, "txn_id", "product_name")
    return best.select(F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"),
                       F.col("item_3").alias("product_3"), "times")


def totals(lines: DataFrame) -> DataFrame:
    """Units sold, gross revenue, discount given and distinct transactions, in one pass."""
    return lines.agg(
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(_revenue()).cast("bigint").alias("revenue"),
        (F.sum(_revenue() * F.col("discount")).cast("double") / 100.0).alias("discount"),
        F.count_distinct("txn_id").alias("txns"))


def basket_stats(lines: DataFrame) -> DataFrame:
    """Mean distinct products and mean discount per transaction.

    Lines are reduced to transaction grain first (partial aggregation per
    transaction), so the distinct count never expands rows.
    """
    per_txn = lines.groupBy("txn_id").agg(
        F.count_distinct("prod_id").alias("products"),
        F.sum(_revenue() * F.col("discount")).alias("discount_cents"))
    return per_txn.agg(F.avg("products").cast("double").alias("avg_products"),
                       (F.avg("discount_cents") / 100.0).cast("double").alias("avg_discount"))


def member_split(lines: DataFrame) -> DataFrame:
    """Share of transactions made by members and by non-members (2 dp).

    ``lines`` needs a boolean ``member`` column (a transaction's flag).
    """
    per_txn = lines.groupBy("txn_id").agg(F.max("member").alias("member"))
    counts = per_txn.agg(F.count_if(F.col("member")).alias("m"), F.count(F.lit(1)).alias("t"))
    return counts.select(round_ratio(F.col("m"), F.col("t")).alias("member_pct"),
                         round_ratio(F.col("t") - F.col("m"), F.col("t")).alias("non_member_pct"))


def member_revenue(lines: DataFrame) -> DataFrame:
    """Mean gross revenue per transaction for members and non-members."""
    per_txn = lines.groupBy("txn_id").agg(F.max("member").alias("member"), F.sum(_revenue()).alias("revenue"))
    return per_txn.groupBy("member").agg(F.avg("revenue").cast("double").alias("avg_revenue"))


def top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest gross revenue (ties by smaller id)."""
    from tillroll.operators.core import ranked_top
    per = lines.groupBy("prod_id").agg(F.min("product_name").alias("product_name"),
                                       F.sum(_revenue()).cast("bigint").alias("revenue"))
    return ranked_top(per, [F.desc("revenue"), F.asc("prod_id")], k).select(
        "rank", "prod_id", "product_name", "revenue")


def segment_best_sellers(lines: DataFrame) -> DataFrame:
    """Per segment, the product(s) with the most units sold, ties kept.

    Units are aggregated per product first; the window then holds one row
    per product of a segment.
    """
    from pyspark.sql import Window
    per = lines.groupBy("category", "segment", "prod_id").agg(
        F.min("product_name").alias("product_name"), F.sum("qty").cast("bigint").alias("quantity"))
    top = F.max("quantity").over(Window.partitionBy("category", "segment"))
    return per.withColumn("__top", top).filter(F.col("quantity") == F.col("__top")).drop("__top")


def category_totals(lines: DataFrame) -> DataFrame:
    """Quantity, gross revenue and discount per category."""
    return lines.groupBy("category").agg(
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(_revenue()).cast("bigint").alias("revenue"),
        (F.sum(_revenue() * F.col("discount")).cast("double") / 100.0).alias("discount"))


def segment_share(lines: DataFrame) -> DataFrame:
    """Each segment's share of its category's revenue (2 dp)."""
    per = lines.groupBy("category", "segment").agg(F.sum(_revenue()).cast("bigint").alias("revenue"))
    return add_share(per, "revenue", ["category"], "pct")


def category_share(lines: DataFrame) -> DataFrame:
    """Each category's share of all revenue (2 dp)."""
    per = lines.groupBy("category").agg(F.sum(_revenue()).cast("bigint").alias("revenue"))
    return add_share(per, "revenue", [], "pct")


def product_dimension(nodes: DataFrame, prices: DataFrame) -> DataFrame:
    """Flat product dimension from a three-level hierarchy (category, segment, product).

    ``nodes``: id, parent_id, level_name, level (1 category, 2 segment,
    3 product).  ``prices``: id (a product node), price.  The display name
    is 'product segment - category'.
    """
    from tillroll.operators.core import flatten_hierarchy
    flat = flatten_hierarchy(nodes, ["product", "segment", "category"])
    name = F.concat(F.col("product_name"), F.lit(" "), F.col("segment_name"), F.lit(" - "), F.col("category_name"))
    return (flat.join(prices, flat["product_id"] == prices["id"], "left")
            .select("product_id", "price", name.alias("product_name"), "category_id", "category_name",
                    "segment_id", "segment_name"))


def monthly_report(lines: DataFrame) -> DataFrame:
    """Transactions, quantity, revenue and discount per month: in total, and by category, segment and product.

    ``lines`` needs a ``month`` column besides the usual ones; lines without a month form a
    month of their own.  Missing quantities, prices and discounts count as 0.
    """
    keys = ["month", "category", "segment", "prod_id"]
    levels = {"total": 1, "category": 2, "segment": 3, "product": 4}
    sets = lines.groupingSets([[F.col(k) for k in keys[:n]] for n in levels.values()], *keys)
    level = F.element_at(F.array(*map(F.lit, levels)), 4 - F.bit_count(F.grouping_id()))
    money = F.sum(_revenue() * F.col("discount"))
    return sets.agg(
        level.alias("level"), F.count_distinct("txn_id").alias("transactions"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(_revenue()), F.lit(0)).cast("bigint").alias("revenue"),
        (F.coalesce(money, F.lit(0)).cast("double") / 100.0).alias("discount")).select(
        "month", "level", "category", "segment", "prod_id", "transactions", "quantity", "revenue", "discount")
