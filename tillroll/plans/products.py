"""Product sales: lines valued at the price of the day, totals up a product tree, and what sells together.

``product_records`` holds three kinds of record: nodes of the tree, prices and sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.asof import asof_join
from tillroll.operators.hierarchy import ancestors
from tillroll.operators.itemsets import frequent_sets
from tillroll.sources.tables import read_table


def _records(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    return read_table(spark, sf_dir, "product_records").where(F.col("kind") == kind)


def priced_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sales line with the price that was valid when it was sold, its revenue and its discount."""
    lines = _records(spark, sf_dir, "sale").select("txn_id", "product_id", "qty", "discount", F.col("record_time").alias("txn_time"))
    prices = _records(spark, sf_dir, "price").where("price is not null")
    priced = asof_join(lines, prices, "product_id", "txn_time", "record_time", ["price"], prefer=["price"])
    revenue = F.col("qty") * F.col("price")
    return priced.withColumn("revenue", revenue).withColumn(
        "discount_amount", (revenue * F.coalesce("discount", F.lit(0))).cast("double") / 100)


PRICED_SALES_SQL = """
WITH p AS (SELECT product_id, record_time, max(price) AS price FROM product_records WHERE kind = 'price' AND price IS NOT NULL
           AND product_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT txn_id, product_id, qty, discount, record_time AS txn_time FROM product_records WHERE kind = 'sale')
SELECT s.*, p.price, s.qty * p.price AS revenue, (s.qty * p.price * coalesce(s.discount, 0))::DOUBLE / 100 AS discount_amount
FROM s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.txn_time >= p.record_time
"""


def category_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantity and revenue of every node of the product tree with all that hangs below it.

    ``status`` marks branches that hang on a missing parent (orphan) or run in a circle (cycle).
    """
    nodes = _records(spark, sf_dir, "node").select("id", "parent_id", "level_text")
    ways = ancestors(nodes, "id", "parent_id")
    sold = priced_sales(spark, sf_dir).groupBy(F.col("product_id").alias("node")).agg(
        F.sum("qty").alias("quantity"), F.sum("revenue").alias("revenue"))
    totals = ways.join(sold, "node").groupBy(F.col("up").alias("id")).agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))

    # The end of a chain is a root, or names a parent that is missing; a circle has no end.
    known = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("known"))
    above = nodes.join(known, "parent_id", "left").select(
        F.col("id").alias("up"), "level_text", F.when(F.col("parent_id").isNull(), "ok").when(F.col("known").isNull(), "orphan").alias("end"))
    names = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), F.coalesce("level_text", F.lit("")).alias("text")))),
                        lambda x: x["text"])
    chains = ways.join(above, "up").groupBy(F.col("node").alias("id")).agg(
        F.coalesce(F.max("end"), F.lit("cycle")).alias("status"), F.max("steps").alias("depth"), F.array_join(names, " > ").alias("path"))
    ok = lambda c: F.when(F.col("status") == "ok", F.col(c)).alias(c)
    total = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return nodes.join(chains, "id").join(totals, "id", "left").select(
        "id", "parent_id", "status", ok("depth"), ok("path"), total("quantity"), total("revenue"))


CATEGORY_ROLLUP_SQL = "WITH RECURSIVE v AS (" + PRICED_SALES_SQL + """),
n AS (SELECT id, parent_id, coalesce(level_text, '') AS name FROM product_records WHERE kind = 'node'),
w(node, up) AS (SELECT id, id FROM n UNION SELECT w.node, p.id FROM w JOIN n c ON c.id = w.up JOIN n p ON p.id = c.parent_id),
d(id, depth, path) AS (SELECT id, 0, name FROM n WHERE parent_id IS NULL
                       UNION ALL SELECT n.id, depth + 1, path || ' > ' || name FROM d JOIN n ON n.parent_id = d.id),
o AS (SELECT DISTINCT w.node AS id FROM w JOIN n ON n.id = w.up WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM n)),
t AS (SELECT product_id AS node, sum(qty) AS quantity, sum(revenue) AS revenue FROM v GROUP BY 1),
s AS (SELECT up AS id, sum(quantity) AS quantity, sum(revenue) AS revenue FROM w JOIN t USING (node) GROUP BY 1)
SELECT n.id, parent_id, CASE WHEN d.id IS NOT NULL THEN 'ok' WHEN o.id IS NOT NULL THEN 'orphan' ELSE 'cycle' END AS status,
       depth, path, coalesce(quantity, 0)::BIGINT AS quantity, coalesce(revenue, 0)::BIGINT AS revenue
FROM n LEFT JOIN d USING (id) LEFT JOIN o USING (id) LEFT JOIN s USING (id)
"""


def cross_sell(spark: SparkSession, sf_dir: str, largest: int = 4, per_mille: int = 1) -> DataFrame:
    """What to offer next to a basket of up to three products, from sets often bought together.

    A set counts if ``per_mille`` thousandths of all transactions, and at least two, hold it all.
    """
    lines = _records(spark, sf_dir, "sale").select("txn_id", "product_id").dropna()
    transactions = lines.agg(F.count_distinct("txn_id")).first()[0]
    sets = frequent_sets(lines, "txn_id", "product_id", largest, max(2, -(-per_mille * transactions // 1000)))
    offers = sets.where(F.size("items") > 1).select("*", F.explode("items").alias("offer")).select(
        F.array_except("items", F.array("offer")).alias("held"), "offer", F.col("baskets").alias("transactions"))
    alone = sets.select(F.col("items").alias("held"), F.col("baskets").alias("with_basket"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("offer"), F.col("baskets").alias("with_offer"))
    confidence = 100.0 * F.col("transactions") / F.col("with_basket")
    return offers.join(alone, "held").join(single, "offer").select(
        *[F.get("held", F.lit(n)).alias(f"product_{n + 1}") for n in range(largest - 1)], "offer", "transactions",
        confidence.alias("confidence"), (confidence / (100.0 * F.col("with_offer") / transactions)).alias("lift"))


CROSS_SELL_SQL = """
WITH l AS (SELECT DISTINCT txn_id AS t, product_id AS p FROM product_records WHERE kind = 'sale' AND txn_id IS NOT NULL AND product_id IS NOT NULL),
a AS (SELECT count(DISTINCT t) AS n FROM l),
f AS (SELECT p FROM l GROUP BY 1 HAVING count(*) >= greatest(2, (SELECT n FROM a) / 1000.0)),
k AS (SELECT l.* FROM l JOIN f USING (p)),
r AS (SELECT [p] AS s, count(*) AS c FROM k GROUP BY 1
      UNION ALL SELECT [a.p, b.p], count(*) FROM k a JOIN k b ON a.t = b.t AND a.p < b.p GROUP BY 1
      UNION ALL SELECT [a.p, b.p, c.p], count(*) FROM k a JOIN k b ON a.t = b.t AND a.p < b.p JOIN k c ON a.t = c.t AND b.p < c.p GROUP BY 1
      UNION ALL SELECT [a.p, b.p, c.p, d.p], count(*) FROM k a JOIN k b ON a.t = b.t AND a.p < b.p JOIN k c ON a.t = c.t AND b.p < c.p
                JOIN k d ON a.t = d.t AND c.p < d.p GROUP BY 1),
q AS (SELECT * FROM r WHERE c >= greatest(2, (SELECT n FROM a) / 1000.0)),
o AS (SELECT s, c, unnest(s) AS offer FROM q WHERE len(s) > 1),
b AS (SELECT list_filter(s, lambda x: x <> offer) AS held, offer, c FROM o)
SELECT held[1] AS product_1, held[2] AS product_2, held[3] AS product_3, offer, b.c AS transactions, 100.0 * b.c / h.c AS confidence,
       (100.0 * b.c / h.c) / (100.0 * i.c / (SELECT n FROM a)) AS lift
FROM b JOIN q h ON h.s = b.held JOIN q i ON i.s = [b.offer]
"""
