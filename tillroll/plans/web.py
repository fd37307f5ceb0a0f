"""Web shop clickstream: ingestion, visit summaries and the product funnel.

``page_events`` is the tracked event log (event types 1 view, 2 cart add,
3 purchase, 4 ad impression, 5 ad click).  About half a percent of its rows
are resent copies, so every analysis first drops exact repeats.
``page_hierarchy`` is a small fixed page dimension; ``web_users`` maps
cookies to users.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import month_start, round_half_up, round_ratio, safe_ratio
from tillroll.functions.sqltext import ratio_sql, round_sql
from tillroll.operators.core import ranked_top
from tillroll.operators.funnel import AD_CLICK, AD_IMPRESSION, CART_ADD, PURCHASE, VIEW, product_funnel
from tillroll.operators.events import interval_at
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table

# Names of the tracked event types.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
EVENT_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]
FUNNEL_COLUMNS = ["page_id", "page_name", "product_category", "views", "adds", "purchases", "abandoned"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Events without exact repeats, each visit's rows together.

    Copies of an event share its visit, so one shuffle by visit is enough to find them, and
    later steps by visit need no other.  Neighbouring rows then share their ids, which makes
    them less than half as large in a compressed shuffle as rows spread by all columns.
    """
    return events.repartition("visit_id").dropDuplicates()


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page events without exact repeats."""
    return distinct_events(read_table(spark, sf_dir, "page_events"))


def _pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "page_hierarchy")


def product_pages(pages: DataFrame) -> DataFrame:
    """Product pages of the page dimension (those with a product id)."""
    return pages.filter(F.col("product_id").isNotNull()).select("page_id", "page_name", "product_category")


# ---------------------------------------------------------------- users and visits

def user_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of distinct registered users."""
    return read_table(spark, sf_dir, "web_users").agg(F.count_distinct("user_id").alias("users"))


USER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS users FROM web_users"


def cookies_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users, distinct (user, cookie) pairs and their ratio."""
    users = read_table(spark, sf_dir, "web_users").dropDuplicates()
    out = users.agg(F.count_distinct("user_id").alias("users"),
                    F.count_distinct("user_id", "cookie_id").alias("cookies"))
    return out.withColumn("avg_cookies", safe_ratio(F.col("cookies"), F.col("users")))


COOKIES_PER_USER_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT (user_id, cookie_id)) FILTER
         (WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL) AS cookies,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL ELSE
         (count(DISTINCT (user_id, cookie_id)) FILTER (WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL))::DOUBLE
         / count(DISTINCT user_id) END AS avg_cookies
FROM web_users
"""


def visits_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct visits per month of each visit's first event."""
    events = read_table(spark, sf_dir, "page_events").filter(F.col("event_time").isNotNull())
    starts = events.groupBy("visit_id").agg(F.min("event_time").alias("t"))
    return starts.groupBy(month_start(F.col("t")).alias("month")).agg(F.count(F.lit(1)).alias("visits"))


VISITS_BY_MONTH_SQL = """
SELECT date_trunc('month', t)::DATE AS month, count(*) AS visits
FROM (SELECT visit_id, min(event_time) AS t FROM page_events WHERE event_time IS NOT NULL GROUP BY 1) GROUP BY 1
"""


def events_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event counts per event type (exact repeats once)."""
    name = F.lit(None).cast("string")
    for code, label in reversed(EVENT_NAMES.items()):
        name = F.when(F.col("event_type") == code, F.lit(label)).otherwise(name)
    per = _events(spark, sf_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return per.select("event_type", name.alias("event_name"), "events")


EVENTS_BY_TYPE_SQL = """
SELECT event_type, CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
                   WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name, count(*) AS events
FROM (SELECT DISTINCT * FROM page_events) GROUP BY 1
"""


def purchase_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of visits with a purchase event."""
    events = read_table(spark, sf_dir, "page_events")
    per = events.groupBy("visit_id").agg(F.max(F.col("event_type") == PURCHASE).alias("bought"))
    out = per.agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("bought")).alias("purchase_visits"))
    return out.withColumn("pct", round_ratio(F.col("purchase_visits"), F.col("visits")))


PURCHASE_RATE_SQL = """
WITH v AS (SELECT count(DISTINCT visit_id) AS visits,
                  count(DISTINCT visit_id) FILTER (WHERE event_type = 3) AS purchase_visits FROM page_events)
SELECT visits, purchase_visits, """ + ratio_sql("purchase_visits", "visits") + " AS pct FROM v"


def checkout_dropoff(spark: SparkSession, sf_dir: str, checkout: str = "Checkout") -> DataFrame:
    """Share of visits that viewed the checkout page without purchasing."""
    events = read_table(spark, sf_dir, "page_events")
    page = F.broadcast(_pages(spark, sf_dir).filter(F.col("page_name") == checkout).select("page_id"))
    tagged = events.join(page.withColumn("is_checkout", F.lit(True)), "page_id", "left")
    per = tagged.groupBy("visit_id").agg(
        F.max((F.col("event_type") == VIEW) & F.col("is_checkout").isNotNull()).alias("checkout"),
        F.max(F.col("event_type") == PURCHASE).alias("bought"))
    viewed = per.filter(F.col("checkout"))
    out = viewed.agg(F.count(F.lit(1)).alias("checkout_visits"), F.count_if(~F.col("bought")).alias("dropped"))
    return out.withColumn("pct", round_ratio(F.col("dropped"), F.col("checkout_visits")))


CHECKOUT_DROPOFF_SQL = """
WITH c AS (SELECT DISTINCT visit_id FROM page_events
           WHERE event_type = 1 AND page_id IN (SELECT page_id FROM page_hierarchy WHERE page_name = 'Checkout')),
b AS (SELECT DISTINCT visit_id FROM page_events WHERE event_type = 3),
t AS (SELECT count(*) AS checkout_visits, count(*) FILTER (WHERE visit_id NOT IN (SELECT visit_id FROM b)) AS dropped
      FROM c)
SELECT checkout_visits, dropped, """ + ratio_sql("dropped", "checkout_visits") + " AS pct FROM t"


def top_pages(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k pages with the most view events."""
    views = (_events(spark, sf_dir).filter(F.col("event_type") == VIEW)
             .groupBy("page_id").agg(F.count(F.lit(1)).alias("views")))
    top = ranked_top(views, [F.desc("views"), F.asc("page_id")], k)
    names = F.broadcast(_pages(spark, sf_dir).select("page_id", "page_name"))
    return top.join(names, "page_id", "left").select("rank", "page_id", "page_name", "views")


TOP_PAGES_SQL = """
WITH v AS (SELECT page_id, count(*) AS views FROM (SELECT DISTINCT * FROM page_events) WHERE event_type = 1
           GROUP BY 1),
r AS (SELECT (row_number() OVER (ORDER BY views DESC, page_id))::INT AS rank, * FROM v)
SELECT rank, r.page_id, p.page_name, views FROM r LEFT JOIN page_hierarchy p USING (page_id) WHERE rank <= 3
"""


def category_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page views and cart adds per product category (zeros for quiet categories)."""
    per_page = _events(spark, sf_dir).groupBy("page_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("v"), F.count_if(F.col("event_type") == CART_ADD).alias("a"))
    pages = F.broadcast(product_pages(_pages(spark, sf_dir)))
    joined = pages.join(per_page, "page_id", "left")
    return joined.groupBy("product_category").agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("page_views"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("cart_adds"))


CATEGORY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM page_events)
SELECT p.product_category, count(*) FILTER (WHERE e.event_type = 1) AS page_views,
       count(*) FILTER (WHERE e.event_type = 2) AS cart_adds
FROM page_hierarchy p LEFT JOIN e USING (page_id) WHERE p.product_id IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------- visit summary


VISIT_COLUMNS = ["visit_id", "user_id", "visit_start_time", "page_views", "cart_adds", "purchase",
                 "impressions", "clicks", "cart_products"]


def visit_aggregate(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per-visit counts, start time, smallest cookie and sorted cart items.

    One aggregate by visit; the page dimension is fixed-size and broadcast.
    Works on a static or a streaming DataFrame.
    """
    names = F.broadcast(product_pages(pages).select("page_id", F.col("page_name").alias("__product")))
    tagged = events.join(names, "page_id", "left")
    cart_item = F.when((F.col("event_type") == CART_ADD) & F.col("__product").isNotNull(),
                       F.struct("sequence_number", "event_time", "__product"))
    return tagged.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(F.col("event_type") == VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == CART_ADD).alias("cart_adds"),
        F.max(F.when(F.col("event_type") == PURCHASE, 1).otherwise(0)).cast("int").alias("purchase"),
        F.count_if(F.col("event_type") == AD_IMPRESSION).alias("impressions"),
        F.count_if(F.col("event_type") == AD_CLICK).alias("clicks"),
        F.collect_list(cart_item).alias("__cart"))


def attach_users(per_visit: DataFrame, users: DataFrame) -> DataFrame:
    """Finish visit rows: the cookie's smallest user and the ordered cart text."""
    cart = F.nullif(F.array_join(F.transform(F.array_sort("__cart"), lambda x: x["__product"]), ", "), F.lit(""))
    owners = users.filter(F.col("cookie_id").isNotNull()).groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))
    return (per_visit.join(owners, "cookie_id", "left")
            .withColumn("cart_products", cart).select(*VISIT_COLUMNS))


def visit_summary_of(events: DataFrame, pages: DataFrame, users: DataFrame) -> DataFrame:
    """One row per visit from repeat-free events.

    A single aggregate by visit gives the counts, the start time, the
    visit's smallest cookie and the cart list (ordered by sequence number,
    then time, then page name); the user comes from a join at visit grain
    with the cookie's smallest user.
    """
    return attach_users(visit_aggregate(events, pages), users)


def visit_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one summary row per visit."""
    summary = visit_summary_of(_events(spark, sf_dir), _pages(spark, sf_dir), read_table(spark, sf_dir, "web_users"))
    path = write_table(summary, output_dir(spark, sf_dir, "web_visits"))
    return read_written(spark, path)


def _campaign_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    visits = visit_summary_of(_events(spark, sf_dir), _pages(spark, sf_dir), read_table(spark, sf_dir, "web_users"))
    return interval_at(visits, "visit_start_time", read_table(spark, sf_dir, "campaigns"),
                       ["campaign_id", "campaign_name"], "start_date", "end_date", "campaign_id")


def campaign_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the visit summary with the campaign that ran when each visit started."""
    rows = _campaign_visits(spark, sf_dir)
    cols = [*VISIT_COLUMNS[:6], "campaign_id", "campaign_name", *VISIT_COLUMNS[6:]]
    path = write_table(rows.select(*cols), output_dir(spark, sf_dir, "web_campaign_visits"))
    return read_written(spark, path)


def campaign_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases and activity of visits with an ad click, only an impression or neither, per campaign."""
    contact = F.when(F.col("clicks") > 0, "click").when(F.col("impressions") > 0, "impression").otherwise("none")
    per = _campaign_visits(spark, sf_dir).groupBy("campaign_id", contact.alias("contact")).agg(
        F.min("campaign_name").alias("campaign_name"), F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("users"), F.sum("purchase").cast("bigint").alias("purchases"),
        F.avg("page_views").alias("avg_page_views"), F.avg("cart_adds").alias("avg_cart_adds"))
    return per.select("campaign_id", "contact", "campaign_name", "visits", "users", "purchases",
                      round_ratio(F.col("purchases"), F.col("visits")).alias("purchase_pct"),
                      "avg_page_views", "avg_cart_adds")


VISIT_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM page_events),
u AS (SELECT cookie_id, min(user_id) AS user_id FROM web_users WHERE cookie_id IS NOT NULL GROUP BY 1),
v AS (
  SELECT e.visit_id, min(e.cookie_id) AS cookie_id, min(e.event_time) AS visit_start_time,
         count(*) FILTER (WHERE e.event_type = 1) AS page_views,
         count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
         max(CASE WHEN e.event_type = 3 THEN 1 ELSE 0 END)::INT AS purchase,
         count(*) FILTER (WHERE e.event_type = 4) AS impressions,
         count(*) FILTER (WHERE e.event_type = 5) AS clicks,
         string_agg(p.page_name, ', ' ORDER BY e.sequence_number, e.event_time, p.page_name)
           FILTER (WHERE e.event_type = 2 AND p.product_id IS NOT NULL) AS cart_products
  FROM e LEFT JOIN page_hierarchy p USING (page_id) GROUP BY e.visit_id)
SELECT v.visit_id, u.user_id, visit_start_time, page_views, cart_adds, purchase, impressions, clicks, cart_products
FROM v LEFT JOIN u USING (cookie_id)
"""

CAMPAIGN_EFFECT_SQL = "WITH s AS (" + VISIT_SUMMARY_SQL + """),
m AS (SELECT s.*, (SELECT arg_max(campaign_id, (start_date, -campaign_id)) FROM campaigns
                   WHERE s.visit_start_time BETWEEN start_date AND end_date) AS campaign_id FROM s),
t AS (SELECT campaign_id, CASE WHEN clicks > 0 THEN 'click' WHEN impressions > 0 THEN 'impression' ELSE 'none' END AS contact,
             count(*) AS visits, count(DISTINCT user_id) AS users, sum(purchase)::BIGINT AS purchases,
             avg(page_views) AS avg_page_views, avg(cart_adds) AS avg_cart_adds FROM m GROUP BY 1, 2)
SELECT campaign_id, contact, (SELECT min(campaign_name) FROM campaigns c WHERE c.campaign_id = t.campaign_id) AS campaign_name,
       visits, users, purchases, """ + ratio_sql("purchases", "visits") + " AS purchase_pct, avg_page_views, avg_cart_adds FROM t"

# ---------------------------------------------------------------- funnel


STEPS = ["visit", "product view", "cart add", "checkout", "purchase"]


def funnel_fallout(spark: SparkSession, sf_dir: str, checkout: str = "Checkout") -> DataFrame:
    """Visits that get from arrival through view, cart and checkout to a purchase, and the loss at each step.

    A visit's first product view and last purchase bound the steps between them, so two
    aggregates per visit settle their order and no visit's events are sorted or collected.
    """
    pages = F.broadcast(_pages(spark, sf_dir).groupBy("page_id").agg(
        F.max(F.col("product_id").isNotNull()).alias("product"), F.max(F.col("page_name") == checkout).alias("checkout")))
    events = (read_table(spark, sf_dir, "page_events").filter(F.col("visit_id").isNotNull())
              .select("visit_id", "page_id", "event_type", F.col("sequence_number").alias("at")).join(pages, "page_id", "left"))
    at = lambda kind, *more: F.when(reduce(and_, more, F.col("event_type") == kind), F.col("at"))
    ends = events.groupBy("visit_id").agg(F.min(at(VIEW, F.col("product"))).alias("view"), F.max(at(PURCHASE)).alias("buy"))
    inner = events.join(ends, "visit_id").groupBy("visit_id", "view").agg(
        F.min(at(CART_ADD, F.col("product"), F.col("at") > F.col("view"))).alias("add"),
        F.max(at(VIEW, F.col("checkout"))).alias("out"),
        F.max(at(VIEW, F.col("checkout"), F.col("at") < F.col("buy"))).alias("out_before_buy"))
    reached = [F.lit(True), F.col("view").isNotNull(), F.col("add").isNotNull(), F.col("out") > F.col("add"),
               F.col("out_before_buy") > F.col("add")]
    counts = inner.agg(*[F.count_if(r).alias(f"n{i}") for i, r in enumerate(reached)])
    rows = F.array(*[F.struct(
        F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), F.col(f"n{i}").alias("visits"),
        (round_ratio(F.col(f"n{i - 1}") - F.col(f"n{i}"), F.col(f"n{i - 1}")) if i else F.lit(None).cast("double"))
        .alias("fallout_pct")) for i, name in enumerate(STEPS)])
    return counts.select(F.inline(rows))


FUNNEL_FALLOUT_SQL = """
WITH e AS (SELECT visit_id, event_type AS t, sequence_number AS q,
                  page_id IN (SELECT page_id FROM page_hierarchy WHERE product_id IS NOT NULL) AS product,
                  page_id IN (SELECT page_id FROM page_hierarchy WHERE page_name = 'Checkout') AS checkout
           FROM page_events WHERE visit_id IS NOT NULL),
a AS (SELECT visit_id, min(q) AS q FROM e WHERE t = 1 AND product AND q IS NOT NULL GROUP BY 1),
b AS (SELECT visit_id, min(e.q) AS q FROM e JOIN a USING (visit_id) WHERE t = 2 AND product AND e.q > a.q GROUP BY 1),
c AS (SELECT visit_id, min(e.q) AS q FROM e JOIN b USING (visit_id) WHERE t = 1 AND checkout AND e.q > b.q GROUP BY 1),
d AS (SELECT visit_id, min(e.q) AS q FROM e JOIN c USING (visit_id) WHERE t = 3 AND e.q > c.q GROUP BY 1),
n AS (SELECT 1 AS step, 'visit' AS step_name, count(DISTINCT visit_id) AS visits FROM e
      UNION ALL SELECT 2, 'product view', count(*) FROM a UNION ALL SELECT 3, 'cart add', count(*) FROM b
      UNION ALL SELECT 4, 'checkout', count(*) FROM c UNION ALL SELECT 5, 'purchase', count(*) FROM d),
p AS (SELECT *, lag(visits) OVER (ORDER BY step) AS had FROM n)
SELECT step, step_name, visits, CASE WHEN had IS NOT NULL THEN """ + ratio_sql("had - visits", "had") + " END AS fallout_pct FROM p"


def funnel_of(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The product funnel from repeat-free events."""
    return product_funnel(events, product_pages(pages)).select(*FUNNEL_COLUMNS)


def category_funnel_of(funnel: DataFrame) -> DataFrame:
    """The product funnel summed per product category."""
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "adds", "purchases", "abandoned")])


def _funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return funnel_of(_events(spark, sf_dir), _pages(spark, sf_dir))


def product_funnel_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the product funnel and its category roll-up; return the product funnel."""
    path = write_table(_funnel(spark, sf_dir), output_dir(spark, sf_dir, "web_product_funnel"))
    funnel = read_written(spark, path)
    write_table(category_funnel_of(funnel), output_dir(spark, sf_dir, "web_category_funnel"))
    return funnel.select(*FUNNEL_COLUMNS)


_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM page_events),
b AS (SELECT DISTINCT visit_id FROM e WHERE event_type = 3),
f AS (
  SELECT p.page_id, p.page_name, p.product_category,
         count(e.visit_id) FILTER (WHERE e.event_type = 1) AS views,
         count(e.visit_id) FILTER (WHERE e.event_type = 2) AS adds,
         count(e.visit_id) FILTER (WHERE e.event_type = 2 AND e.visit_id IN (SELECT visit_id FROM b)) AS purchases,
         count(e.visit_id) FILTER (WHERE e.event_type = 2 AND e.visit_id NOT IN (SELECT visit_id FROM b)) AS abandoned
  FROM page_hierarchy p LEFT JOIN e USING (page_id) WHERE p.product_id IS NOT NULL
  GROUP BY 1, 2, 3)
"""

PRODUCT_FUNNEL_SQL = _FUNNEL_SQL + "SELECT * FROM f"


def category_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The funnel summed per product category."""
    return category_funnel_of(_funnel(spark, sf_dir))


CATEGORY_FUNNEL_SQL = _FUNNEL_SQL + """
SELECT product_category, sum(views)::BIGINT AS views, sum(adds)::BIGINT AS adds,
       sum(purchases)::BIGINT AS purchases, sum(abandoned)::BIGINT AS abandoned FROM f GROUP BY 1
"""


def top_purchased(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k products most often in carts of purchasing visits."""
    top = ranked_top(_funnel(spark, sf_dir), [F.desc("purchases"), F.asc("page_id")], k)
    return top.select("rank", "page_id", "page_name", "product_category", "purchases")


TOP_PURCHASED_SQL = _FUNNEL_SQL + """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY purchases DESC, page_id))::INT AS rank,
                      page_id, page_name, product_category, purchases FROM f) WHERE rank <= 3
"""


def funnel_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Competition ranks of each product by views, adds and purchases.

    The windows span one row per product page, a small fixed set.
    """
    f = _funnel(spark, sf_dir)
    ranks = {"view_rank": "views", "add_rank": "adds", "purchase_rank": "purchases"}
    for out, c in ranks.items():
        f = f.withColumn(out, F.rank().over(Window.orderBy(F.desc(c))).cast("int"))
    return f.select("page_id", "page_name", "views", "adds", "purchases", *ranks)


FUNNEL_LEADERS_SQL = _FUNNEL_SQL + """
SELECT page_id, page_name, views, adds, purchases,
       (rank() OVER (ORDER BY views DESC))::INT AS view_rank,
       (rank() OVER (ORDER BY adds DESC))::INT AS add_rank,
       (rank() OVER (ORDER BY purchases DESC))::INT AS purchase_rank
FROM f
"""


def most_abandoned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product whose cart adds were most often abandoned."""
    return (_funnel(spark, sf_dir).orderBy(F.desc("abandoned"), "page_id").limit(1)
            .select("page_id", "page_name", "product_category", "abandoned"))


MOST_ABANDONED_SQL = _FUNNEL_SQL + """
SELECT page_id, page_name, product_category, abandoned FROM f ORDER BY abandoned DESC, page_id LIMIT 1
"""


def best_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product with the highest purchases per view."""
    f = _funnel(spark, sf_dir).filter(F.col("views") > 0)
    best = f.orderBy(F.desc(F.col("purchases") / F.col("views")), "page_id").limit(1)
    return best.select("page_id", "page_name", "product_category",
                       round_ratio(F.col("purchases"), F.col("views")).alias("pct"))


BEST_CONVERSION_SQL = _FUNNEL_SQL + """
SELECT page_id, page_name, product_category, """ + ratio_sql("purchases", "views") + """ AS pct
FROM f WHERE views > 0 ORDER BY purchases::DOUBLE / views DESC, page_id LIMIT 1
"""


def view_to_cart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted mean over products of 100 * adds / views."""
    f = _funnel(spark, sf_dir).filter(F.col("views") > 0)
    return f.agg(round_half_up(F.avg(100.0 * F.col("adds") / F.col("views")), 2).alias("pct"))


VIEW_TO_CART_SQL = _FUNNEL_SQL + "SELECT " + round_sql("avg(100.0 * adds / views)") + \
    " AS pct FROM f WHERE views > 0"


def cart_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unweighted mean over products of 100 * purchases / adds."""
    f = _funnel(spark, sf_dir).filter(F.col("adds") > 0)
    return f.agg(round_half_up(F.avg(100.0 * F.col("purchases") / F.col("adds")), 2).alias("pct"))


CART_TO_PURCHASE_SQL = _FUNNEL_SQL + "SELECT " + round_sql("avg(100.0 * purchases / adds)") + \
    " AS pct FROM f WHERE adds > 0"

# ---------------------------------------------------------------- ingestion


def split_events(raw: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid events with event_date, invalid rows with repeats).

    Valid: the four identifying fields present, a known event type and a
    page of the page dimension (fixed-size, broadcast for the check).
    """
    known = F.broadcast(pages.select("page_id").distinct().withColumn("__known", F.lit(True)))
    checked = raw.join(known, "page_id", "left")
    ok = (F.col("visit_id").isNotNull() & F.col("cookie_id").isNotNull() & F.col("event_time").isNotNull()
          & F.col("sequence_number").isNotNull() & F.col("event_type").isin(*EVENT_NAMES)
          & F.col("__known").isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    valid = distinct_events(checked.filter(ok).select(*EVENT_COLUMNS)).withColumn("event_date", F.to_date("event_time"))
    bad = checked.filter(~ok).select(*EVENT_COLUMNS)
    return valid, bad


def ingest(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean event table (partitioned by day) and its quarantine; return both."""
    valid, bad = split_events(read_table(spark, sf_dir, "page_events"), _pages(spark, sf_dir))
    bad_path = write_table(bad, output_dir(spark, sf_dir, "web_event_quarantine"))
    path = write_table(valid, output_dir(spark, sf_dir, "web_events"), partition_by=["event_date"])
    events = read_written(spark, path).select(*EVENT_COLUMNS, "event_date")
    return events, read_written(spark, bad_path)


def ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw events into the clean, deduplicated, day-partitioned table."""
    return ingest(spark, sf_dir)[0]


INGEST_EVENTS_SQL = """
SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time,
       event_time::DATE AS event_date
FROM page_events
WHERE visit_id IS NOT NULL AND cookie_id IS NOT NULL AND event_time IS NOT NULL AND sequence_number IS NOT NULL
  AND event_type IN (1, 2, 3, 4, 5) AND page_id IN (SELECT page_id FROM page_hierarchy)
"""


def nightly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest events, then rebuild visits and both funnels from the ingested rows.

    Every step overwrites its own table, so a rerun after a stop at any
    point gives the same tables.  Returns one row count per written table.
    """
    events, bad = ingest(spark, sf_dir)
    events = events.drop("event_date")
    pages = _pages(spark, sf_dir)
    visits = visit_summary_of(events, pages, read_table(spark, sf_dir, "web_users"))
    visits = read_written(spark, write_table(visits, output_dir(spark, sf_dir, "web_refresh_visits")))
    funnel = read_written(spark, write_table(funnel_of(events, pages),
                                             output_dir(spark, sf_dir, "web_refresh_product_funnel")))
    cats = read_written(spark, write_table(category_funnel_of(funnel),
                                           output_dir(spark, sf_dir, "web_refresh_category_funnel")))
    parts = [("events", events), ("quarantine", bad), ("visits", visits),
             ("product_funnel", funnel), ("category_funnel", cats)]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
              for name, df in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def distinct_cookies_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cookies and visits per month (HyperLogLog++ sketches).

    Each task builds fixed-size sketches that merge in the shuffle, so the
    cost per month does not grow with its number of distinct values; the
    relative standard deviation ``rsd`` keeps estimates well within 5%.
    """
    events = read_table(spark, sf_dir, "page_events").filter(F.col("event_time").isNotNull())
    return events.groupBy(month_start(F.col("event_time")).alias("month")).agg(
        F.approx_count_distinct("cookie_id", rsd).alias("cookies"),
        F.approx_count_distinct("visit_id", rsd).alias("visits"))


NIGHTLY_REFRESH_SQL = """
WITH chk AS (
  SELECT *, coalesce(visit_id IS NOT NULL AND cookie_id IS NOT NULL AND event_time IS NOT NULL
                     AND sequence_number IS NOT NULL AND event_type IN (1, 2, 3, 4, 5)
                     AND page_id IN (SELECT page_id FROM page_hierarchy), false) AS ok
  FROM page_events),
valid AS (SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time FROM chk WHERE ok)
SELECT 'events' AS output, (SELECT count(*) FROM valid) AS row_count
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM chk WHERE NOT ok)
UNION ALL SELECT 'visits', (SELECT count(DISTINCT visit_id) FROM valid)
UNION ALL SELECT 'product_funnel', (SELECT count(*) FROM page_hierarchy WHERE product_id IS NOT NULL)
UNION ALL SELECT 'category_funnel',
          (SELECT count(*) FROM (SELECT DISTINCT product_category FROM page_hierarchy WHERE product_id IS NOT NULL))
"""
