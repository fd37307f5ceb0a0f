"""Web shop figures over time: daily figures that follow newly arrived events, active visitors, sessions and what ad clicks lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.asof import asof_join
from tillroll.operators.funnel import AD_CLICK, CART_ADD, PURCHASE, VIEW
from tillroll.plans.web import distinct_events
from tillroll.session import checkpointed, output_dir
from tillroll.sources.increments import add_load, read_parts, update_parts
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table


def day_figures(events: DataFrame) -> DataFrame:
    """Events, visits, page views, cart adds and purchases per day; copies of an event count once."""
    of = lambda kind: F.count_if(F.col("event_type") == kind)
    return distinct_events(events).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visit_id").alias("visits"),
        of(VIEW).alias("page_views"), of(CART_ADD).alias("cart_adds"), of(PURCHASE).alias("purchases"))


def refresh_days(events: DataFrame, load: str, folder: str) -> DataFrame:
    """Take in one night's clean ``events`` (with event_date) and return the daily figures after it.

    Days without newly arrived events are neither read nor written.  ``load`` names the
    night: running it again, after a stop or by mistake, changes nothing.
    """
    spark = events.sparkSession
    add_load(events, f"{folder}/events", load, "event_date")
    update_parts(spark, f"{folder}/events", f"{folder}/days", "event_date", day_figures)
    return read_parts(spark, f"{folder}/days", "event_date")


def active_visitors(spark: SparkSession, sf_dir: str, week: int = 7, month: int = 28, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct cookies on each day, in the week and in the month that end with it.

    Events are read once, into a stored sketch of at most ``2 ** log2_registers`` bytes a day.
    Sketches merge without counting a visitor twice, so weeks and months need only those of
    their days.  The standard error is 1.04 / sqrt(2 ** log2_registers): 0.8 percent.
    """
    events = read_table(spark, sf_dir, "page_events").where("event_time is not null")
    daily = events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("cookie_id", F.lit(log2_registers)).alias("visitors"))
    stored = read_written(spark, write_table(daily, output_dir(spark, sf_dir, "web_daily_visitors")))
    days = stored.select("day").withColumn("shown", F.lit(True))
    spread = stored.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(month - 1)))).select(
        F.date_add("day", F.col("ahead")).alias("day"), "ahead", "visitors").join(days, "day", "left_semi")
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("visitors"))))
    return spread.groupBy("day").agg(within(1).alias("daily"), within(week).alias("weekly"), within(month).alias("monthly"))


ACTIVE_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT event_time::DATE AS day, cookie_id FROM page_events WHERE event_time IS NOT NULL),
days AS (SELECT DISTINCT day FROM d)
SELECT days.day, count(DISTINCT cookie_id) FILTER (WHERE d.day = days.day) AS daily,
       count(DISTINCT cookie_id) FILTER (WHERE d.day > days.day - 7) AS weekly, count(DISTINCT cookie_id) AS monthly
FROM days JOIN d ON d.day BETWEEN days.day - 27 AND days.day GROUP BY 1
"""


def _owners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user of each registered cookie."""
    users = read_table(spark, sf_dir, "web_users").where("cookie_id is not null and user_id is not null")
    return users.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))


def click_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ad click with the same person's next purchase, in whatever visit and on whichever of their cookies."""
    events = read_table(spark, sf_dir, "page_events").where(F.col("event_type").isin(AD_CLICK, PURCHASE)).dropDuplicates()
    person = F.coalesce(F.concat(F.lit("user "), "user_id"), F.concat(F.lit("cookie "), "cookie_id"))
    events = events.join(_owners(spark, sf_dir), "cookie_id", "left").withColumn("person", person)
    clicks = events.where(F.col("event_type") == AD_CLICK).select(
        "visit_id", "cookie_id", "page_id", "sequence_number", "event_time", "user_id", "person")
    bought = events.where(F.col("event_type") == PURCHASE).select("person", F.col("event_time").alias("purchase_time"))
    led = asof_join(clicks, bought, "person", "event_time", "purchase_time", ["purchase_time"], later=True)
    # All clicks up to a purchase share it as their next one, so the latest of these is the last.
    latest = led.where("purchase_time is not null").groupBy("person", "purchase_time").agg(F.max("event_time").alias("latest"))
    converted = led.join(latest, ["person", "purchase_time"]).withColumn("last_click", F.col("event_time") == F.col("latest"))
    others = led.where("purchase_time is null").withColumn("last_click", F.lit(False))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return converted.unionByName(others, allowMissingColumns=True).select(
        "visit_id", "cookie_id", "page_id", "sequence_number", "event_time", "user_id", "purchase_time",
        ((micros("purchase_time") - micros("event_time")) / 3.6e9).alias("hours"), "last_click")


CLICK_CONVERSIONS_SQL = """
WITH u AS (SELECT cookie_id, min(user_id) AS user_id FROM web_users WHERE cookie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
e AS (SELECT e.*, u.user_id, coalesce('u' || u.user_id, 'c' || e.cookie_id) AS person
      FROM (SELECT DISTINCT * FROM page_events WHERE event_type IN (3, 5)) e LEFT JOIN u USING (cookie_id)),
b AS (SELECT DISTINCT person, event_time AS purchase_time FROM e WHERE event_type = 3),
c AS (SELECT e.*, b.purchase_time FROM (SELECT * FROM e WHERE event_type = 5) e
      ASOF LEFT JOIN b ON e.person = b.person AND e.event_time <= b.purchase_time)
SELECT visit_id, cookie_id, page_id, sequence_number, event_time, user_id, purchase_time,
       (epoch_us(purchase_time) - epoch_us(event_time)) / 3.6e9 AS hours,
       purchase_time IS NOT NULL AND event_time = max(event_time) OVER (PARTITION BY person, purchase_time) AS last_click
FROM c
"""


def user_sessions(spark: SparkSession, sf_dir: str, idle: str = "30 minutes") -> DataFrame:
    """Browsing sessions of each registered user over all their cookies, rebuilt from event times.

    A session ends when more than ``idle`` passes without an event, whatever visits were recorded.
    Events of a user within one slot of that length always share a session.  So only slots are put
    in order, of which a user has no more than time holds, however many events they have.
    """
    slot = F.window("event_time", idle)["start"]
    events = distinct_events(read_table(spark, sf_dir, "page_events").where("event_time is not null"))
    parts = events.groupBy("visit_id", "cookie_id", slot.alias("slot")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"))
    parts = checkpointed(parts.join(_owners(spark, sf_dir), "cookie_id"))
    slots = parts.groupBy("user_id", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    goes_on = F.col("start") <= F.lag("end").over(by_time) + F.expr(f"interval {idle}")
    slots = slots.withColumn("opened", F.when(goes_on, None).otherwise(F.col("start"))).select(
        "user_id", "slot", F.last("opened", ignorenulls=True).over(by_time).alias("session_start"))
    return parts.join(slots, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("events").alias("events"), F.count_distinct("cookie_id").alias("cookies"),
        F.count_distinct("visit_id").alias("visits"), F.sum("purchases").alias("purchases"))


USER_SESSIONS_SQL = """
WITH u AS (SELECT cookie_id, min(user_id) AS user_id FROM web_users WHERE cookie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
e AS (SELECT u.user_id, e.* FROM (SELECT DISTINCT * FROM page_events WHERE event_time IS NOT NULL) e JOIN u USING (cookie_id)),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(first) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT cookie_id) AS cookies, count(DISTINCT visit_id) AS visits, count(*) FILTER (WHERE event_type = 3) AS purchases
FROM s GROUP BY user_id, session
"""
