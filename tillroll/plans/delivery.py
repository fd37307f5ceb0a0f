"""Food delivery: order lines, courier trips, recipes, ingredients and revenue.

``customer_orders`` has one row per pizza (identical rows are real repeated
pizzas); exclusions and extras are hand-typed comma-separated topping ids
with many spellings of "none".  ``runner_orders`` has one courier trip per
order as typed text (units, 'null' markers).  ``pizza_recipes`` is a small
fixed table of standard toppings.  Cleaning happens once, in a projection,
and every analysis reads the typed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    hour_of, leading_number, minutes_crossed, parse_id_list, parse_timestamp_ntz, round_half_up,
    round_ratio, weekday_name,
)
from tillroll.functions.sqltext import ratio_sql, round_sql
from tillroll.operators.sequence import sequence_within
from tillroll.operators.shape import normalize_nulls, time_buckets
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table

# Prices of a pizza: the first recipe costs more than all others; extras cost 1 each.
PRICE_FIRST_PIZZA, PRICE_OTHER_PIZZA, PRICE_PER_EXTRA = 12, 10, 1
FIRST_PIZZA_ID = 1
COURIER_PAY_PER_KM = "0.30"
LINE_COLUMNS = ["order_id", "line_no", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
TRIP_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation", "cancelled"]

# ---------------------------------------------------------------- cleaning


LINE_ORDER = ["pizza_id", "exclusions", "extras", "order_time", "customer_id"]


def typed_lines(raw: DataFrame) -> DataFrame:
    """Order lines with exclusion and extra lists parsed (one row per input row)."""
    return raw.select(
        "order_id", "customer_id", "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"), "order_time")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines, each numbered within its order (line_no 1..n).

    Numbering follows a sort on all raw columns, so identical lines stay
    separate rows and the result does not depend on partitioning; it is
    computed on range partitions, so a very large order is split across tasks.
    """
    numbered = sequence_within(raw, "order_id", LINE_ORDER, seq_col="line_no")
    return numbered.select(
        "order_id", F.col("line_no").cast("int").alias("line_no"), "customer_id", "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"), "order_time")


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed lines without numbering, for analyses that do not report line_no."""
    return typed_lines(read_table(spark, sf_dir, "customer_orders"))


def _numbered_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, sf_dir, "customer_orders"))


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the typed order lines."""
    path = write_table(_numbered_lines(spark, sf_dir), output_dir(spark, sf_dir, "delivery_order_lines"))
    return read_written(spark, path).select(*LINE_COLUMNS)


def split_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed trips, quarantined raw trips), exact repeats dropped first.

    Quarantined: no order or runner id, or not cancelled yet no readable
    pickup time.
    """
    distinct = raw.dropDuplicates()
    text = ["pickup_time", "distance", "duration", "cancellation"]
    cleaned = normalize_nulls(distinct.select("*", *[F.col(c).alias(f"__raw_{c}") for c in raw.columns]), text)
    pickup = parse_timestamp_ntz(F.col("pickup_time"))
    typed = cleaned.select(
        "order_id", "runner_id",
        pickup.alias("pickup_time"),
        leading_number(F.col("distance")).alias("distance_km"),
        leading_number(F.col("duration"), integer=True).alias("duration_min"),
        "cancellation",
        F.col("cancellation").isNotNull().alias("cancelled"),
        *[f"__raw_{c}" for c in raw.columns])
    bad = (F.col("order_id").isNull() | F.col("runner_id").isNull()
           | (~F.col("cancelled") & F.col("pickup_time").isNull()))
    trips = typed.filter(~bad).select(*TRIP_COLUMNS)
    quarantine = typed.filter(bad).select(*[F.col(f"__raw_{c}").alias(c) for c in raw.columns])
    return trips, quarantine


def _trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_trips(read_table(spark, sf_dir, "runner_orders"))[0]


def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed trips and the trip quarantine; return the typed trips."""
    trips, bad = split_trips(read_table(spark, sf_dir, "runner_orders"))
    write_table(bad, output_dir(spark, sf_dir, "delivery_trip_quarantine"))
    path = write_table(trips, output_dir(spark, sf_dir, "delivery_trips"))
    return read_written(spark, path).select(*TRIP_COLUMNS)


def delivered_trips(trips: DataFrame) -> DataFrame:
    """Trips that were delivered: not cancelled and picked up."""
    return trips.filter(~F.col("cancelled") & F.col("pickup_time").isNotNull())


def delivered_lines(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Order lines of delivered orders (repeated lines kept)."""
    orders = delivered_trips(trips).select("order_id").distinct()
    return lines.join(orders, "order_id", "left_semi")


def _delivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    return delivered_lines(_lines(spark, sf_dir), _trips(spark, sf_dir))


def _recipes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recipes with parsed topping ids (a fixed, tiny table: broadcast)."""
    recipes = read_table(spark, sf_dir, "pizza_recipes")
    return F.broadcast(recipes.select("pizza_id", "pizza_name",
                                      parse_id_list(F.col("toppings")).alias("topping_ids")))


CLEAN_PARTS_SQL = r"""
WITH lines AS (
  SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS FIRST,
           exclusions NULLS FIRST, extras NULLS FIRST, order_time NULLS FIRST, customer_id NULLS FIRST))::INT AS line_no,
         customer_id, pizza_id, order_time,
         list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: try_cast(trim(t) AS BIGINT)),
                     lambda x: x IS NOT NULL) AS exclusions,
         list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: try_cast(trim(t) AS BIGINT)),
                     lambda x: x IS NOT NULL) AS extras
  FROM customer_orders),
rt AS (
  SELECT DISTINCT * FROM runner_orders),
typed AS (
  SELECT order_id, runner_id,
         try_strptime(CASE WHEN lower(trim(pickup_time)) IN ('', 'null', 'nan') THEN NULL ELSE trim(pickup_time) END,
                      '%Y-%m-%d %H:%M:%S') AS pickup_time,
         try_cast(nullif(regexp_extract(coalesce(CASE WHEN lower(trim(distance)) IN ('', 'null', 'nan') THEN NULL
                  ELSE trim(distance) END, ''), '^\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS distance_km,
         try_cast(nullif(regexp_extract(coalesce(CASE WHEN lower(trim(duration)) IN ('', 'null', 'nan') THEN NULL
                  ELSE trim(duration) END, ''), '^\s*(\d+)', 1), '') AS INT) AS duration_min,
         CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan') THEN NULL
              ELSE trim(cancellation) END AS cancellation
  FROM rt),
trips AS (
  SELECT *, cancellation IS NOT NULL AS cancelled FROM typed
  WHERE order_id IS NOT NULL AND runner_id IS NOT NULL AND NOT (cancellation IS NULL AND pickup_time IS NULL)),
dtrips AS (SELECT * FROM trips WHERE NOT cancelled AND pickup_time IS NOT NULL),
dlines AS (SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM dtrips)),
recipes AS (
  SELECT pizza_id, pizza_name,
         list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: try_cast(trim(t) AS BIGINT)),
                     lambda x: x IS NOT NULL) AS topping_ids
  FROM pizza_recipes)
"""

CLEAN_ORDERS_SQL = CLEAN_PARTS_SQL + """
SELECT order_id, line_no, customer_id, pizza_id, exclusions, extras, order_time FROM lines
"""

CLEAN_TRIPS_SQL = CLEAN_PARTS_SQL + "SELECT * FROM trips"

# ---------------------------------------------------------------- orders


def delivered_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered pizzas per pizza type."""
    per = _delivered(spark, sf_dir).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("delivered"))
    names = _recipes(spark, sf_dir).select("pizza_id", "pizza_name")
    return per.join(names, "pizza_id", "left").select("pizza_id", "pizza_name", "delivered")


DELIVERED_BY_TYPE_SQL = CLEAN_PARTS_SQL + """
SELECT d.pizza_id, r.pizza_name, count(*) AS delivered FROM dlines d LEFT JOIN recipes r USING (pizza_id) GROUP BY 1, 2
"""


def type_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pizzas of each type that every customer ordered, delivered or not."""
    per = read_table(spark, sf_dir, "customer_orders").groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("pizzas"))
    names = _recipes(spark, sf_dir).select("pizza_id", "pizza_name")
    return per.join(names, "pizza_id", "left").select("customer_id", "pizza_id", "pizza_name", "pizzas")


def changes_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered pizzas with and without changes per customer."""
    has_ex, has_extra = F.size("exclusions") > 0, F.size("extras") > 0
    return _delivered(spark, sf_dir).groupBy("customer_id").agg(
        F.count_if(has_ex | has_extra).alias("changed"),
        F.count_if(~has_ex & ~has_extra).alias("unchanged"),
        F.count_if(has_ex & has_extra).alias("both"))


CHANGES_BY_CUSTOMER_SQL = CLEAN_PARTS_SQL + """
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed,
       count(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS unchanged,
       count(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS both
FROM dlines GROUP BY 1
"""


def hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pizzas ordered per hour of the day."""
    lines = read_table(spark, sf_dir, "customer_orders").filter(F.col("order_time").isNotNull())
    return lines.groupBy(hour_of(F.col("order_time")).alias("hour")).agg(F.count(F.lit(1)).alias("pizzas"))


HOURLY_VOLUME_SQL = """
SELECT hour(order_time)::INT AS hour, count(*) AS pizzas FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""


def weekday_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pizzas ordered per day of the week."""
    lines = read_table(spark, sf_dir, "customer_orders").filter(F.col("order_time").isNotNull())
    return lines.groupBy(weekday_name(F.col("order_time")).alias("weekday")).agg(F.count(F.lit(1)).alias("pizzas"))


WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS weekday, count(*) AS pizzas FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""


def _trip_order() -> Column:
    """Order among an order's delivered trips: earliest pickup, then the other fields, missing last."""
    return F.struct("pickup_time", "runner_id", F.coalesce(F.col("distance_km"), F.lit(float("inf"))),
                    F.coalesce(F.col("duration_min"), F.lit(2 ** 31 - 1)))


def summary_rows(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per delivered order that has lines, with its chosen trip.

    Lines are reduced to order grain before the join, so the join is one
    row per order on each side.  Output includes distance_km for callers.
    """
    per_order = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizza_count"))
    trip = F.min_by(F.struct("runner_id", "pickup_time", "distance_km", "duration_min"), _trip_order())
    chosen = delivered_trips(trips).groupBy("order_id").agg(trip.alias("t")).select("order_id", "t.*")
    joined = per_order.join(chosen, "order_id")
    speed = F.when(F.col("duration_min") > 0, speed_kmh(F.col("distance_km"), F.col("duration_min"), 1))
    return joined.select(
        "order_id", "customer_id", "runner_id", "order_time", "pickup_time",
        minutes_crossed(F.col("order_time"), F.col("pickup_time")).alias("mins_difference"),
        F.col("duration_min").alias("duration"), speed.alias("avg_speed"), "pizza_count", "distance_km",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time")).alias("wait"))


SUMMARY_COLUMNS = ["order_id", "customer_id", "runner_id", "order_time", "pickup_time", "mins_difference",
                   "duration", "avg_speed", "pizza_count"]


def speed_kmh(distance: Column, minutes: Column, scale: int) -> Column:
    """km per hour, rounded half away from zero exactly (distance taken to the metre's thousandth)."""
    micro_km = F.round(distance * 1_000_000).cast("bigint")
    return round_ratio(micro_km * 60, minutes.cast("bigint") * 1_000_000, scale, mult=1)


def _summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary_rows(_lines(spark, sf_dir), _trips(spark, sf_dir))


def order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one summary row per delivered order."""
    path = write_table(_summary(spark, sf_dir).select(*SUMMARY_COLUMNS),
                       output_dir(spark, sf_dir, "delivery_order_summary"))
    return read_written(spark, path).select(*SUMMARY_COLUMNS)


def _speed_sql(distance: str, minutes: str, scale: int) -> str:
    return ratio_sql(f"round({distance} * 1000000)::BIGINT * 60", f"{minutes}::BIGINT * 1000000", scale, 1)


SUMMARY_PARTS_SQL = """,
po AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizza_count
       FROM lines GROUP BY 1),
ch0 AS (SELECT order_id, arg_min({'runner_id': runner_id, 'pickup_time': pickup_time, 'distance_km': distance_km,
                                      'duration_min': duration_min}, (pickup_time, runner_id, coalesce(distance_km, 'inf'::DOUBLE), coalesce(duration_min, 2147483647))) AS t
        FROM dtrips GROUP BY 1),
ch AS (SELECT order_id, t.runner_id, t.pickup_time, t.distance_km, t.duration_min FROM ch0),
summary AS (
  SELECT order_id, customer_id, runner_id, order_time, pickup_time,
         date_diff('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time)) AS mins_difference,
         duration_min AS duration,
         CASE WHEN duration_min > 0 THEN """ + _speed_sql("distance_km", "duration_min", 1) + """ END AS avg_speed,
         pizza_count, distance_km,
         trunc((epoch_us(pickup_time) - epoch_us(order_time)) / 60000000)::BIGINT AS wait
  FROM po JOIN ch USING (order_id))
"""

ORDER_SUMMARY_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT order_id, customer_id, runner_id, order_time, pickup_time, mins_difference, duration, avg_speed, pizza_count
FROM summary
"""


def pickup_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean whole minutes from order to pickup per courier, at order grain."""
    return _summary(spark, sf_dir).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("wait").cast("double").alias("avg_minutes"))


PICKUP_MINUTES_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT runner_id, count(*) AS orders, avg(wait)::DOUBLE AS avg_minutes FROM summary GROUP BY 1
"""


def prep_by_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean wait by number of pizzas in the order."""
    return _summary(spark, sf_dir).groupBy(F.col("pizza_count").alias("pizzas")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("wait").cast("double").alias("avg_minutes"))


PREP_BY_SIZE_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT pizza_count AS pizzas, count(*) AS orders, avg(wait)::DOUBLE AS avg_minutes FROM summary GROUP BY 1
"""


def distance_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean delivery distance per customer, each order once."""
    rows = _summary(spark, sf_dir).filter(F.col("distance_km").isNotNull())
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                           F.avg("distance_km").cast("double").alias("avg_distance"))


DISTANCE_BY_CUSTOMER_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT customer_id, count(*) AS orders, avg(distance_km)::DOUBLE AS avg_distance FROM summary
WHERE distance_km IS NOT NULL GROUP BY 1
"""


def speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Speed of each delivery and the courier's mean speed.

    The courier mean is an aggregate joined back at courier grain rather
    than a window, so a courier with very many orders is not one task's sort.
    """
    rows = (_summary(spark, sf_dir).filter(F.col("avg_speed").isNotNull())
            .withColumn("raw_speed", F.col("distance_km") * 60.0 / F.col("duration")))
    per_runner = rows.groupBy("runner_id").agg(round_half_up(F.avg("raw_speed"), 2).alias("runner_avg_speed"))
    return rows.join(per_runner, "runner_id").select(
        "order_id", "runner_id", F.col("pizza_count").alias("pizzas"),
        speed_kmh(F.col("distance_km"), F.col("duration"), 2).alias("speed"), "runner_avg_speed")


SPEED_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT order_id, runner_id, pizza_count AS pizzas, """ + _speed_sql("distance_km", "duration", 2) + """ AS speed,
       """ + round_sql("avg(distance_km * 60.0 / duration) OVER (PARTITION BY runner_id)") + """ AS runner_avg_speed
FROM summary WHERE avg_speed IS NOT NULL
"""


def success_by_runner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct delivered (not cancelled) orders per courier."""
    trips = _trips(spark, sf_dir)
    return trips.groupBy("runner_id").agg(
        F.count_distinct(F.when(~F.col("cancelled"), F.col("order_id"))).alias("delivered"))


SUCCESS_BY_RUNNER_SQL = CLEAN_PARTS_SQL + """
SELECT runner_id, count(DISTINCT order_id) FILTER (WHERE NOT cancelled) AS delivered FROM trips GROUP BY 1
"""


def success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Percentage of each courier's assigned orders that were delivered."""
    trips = _trips(spark, sf_dir)
    ok = ~F.col("cancelled") & F.col("pickup_time").isNotNull()
    per = trips.groupBy("runner_id").agg(F.count_distinct("order_id").alias("assigned"),
                                         F.count_distinct(F.when(ok, F.col("order_id"))).alias("delivered"))
    return per.withColumn("success_pct", round_ratio(F.col("delivered"), F.col("assigned"), 0).cast("bigint"))


SUCCESS_RATE_SQL = CLEAN_PARTS_SQL + """,
p AS (SELECT runner_id, count(DISTINCT order_id) AS assigned,
             count(DISTINCT order_id) FILTER (WHERE NOT cancelled AND pickup_time IS NOT NULL) AS delivered
      FROM trips GROUP BY 1)
SELECT runner_id, assigned, delivered, (""" + ratio_sql("delivered", "assigned", 0) + """)::BIGINT AS success_pct
FROM p
"""

# ---------------------------------------------------------------- recipes and toppings


def recipe_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each pizza's standard topping ids in written order."""
    recipes = read_table(spark, sf_dir, "pizza_recipes")
    ids = parse_id_list(F.col("toppings"))
    return recipes.select("pizza_id", "pizza_name", ids.alias("topping_ids"),
                          F.size(ids).cast("int").alias("topping_count"))


RECIPE_TEXT_SQL = CLEAN_PARTS_SQL + "SELECT pizza_id, pizza_name, topping_ids, len(topping_ids)::INT AS topping_count FROM recipes"


def _top_topping(lines: DataFrame, column: str) -> DataFrame:
    ids = lines.select(F.explode(column).alias("topping_id"))
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("times"))
    return counts.orderBy(F.desc("times"), "topping_id").limit(1)


def top_extra(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topping most often added as an extra."""
    return _top_topping(_lines(spark, sf_dir), "extras")


TOP_EXTRA_SQL = CLEAN_PARTS_SQL + """
SELECT topping_id, count(*) AS times FROM (SELECT unnest(extras) AS topping_id FROM lines)
GROUP BY 1 ORDER BY times DESC, topping_id LIMIT 1
"""


def top_exclusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topping most often excluded."""
    return _top_topping(_lines(spark, sf_dir), "exclusions")


TOP_EXCLUSION_SQL = TOP_EXTRA_SQL.replace("unnest(extras)", "unnest(exclusions)")


def _id_text(ids: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.array_distinct(ids)), lambda x: x.cast("string")), ", ")


def order_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A readable label per order line: name, then excluded and extra ids."""
    lines = _numbered_lines(spark, sf_dir).join(_recipes(spark, sf_dir).select("pizza_id", "pizza_name"),
                                                "pizza_id", "left")
    label = F.concat(
        F.col("pizza_name"),
        F.when(F.size("exclusions") > 0, F.concat(F.lit(" - Exclude "), _id_text(F.col("exclusions")))).otherwise(""),
        F.when(F.size("extras") > 0, F.concat(F.lit(" - Extra "), _id_text(F.col("extras")))).otherwise(""))
    return lines.select("order_id", "line_no", "pizza_id", label.alias("order_item"))


ORDER_LABELS_SQL = CLEAN_PARTS_SQL + """
SELECT l.order_id, l.line_no, l.pizza_id,
       r.pizza_name
       || CASE WHEN len(exclusions) > 0 THEN ' - Exclude ' || array_to_string(list_sort(list_distinct(exclusions)), ', ')
               ELSE '' END
       || CASE WHEN len(extras) > 0 THEN ' - Extra ' || array_to_string(list_sort(list_distinct(extras)), ', ')
               ELSE '' END AS order_item
FROM lines l LEFT JOIN recipes r USING (pizza_id)
"""


def ingredient_ids(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per line, ``all_ids``: recipe toppings minus exclusions, then the extras.

    Array expressions on each line's short lists; the only join is with the
    broadcast fixed recipe table.
    """
    joined = lines.join(recipes.select("pizza_id", "topping_ids"), "pizza_id", "left")
    kept = F.filter(F.coalesce(F.col("topping_ids"), F.array().cast("array<bigint>")),
                    lambda t: ~F.array_contains(F.col("exclusions"), t))
    return joined.withColumn("all_ids", F.concat(kept, F.col("extras")))


def ingredient_counts(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per line, the (topping_id, count) list in id order.

    A count is the list length minus its length without that id, so each
    distinct id costs one native pass over the short list.
    """
    rows = ingredient_ids(lines, recipes)
    all_ids = F.col("all_ids")
    counted = F.transform(F.array_sort(F.array_distinct(all_ids)),
                          lambda t: F.struct(t.alias("topping_id"),
                                             (F.size(all_ids) - F.size(F.array_remove(all_ids, t))).alias("n")))
    return rows.withColumn("ingredients", counted)


def ingredient_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order line, the ingredient list in id order, doubled toppings as '2x'."""
    rows = ingredient_counts(_numbered_lines(spark, sf_dir), _recipes(spark, sf_dir))
    text = F.array_join(F.transform("ingredients", lambda s: F.when(
        s["n"] > 1, F.concat(s["n"].cast("string"), F.lit("x"), s["topping_id"].cast("string")))
        .otherwise(s["topping_id"].cast("string"))), ", ")
    return rows.select("order_id", "line_no", "pizza_id", text.alias("ingredients"))


def _ingredients_sql(source: str) -> str:
    return f""",
ing AS (
  SELECT l.*, list_concat(list_filter(coalesce(r.topping_ids, []::BIGINT[]), lambda t: NOT list_contains(l.exclusions, t)),
                          l.extras) AS all_ids
  FROM {source} l LEFT JOIN recipes r USING (pizza_id)),
cnt AS (
  SELECT *, list_transform(list_sort(list_distinct(all_ids)),
                           lambda t: {{'topping_id': t, 'n': len(list_filter(all_ids, lambda x: x = t))}}) AS ingredients
  FROM ing)
"""


INGREDIENT_LISTS_SQL = CLEAN_PARTS_SQL + _ingredients_sql("lines") + """
SELECT order_id, line_no, pizza_id,
       array_to_string(list_transform(ingredients, lambda s: CASE WHEN s.n > 1 THEN s.n::VARCHAR || 'x' || s.topping_id::VARCHAR
                                                           ELSE s.topping_id::VARCHAR END), ', ') AS ingredients
FROM cnt
"""


def ingredient_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total quantity of each topping used in delivered pizzas."""
    rows = ingredient_ids(_delivered(spark, sf_dir), _recipes(spark, sf_dir))
    used = rows.select(F.explode("all_ids").alias("topping_id"))
    return used.groupBy("topping_id").agg(F.count(F.lit(1)).alias("times_used"))


INGREDIENT_USAGE_SQL = CLEAN_PARTS_SQL + _ingredients_sql("dlines") + """
SELECT s.topping_id, sum(s.n)::BIGINT AS times_used FROM (SELECT unnest(ingredients) AS s FROM cnt) GROUP BY 1
"""


def _price() -> Column:
    return F.when(F.col("pizza_id") == FIRST_PIZZA_ID, PRICE_FIRST_PIZZA).otherwise(PRICE_OTHER_PIZZA)


def revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue of delivered pizzas, without and with the charge for extras."""
    lines = _delivered(spark, sf_dir)
    return lines.agg(F.sum(_price()).cast("bigint").alias("revenue"),
                     F.sum(_price() + PRICE_PER_EXTRA * F.size("extras")).cast("bigint").alias("revenue_with_extras"))


REVENUE_SQL = CLEAN_PARTS_SQL + """
SELECT sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END)::BIGINT AS revenue,
       sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras))::BIGINT AS revenue_with_extras
FROM dlines
"""


def net_profit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered revenue less courier pay per km, each order's distance once.

    Money is summed as decimals so cents are exact.
    """
    trips = _trips(spark, sf_dir)
    rev = delivered_lines(_lines(spark, sf_dir), trips).agg(F.sum(_price()).cast("bigint")).scalar()
    per_order = (delivered_trips(trips).groupBy("order_id")
                 .agg(F.min_by("distance_km", _trip_order()).alias("d")))
    km = F.coalesce(F.sum(F.col("d").cast("decimal(20,6)")), F.lit(0).cast("decimal(20,6)"))
    cost = km * F.lit(COURIER_PAY_PER_KM).cast("decimal(4,2)")
    out = per_order.agg(cost.alias("cost"))
    return out.select(rev.alias("revenue"),
                      F.round(F.col("cost"), 2).cast("double").alias("distance_cost"),
                      F.round(rev.cast("decimal(20,0)") - F.col("cost"), 2).cast("double").alias("profit"))


NET_PROFIT_SQL = CLEAN_PARTS_SQL + """,
d AS (SELECT order_id, arg_min({'d': distance_km}, (pickup_time, runner_id, coalesce(distance_km, 'inf'::DOUBLE), coalesce(duration_min, 2147483647))).d AS d
      FROM dtrips GROUP BY 1),
c AS (SELECT coalesce(sum(d::DECIMAL(20,6)), 0) * 0.30 AS cost FROM d),
r AS (SELECT sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END)::BIGINT AS revenue FROM dlines)
SELECT revenue, round(cost, 2)::DOUBLE AS distance_cost, round(revenue - cost, 2)::DOUBLE AS profit FROM r, c
"""


def weekly_signups(spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Courier sign-ups per 7-day period counted from ``start``.

    Each courier counts once, on their first registration date; earlier dates
    get earlier periods, and couriers without a date a row with a null week_start.
    Output: week_start (start + 7k), runners.
    """
    first = read_table(spark, sf_dir, "runners").groupBy("runner_id").agg(F.min("registration_date").alias("signed_up"))
    return time_buckets(first, "signed_up", start, 7, out="week_start", count_col="runners")


WEEKLY_SIGNUPS_SQL = """
WITH f AS (SELECT runner_id, min(registration_date) AS signed_up FROM runners GROUP BY 1)
SELECT (DATE '2021-01-01' + 7 * floor((signed_up - DATE '2021-01-01') / 7)::INT) AS week_start,
       count(*) AS runners FROM f GROUP BY 1
"""


def refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean lines and trips, then build the order summary, writing every table.

    Each write overwrites its own table, so rerunning after a stop gives the
    same tables.  Returns one row count per written table.
    """
    lines = read_written(spark, write_table(_numbered_lines(spark, sf_dir),
                                            output_dir(spark, sf_dir, "delivery_order_lines")))
    trips_df, bad = split_trips(read_table(spark, sf_dir, "runner_orders"))
    bad = read_written(spark, write_table(bad, output_dir(spark, sf_dir, "delivery_trip_quarantine")))
    trips = read_written(spark, write_table(trips_df, output_dir(spark, sf_dir, "delivery_trips")))
    summary = read_written(spark, write_table(summary_rows(lines, trips).select(*SUMMARY_COLUMNS),
                                              output_dir(spark, sf_dir, "delivery_order_summary")))
    parts = [("order_lines", lines), ("trips", trips), ("trip_quarantine", bad), ("order_summary", summary)]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


REFRESH_SQL = CLEAN_PARTS_SQL + SUMMARY_PARTS_SQL + """
SELECT 'order_lines' AS output, (SELECT count(*) FROM lines) AS row_count
UNION ALL SELECT 'trips', (SELECT count(*) FROM trips)
UNION ALL SELECT 'trip_quarantine', (SELECT count(*) FROM rt) - (SELECT count(*) FROM trips)
UNION ALL SELECT 'order_summary', (SELECT count(*) FROM summary)
"""


def order_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pizzas ordered, distinct orders, and the largest delivered order's size."""
    lines = _lines(spark, sf_dir)
    biggest = (delivered_lines(lines, _trips(spark, sf_dir)).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max("n")).scalar())
    return lines.agg(F.count(F.lit(1)).alias("pizzas"), F.count_distinct("order_id").alias("orders"),
                     biggest.alias("max_pizzas"))


ORDER_VOLUME_SQL = CLEAN_PARTS_SQL + """
SELECT count(*) AS pizzas, count(DISTINCT order_id) AS orders,
       (SELECT max(n) FROM (SELECT order_id, count(*) AS n FROM dlines GROUP BY 1)) AS max_pizzas
FROM lines
"""


def duration_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest, shortest and range of delivered trip durations in minutes."""
    trips = delivered_trips(_trips(spark, sf_dir))
    out = trips.agg(F.max("duration_min").alias("longest"), F.min("duration_min").alias("shortest"))
    return out.withColumn("duration_range", F.col("longest") - F.col("shortest"))


DURATION_RANGE_SQL = CLEAN_PARTS_SQL + """
SELECT max(duration_min) AS longest, min(duration_min) AS shortest, max(duration_min) - min(duration_min) AS duration_range
FROM dtrips
"""
