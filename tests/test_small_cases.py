"""Rows worked out by hand for rules that are easy to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillroll.functions.exprs import parse_id_list
from tillroll.operators.events import interval_at
from tillroll.operators.sequence import sequence_within
from tillroll.plans import bank, delivery, interest, loyalty, retail, subs, web
from tillroll.sources.writers import read_published, read_written, write_table

DAY = dt.date


def _saved(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_zero_padded_ids_are_read(spark):
    df = spark.createDataFrame([("00000000000000000000007, 8,x",)], "t string")
    assert df.select(parse_id_list(F.col("t"))).first()[0] == [7, 8]


def test_next_value_may_be_null_and_equal_rows_spread(spark):
    rows = [(1, i // 2, None if i % 3 else i) for i in range(40)] + [(2, 5, 5)] * 300
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = spark_rows(sequence_within(df, "k", ["t", "v"], ["v"], partitions=6).orderBy("k", "seq"))
    ones = sorted((r for r in rows if r[0] == 1), key=lambda r: (r[1], r[2] is not None, r[2] or 0))
    assert [r[3] for r in got if r[0] == 1] == list(range(1, 41))
    assert [r[4] for r in got if r[0] == 1] == [r[2] for r in ones[1:]] + [None]
    assert [r[3] for r in got if r[0] == 2] == list(range(1, 301))


def test_december_payment_is_credited_in_january(spark, tmp_path):
    _saved(spark, tmp_path, "subscriptions", [(1, 1, DAY(2020, 12, 20)), (1, 2, DAY(2021, 1, 5))],
           "customer_id bigint, plan_id int, start_date date")
    first = subs.payments(spark, str(tmp_path), 2021).orderBy("payment_date").first()
    assert (first.payment_date, float(first.amount), first.payment_order) == (DAY(2021, 1, 5), 10.0, 1)


def test_journey_lists_plans_in_order(spark, tmp_path):
    _saved(spark, tmp_path, "subscriptions", [(1, 1, DAY(2020, 8, 8)), (1, 0, DAY(2020, 8, 1)), (1, 0, DAY(2020, 8, 1))],
           "customer_id bigint, plan_id int, start_date date")
    assert spark_rows(subs.journey(spark, str(tmp_path))) == [(1, "trial 2020-08-01, basic monthly 2020-08-08")]


def test_latest_started_interval_counts(spark):
    visits = spark.createDataFrame([(i,) for i in (0, 2, 5, 9, 10)], "t int")
    spans = spark.createDataFrame([(3, "a", 1, 9), (2, "b", 5, 5), (1, "c", 5, 7), (4, "never", 9, 2)], "id int, name string, lo int, hi int")
    got = spark_rows(interval_at(visits, "t", spans, ["id", "name"], "lo", "hi", "id").orderBy("t"))
    assert got == [(0, None, None), (2, 3, "a"), (5, 1, "c"), (9, 3, "a"), (10, None, None)]


def test_later_steps_need_rising_numbers(spark, tmp_path):
    _saved(spark, tmp_path, "page_hierarchy", [(1, "Tea", "Drinks", 10), (2, "Checkout", None, None)],
           "page_id bigint, page_name string, product_category string, product_id bigint")
    steps = {"all": [(1, 1), (1, 2), (2, 1), (2, 3)], "late cart": [(1, 1), (2, 1), (1, 2), (2, 3)],
             "cart first": [(1, 2), (1, 1), (2, 1), (2, 3)], "early purchase": [(1, 1), (1, 2), (2, 3), (2, 1)], "home": [(2, 4)]}
    rows = [(v, "c", page, kind, i, dt.datetime(2020, 1, 1)) for v, own in steps.items() for i, (page, kind) in enumerate(own)]
    _saved(spark, tmp_path, "page_events", rows + rows[:3], "visit_id string, cookie_id string, page_id bigint, event_type int, "
           "sequence_number int, event_time timestamp_ntz")
    got = spark_rows(web.funnel_fallout(spark, str(tmp_path)))
    assert [r[2] for r in got] == [5, 4, 3, 2, 1] and [r[3] for r in got] == [None, 20.0, 25.0, 33.33, 50.0]


def test_storage_follows_balances_through_idle_months(spark, tmp_path):
    _saved(spark, tmp_path, "customer_transactions", [(1, DAY(2020, 1, 31), "deposit", 60), (1, DAY(2020, 3, 2), "purchase", 90),
                                                      (2, DAY(2020, 3, 1), "deposit", 5)],
           "customer_id bigint, txn_date date, txn_type string, txn_amount bigint")
    got = spark_rows(bank.storage_needs(spark, str(tmp_path)).orderBy("month"))
    assert got == [(DAY(2020, 1, 1), 0, 0.0, 60), (DAY(2020, 2, 1), 60, 2.0, 60), (DAY(2020, 3, 1), 60, 60.0, 65)]


def test_retention_follows_cohorts_to_the_last_month(spark, tmp_path):
    _saved(spark, tmp_path, "subscriptions", [(1, 0, DAY(2020, 1, 30)), (1, 1, DAY(2020, 2, 6)), (1, 4, DAY(2020, 3, 1)),
                                              (1, 2, DAY(2020, 4, 30)), (2, 3, DAY(2020, 1, 1)), (3, 0, DAY(2020, 4, 1))],
           "customer_id bigint, plan_id int, start_date date")
    got = spark_rows(subs.cohort_retention(spark, str(tmp_path)).orderBy("cohort", "months_since"))
    january = [(DAY(2020, 1, 1), i, 2, n, 50.0 * n) for i, n in enumerate([1, 2, 1, 2])]
    assert got == [*january, (DAY(2020, 4, 1), 0, 1, 0, 0.0)]


def test_monthly_report_keeps_missing_groups_apart_from_totals(spark):
    lines = spark.createDataFrame([(1, 7, "a", None, 2, 10, 50, DAY(2020, 1, 1)), (1, 8, "a", "s", 1, None, 10, DAY(2020, 1, 1)),
                                   (2, 7, None, None, 3, 1, None, None)],
                                  "txn_id long, prod_id long, category string, segment string, qty int, price int, discount int, month date")
    got = spark_rows(retail.monthly_report(lines))
    assert (DAY(2020, 1, 1), "total", None, None, None, 1, 3, 20, 10.0) in got
    assert (DAY(2020, 1, 1), "segment", "a", None, None, 1, 2, 20, 10.0) in got
    assert [r[5:] for r in got if r[0] is None] == [(1, 3, 3, 0.0)] * 4 and len(got) == 4 + 6


def test_campaign_summary_keeps_every_visit(spark, sf_dir):
    assert web.campaign_summary(spark, sf_dir).drop("campaign_id", "campaign_name").exceptAll(
        web.visit_summary(spark, sf_dir)).count() == 0


def test_first_item_by_date_then_product(spark):
    sales = spark.createDataFrame([(1, DAY(2020, 1, 2), 9), (1, DAY(2020, 1, 2), 7), (1, DAY(2020, 1, 3), 1), (None, DAY(2020, 1, 1), 7)],
                                  "customer_id long, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "a", 1), (7, None, 1), (9, "c", 1)], "product_id long, product_name string, price int")
    assert spark_rows(loyalty.first_item(sales, menu)) == [(1, DAY(2020, 1, 2), 7, None)]


def test_pizzas_by_type_count_every_line(spark, odd_dir):
    rows = spark_rows(delivery.type_by_customer(spark, odd_dir))
    assert sum(r[3] for r in rows) == spark.read.parquet(f"{odd_dir}/customer_orders.parquet").count()


def test_sparse_totals_and_enriched_rows(spark, tmp_path):
    months = [f"{m:02d}-2019" for m in range(1, 7)]
    rows = [(1, m) for m in months] + [(2, "01-2019"), (2, None), (3, None), (None, "01-2019")]
    _saved(spark, tmp_path, "interest_metrics", [(i, m, 1.0, 1.0, 1, 1.0) for i, m in rows],
           "interest_id bigint, month_year string, composition double, index_value double, ranking bigint, percentile_ranking double")
    now = dt.datetime(2019, 1, 1)
    _saved(spark, tmp_path, "interest_map", [(1, "one ", "", now, now)],
           "id bigint, interest_name string, interest_summary string, created_at timestamp_ntz, last_modified timestamp_ntz")
    assert spark_rows(interest.sparse_totals(spark, str(tmp_path))) == [(3, 2)]
    got = spark_rows(interest.enriched(spark, str(tmp_path)))
    assert len(got) == len(rows) and {r[6] for r in got if r[0] == 1} == {"one "} and {r[6] for r in got if r[0] != 1} == {None}


def test_an_earlier_run_stays_readable(spark, tmp_path):
    first = read_written(spark, write_table(spark.range(3), str(tmp_path / "t")))
    write_table(spark.range(5), str(tmp_path / "t"))
    assert first.count() == 3 and read_published(spark, str(tmp_path / "t")).count() == 5


def test_couriers_sign_up_when_they_register(spark, tmp_path):
    rows = [(1, DAY(2021, 1, 7)), (1, DAY(2021, 1, 7)), (2, DAY(2021, 1, 8)), (3, DAY(2020, 12, 31)), (4, None), (5, DAY(2021, 1, 1))]
    _saved(spark, tmp_path, "runners", rows, "runner_id bigint, registration_date date")
    assert set(spark_rows(delivery.weekly_signups(spark, str(tmp_path)))) == {
        (DAY(2021, 1, 1), 2), (DAY(2021, 1, 8), 1), (DAY(2020, 12, 25), 1), (None, 1)}
