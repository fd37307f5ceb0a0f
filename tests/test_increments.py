"""Loads that arrive night after night, and the daily figures that follow them; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.plans import web_daily
from tillroll.sources import increments


def _events(spark, *rows):
    return spark.createDataFrame([(v, t, d) for v, t, d in rows], "visit_id string, event_type int, event_date string").withColumn(
        "event_date", F.col("event_date").cast("date"))


def _rows(df):
    return sorted((str(r.event_date), r.events, r.visits, r.purchases, r.written_by) for r in df.collect())


def test_only_touched_days_are_rewritten(spark, tmp_path):
    folder = str(tmp_path)
    web_daily.refresh_days(_events(spark, ("a", 1, "2020-01-01"), ("b", 3, "2020-01-01"), ("c", 1, "2020-01-02")), "one", folder)
    late = _events(spark, ("a", 3, "2020-01-01"), ("a", 1, "2020-01-01"), ("d", 1, "2020-01-03"))  # its second row was sent before
    want = [("2020-01-01", 3, 2, 2, 2), ("2020-01-02", 1, 1, 0, 1), ("2020-01-03", 1, 1, 0, 2)]
    assert _rows(web_daily.refresh_days(late, "two", folder)) == want
    assert _rows(web_daily.refresh_days(late, "two", folder)) == want  # the same night again
    assert increments.update_parts(spark, f"{folder}/events", f"{folder}/days", "event_date", web_daily.day_figures) == []


@pytest.mark.parametrize("stop_at", ["load", "summary"])
def test_a_stop_before_publishing_leaves_no_trace(spark, tmp_path, monkeypatch, stop_at):
    folder, publish, schema = str(tmp_path), increments._publish, {"load": increments._LOADS, "summary": increments._RUNS}[stop_at]
    first = _events(spark, ("a", 1, "2020-01-01"))
    web_daily.refresh_days(first, "one", folder)

    def stopped(spark, path, row, kind):
        if kind == schema:
            raise KeyboardInterrupt
        publish(spark, path, row, kind)
    more = _events(spark, ("b", 1, "2020-01-01"), ("b", 1, "2020-01-02"))
    monkeypatch.setattr(increments, "_publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        web_daily.refresh_days(more, "two", folder)
    monkeypatch.setattr(increments, "_publish", publish)
    assert _rows(increments.read_parts(spark, f"{folder}/days", "event_date")) == [("2020-01-01", 1, 1, 0, 1)]
    assert _rows(web_daily.refresh_days(more, "two", folder)) == [("2020-01-01", 2, 2, 0, 2), ("2020-01-02", 1, 1, 0, 2)]


def test_visitor_estimates_are_close(spark, sf_dir, duck):
    want = {r[0]: r[1:] for r in duck.execute(web_daily.ACTIVE_VISITORS_SQL).fetchall()}
    got = {r[0]: r[1:] for r in spark_rows(web_daily.active_visitors(spark, sf_dir))}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for day in want for g, w in zip(got[day], want[day]))


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_sessions_match_sql(spark, request, tables):
    con = request.getfixturevalue("duck" if tables == "sf_dir" else "duck_odd")
    assert_matches_sql(web_daily.user_sessions(spark, request.getfixturevalue(tables)), con, web_daily.USER_SESSIONS_SQL)


def test_a_gap_of_exactly_the_limit_stays_in_the_session(spark, tmp_path):
    events = [("v", "k1", 1, 1, 1, "2020-01-01 10:00:00"), ("w", "k2", 1, 3, 1, "2020-01-01 10:30:00"), ("w", "k2", 1, 1, 2, "2020-01-01 11:00:01")]
    spark.createDataFrame(events, "visit_id string, cookie_id string, page_id long, event_type int, sequence_number int, event_time string").withColumn(
        "event_time", F.col("event_time").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/page_events.parquet")
    spark.createDataFrame([(7, "k1"), (7, "k2")], "user_id long, cookie_id string").write.parquet(f"{tmp_path}/web_users.parquet")
    got = sorted((r[3:]) for r in spark_rows(web_daily.user_sessions(spark, str(tmp_path))))
    assert_same_rows(got, [(2, 2, 2, 1), (1, 1, 1, 0)])


def test_a_busy_users_events_are_not_put_in_order_by_one_task(spark, tmp_path):
    spark.range(5000).selectExpr(  # one user who is active for 83 hours without a break
        "string(id div 10) visit_id", "'k' cookie_id", "1L page_id", "if(id % 10 = 9, 3, 1) event_type", "int(id % 10) sequence_number",
        "cast(timestamp'2020-01-01' + make_dt_interval(0, 0, id) as timestamp_ntz) event_time").write.parquet(f"{tmp_path}/page_events.parquet")
    spark.createDataFrame([(7, "k")], "user_id long, cookie_id string").write.parquet(f"{tmp_path}/web_users.parquet")
    sessions = web_daily.user_sessions(spark, str(tmp_path))
    assert_same_rows([r[3:] for r in spark_rows(sessions)], [(5000, 1, 500, 500)])
    assert "Sessions" not in sessions._jdf.queryExecution().executedPlan().toString()  # session windows sort all events of a user
