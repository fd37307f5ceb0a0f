"""Interest metric analyses against their reference SQL, plus pruning laws."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from tillroll.plans import interest
from tillroll.sources.tables import read_table

CASES = [
    (interest.clean_metrics, interest.CLEAN_METRICS_SQL),
    (interest.pruned, interest.PRUNED_SQL),
    (interest.rows_by_month, interest.ROWS_BY_MONTH_SQL),
    (interest.null_rate, interest.NULL_RATE_SQL),
    (interest.unmapped_ids, interest.UNMAPPED_IDS_SQL),
    (interest.unused_ids, interest.UNUSED_IDS_SQL),
    (interest.before_created, interest.BEFORE_CREATED_SQL),
    (interest.always_present, interest.ALWAYS_PRESENT_SQL),
    (interest.coverage_curve, interest.COVERAGE_CURVE_SQL),
    (interest.sparse_by_month, interest.SPARSE_BY_MONTH_SQL),
    (interest.kept_by_month, interest.KEPT_BY_MONTH_SQL),
    (interest.composition_extremes, interest.COMPOSITION_EXTREMES_SQL),
    (interest.best_avg_rank, interest.BEST_AVG_RANK_SQL),
    (interest.most_volatile, interest.MOST_VOLATILE_SQL),
    (interest.volatile_extremes, interest.VOLATILE_EXTREMES_SQL),
    (interest.monthly_top10, interest.MONTHLY_TOP10_SQL),
    (interest.top10_frequency, interest.TOP10_FREQUENCY_SQL),
    (interest.top10_average, interest.TOP10_AVERAGE_SQL),
    (interest.rolling_leader, interest.ROLLING_LEADER_SQL),
    (interest.audit, interest.AUDIT_SQL),
    (interest.map_count, interest.MAP_COUNT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert assert_matches_sql(fn(spark, sf_dir), duck, sql, fn.__name__)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), duck_odd, sql, fn.__name__)


def test_pruning_keeps_or_removes_every_row(spark, sf_dir):
    raw = read_table(spark, sf_dir, "interest_metrics")
    metrics = interest.parse_metrics(raw)
    kept = interest.pruned_rows(metrics).count()
    flags = interest.sparse_ids(metrics)
    removed = (metrics.join(flags, "interest_id", "left")
               .filter(F.col("interest_id").isNull() | F.col("sparse")).count())
    assert kept + removed == raw.count()


def test_coverage_curve_reaches_100(spark, sf_dir):
    curve = interest.coverage_curve(spark, sf_dir).orderBy("total_months").first()
    assert curve["cumulative_pct"] == 100.0
