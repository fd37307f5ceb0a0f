"""Reshaping operators: cleaning text markers, decoding codes, conditional
counts in one pass, calendar gaps and fixed-width time buckets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import clean_text


def normalize_nulls(df: DataFrame, cols: Sequence[str], also: tuple[str, ...] = ()) -> DataFrame:
    """Trim text columns and turn every spelling of "missing", and those in ``also``, into NULL."""
    return df.withColumns({c: clean_text(F.col(c), also) for c in cols})


def decode(code: Column, rules: Mapping[str, str], default: str | None = None) -> Column:
    """Map code values to labels (first matching rule), else ``default``."""
    expr = F.lit(default).cast("string")
    for key, label in reversed(list(rules.items())):
        expr = F.when(code == key, F.lit(label)).otherwise(expr)
    return expr


def crosstab(df: DataFrame, by: Sequence[str], conditions: Mapping[str, Column],
             value: Column | None = None) -> DataFrame:
    """One output column per condition: rows (or the sum of ``value``) meeting it.

    All columns come from a single aggregate, so the input is scanned and
    shuffled once whatever the number of conditions.
    """
    if value is None:
        aggs = [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    else:
        aggs = [F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def missing_periods(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Period numbers in [lo, hi] that no row of ``df`` has (an anti join to a range).

    The range side has hi - lo + 1 rows; the data side is reduced to its
    distinct periods first.
    """
    spark = df.sparkSession
    periods = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(col))
    present = df.select(F.col(col).cast("int").alias(col)).distinct()
    return periods.join(present, col, "left_anti")


def time_buckets(df: DataFrame, ts: str, origin: dt.date, days: int, out: str = "bucket_start",
                 count_col: str = "count") -> DataFrame:
    """Rows per fixed-width period of ``days`` counted from ``origin`` (earlier rows get earlier periods)."""
    k = F.floor(F.datediff(F.col(ts).cast("date"), F.lit(origin)) / days).cast("int")
    return df.groupBy(F.date_add(F.lit(origin), k * days).alias(out)).agg(F.count(F.lit(1)).alias(count_col))


def summarize(fact: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
              dims: Sequence[tuple[DataFrame, str]] = (), where: Column | None = None) -> DataFrame:
    """Measures over a fact table per group, with dimension attributes attached.

    The filter runs first (and reaches the scan), the aggregate is combined
    map-side, and each dimension ``(df, key)`` is left-joined after the
    aggregate, so a join touches one row per group instead of every fact row.
    """
    rows = fact.filter(where) if where is not None else fact
    out = rows.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])
    for dim, key in dims:
        out = out.join(dim, key, "left")
    return out
