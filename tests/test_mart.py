"""Weekly sales analyses against their reference SQL, plus calendar rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillroll.functions.exprs import parse_dmy


def test_two_digit_years_pivot_and_bad_dates(spark):
    rows = [("9/4/18",), ("09/04/97",), ("31/2/20",), ("1-4-20",), (None,), ("1/13/20",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in spark_rows(df.select(parse_dmy(F.col("s"))))]
    assert got == [dt.date(2018, 4, 9), dt.date(1997, 4, 9), None, None, None, None]
