"""Readers and writers: declared schemas, overwrite reruns, typed appends."""

import os
import tempfile

from tests.helpers import spark_rows
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.sources.writers import append_table, read_published, read_written, write_table


def test_every_table_reads_with_its_declared_schema(spark, sf_dir):
    for name in SCHEMAS:
        df = read_table(spark, sf_dir, name)
        assert df.columns == [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]


def test_overwrite_rerun_keeps_one_copy(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-w-"), "t")
    df = spark.range(5)
    write_table(df, path)
    write_table(df, path)
    assert read_published(spark, path).count() == 5


def test_append_casts_to_the_target_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-a-"), "ratings")
    schema = "order_id bigint, rating int"
    append_table(spark, spark.createDataFrame([("1", "5"), ("2", "x")], "order_id string, rating string"), path, schema)
    append_table(spark, spark.createDataFrame([(3,)], "order_id int"), path, schema)
    got = sorted(spark_rows(read_written(spark, path)), key=lambda r: r[0])
    assert got == [(1, 5), (2, None), (3, None)]
