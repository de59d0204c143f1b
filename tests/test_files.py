"""Replace-on-success publishing: a failed write leaves the destination as it was."""

import pytest
from pyspark.sql import functions as F

from forgelake.session import new_run_dir
from forgelake.sinks.files import list_names, replace_on_success


def test_failed_write_keeps_destination_and_success_sets_old_copy_aside(spark):
    root = new_run_dir(spark, "files-test")
    dest = f"{root}/table"
    first = spark.createDataFrame([(1,), (2,)], "x int")
    replace_on_success(spark, first.write, dest, "parquet")
    # A write that fails while running: an ANSI cast error raised inside the tasks.
    bad = spark.createDataFrame([("not a number",)], "s string").select(F.col("s").cast("int").alias("x"))
    with pytest.raises(Exception):
        replace_on_success(spark, bad.write, dest, "parquet")
    assert sorted(r.x for r in spark.read.parquet(dest).collect()) == [1, 2]
    assert not any(".staging-" in n for n in list_names(spark, root))
    previous = replace_on_success(spark, spark.createDataFrame([(3,)], "x int").write, dest, "parquet")
    assert [r.x for r in spark.read.parquet(dest).collect()] == [3]
    assert sorted(r.x for r in spark.read.parquet(previous).collect()) == [1, 2]
