"""The raw zone: JSON-lines folders partitioned by ``year=/month=/day=``.

Each line is one document exactly as collected.  Rows without a day go to
Spark's null partition.  Writes are rebalanced on the day before writing: a
day's lines are clustered into few files, and adaptive execution splits a day
holding a large share of all lines over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.sinks.files import replace_on_success

PARTS = ["year", "month", "day"]


def with_day_parts(df: DataFrame, day: str = "day") -> DataFrame:
    d = F.col(day)
    return df.withColumn("__y", F.year(d)).withColumn("__m", F.month(d)).withColumn("__d", F.dayofmonth(d))


def write_daily_jsonl(docs: DataFrame, destination: str, day: str = "day", partitions: int | None = None) -> str | None:
    """Write ``doc`` text lines into day folders; swap the destination in only on success.

    ``docs`` needs columns ``doc`` and ``day`` (a date, null allowed).  Returns
    where the previous copy was moved, if there was one.
    """
    spark = docs.sparkSession
    days = with_day_parts(docs, day)
    clustered = (days.repartition(partitions, "__y", "__m", "__d") if partitions
                 else days.hint("rebalance", "__y", "__m", "__d"))
    out = clustered.select("doc", F.col("__y").alias("year"), F.col("__m").alias("month"), F.col("__d").alias("day"))
    return replace_on_success(spark, out.write.partitionBy(*PARTS), destination, "text")


def write_jsonl(docs: DataFrame, destination: str) -> str | None:
    """Write ``doc`` text lines into one unpartitioned folder, replacing it on success."""
    return replace_on_success(docs.sparkSession, docs.select("doc").write, destination, "text")
