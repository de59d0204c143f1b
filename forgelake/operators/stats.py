"""Exact percentiles that stay distributed when one group holds most rows.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task's memory.  ``exact_percentiles`` first counts equal values per group, so a
value that most rows share is one row from then on.  Distinct values are ranked
in buckets given by the value itself (its leading bits, which order like the
values), with the counts of all earlier buckets added, and the two neighbours
around each position ``q (n - 1)`` are interpolated.  No step depends on how rows
happen to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_bucket(value: Column) -> Column:
    """An integer that never falls as a double grows: sign, power of two and its first eighths.

    A bucket spans an eighth of a power of two, so values of usual spread fill dozens to hundreds.
    """
    size = F.abs(value)
    power = F.floor(F.log2(F.when(size > 0, size)))
    eighth = F.floor((size / F.pow(F.lit(2.0), power) - 1) * 8)
    # Rounding in log2 could misplace a power of two by one step; both parts then still meet at the same bucket order.
    place = (power + 1100) * 8 + F.greatest(F.lit(0), F.least(F.lit(7), eighth))
    return F.when(size == 0, F.lit(0)).otherwise(F.signum(value).cast("long") * place).cast("long")


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and each named quantile, linear between ordered values (position q(n-1)).

    Rows with a null value are ignored; groups without values are absent.
    """
    groups = list(groups)
    values = df.select(*groups, (F.col(value).cast("double") + F.lit(0.0)).alias("__v")).where(F.col("__v").isNotNull())
    counted = values.groupBy(*groups, "__v").agg(F.count("*").alias("__c")).withColumn("__b", value_bucket(F.col("__v")))
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = whole.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counted.groupBy(*groups, "__b").agg(F.sum("__c").alias("__held"))
               .select(*[F.col(c).alias(f"__on{i}") for i, c in enumerate([*groups, "__b"])],
                       F.coalesce(F.sum("__held").over(earlier), F.lit(0)).alias("__off"), F.sum("__held").over(whole).alias("n")))
    on = F.lit(True)
    for i, c in enumerate([*groups, "__b"]):
        on = on & F.col(c).eqNullSafe(F.col(f"__on{i}"))
    joined = counted.join(buckets, on).select(*groups, "__b", "__v", "__c", "__off", "n")
    inside = Window.partitionBy(*groups, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = joined.withColumn("__from", F.col("__off") + F.coalesce(F.sum("__c").over(inside), F.lit(0)))
    held = lambda place: (F.col("__from") <= place) & (place < F.col("__from") + F.col("__c"))
    out = []
    for name, q in quantiles.items():
        at = F.lit(q) * (F.col("n") - 1)
        low, high = (F.max(F.when(held(end), F.col("__v"))) for end in (F.floor(at), F.ceil(at)))
        out.append((low + (F.max(at) - F.floor(F.max(at))) * (high - low)).alias(name))
    return ranked.groupBy(*groups, "n").agg(*out)
