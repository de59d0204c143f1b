"""Data-quality checks over raw line tables.

A *key check* passes for a batch when at least one line of the batch parses as a
JSON object holding that top-level key, even with a null value.  Keys are read
with ``json_object_keys``, which lists null-valued keys and gives null for text
that is not a JSON object, so unparseable lines count for nothing.  All checks
of all batches come out of one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.json import top_level_keys

#: Required top-level keys of a commit document, in the suite's order.
COMMIT_CHECKS = ["sha", "parents", "commit", "committer", "author"]
#: Required top-level keys of a repository document, in the suite's order.
REPOSITORY_CHECKS = ["id", "name", "full_name", "private", "owner"]


def key_checks(lines: DataFrame, batch_cols: Sequence[str], checks: Sequence[str]) -> DataFrame:
    """One row per batch and check: ``(*batch_cols, column, success)``.

    A batch whose every line is unparseable still gets its rows, all failed.
    """
    keys = top_level_keys("doc")
    flags = [F.coalesce(F.max(F.array_contains(keys, c).cast("int")), F.lit(0)).alias(f"__k{i}")
             for i, c in enumerate(checks)]
    per_batch = lines.groupBy(*batch_cols).agg(*flags)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i).alias("__ord"), F.lit(c).alias("column"), (F.col(f"__k{i}") > 0).alias("success"))
        for i, c in enumerate(checks)]))
    return per_batch.select(*batch_cols, stacked).drop("__ord")


def failed(report: DataFrame) -> DataFrame:
    return report.where(~F.col("success"))


def raise_on_failures(report: DataFrame, batch_col: str, what: str) -> None:
    """Raise an error naming all that failed: at most one name per calendar day or check."""
    bad = failed(report).select(batch_col).distinct().orderBy(batch_col)
    names = [str(r[0]) for r in bad.collect()]
    if names:
        raise ValueError(f"{what}: {len(names)} failed: {', '.join(names)}")


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows ``(*cols, occurrences)`` for non-null value combinations seen more than once."""
    nonnull = None
    for c in cols:
        cond = F.col(c).isNotNull()
        nonnull = cond if nonnull is None else nonnull & cond
    return (df.where(nonnull).groupBy(*cols).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """One row ``(col=null, occurrences)`` when ``col`` has nulls, else no rows."""
    return (df.where(F.col(col).isNull()).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 0).select(F.lit(None).cast("string").alias(col), "occurrences"))
