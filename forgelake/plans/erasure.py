"""Removing one account's personal data from everything that is stored.

An account object is a commit's top-level author or committer, or an issue's user.  In raw
documents each one with the given id becomes null, and with it the name and e-mail address of
the same role under ``commit``; all other characters stay as they are, free text included.
Text that isn't a JSON object is left for a look by hand and counted.

Only partitions that hold the account are written anew, and they overwrite the stored ones, so
no replaced copy stays behind.  Copies that earlier jobs set aside are cleaned, too.  The
warehouse remembers a hash of the id: later loads leave the account out even if it is
collected again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.functions.json import top_level_keys
from forgelake.functions.json_edit import members, set_null
from forgelake.plans.raw_zone import commit_day, issue_day
from forgelake.plans.warehouse import load_batch
from forgelake.schemas import LINES
from forgelake.session import new_run_dir, ship_package
from forgelake.sinks.files import list_names
from forgelake.sinks.raw_zone import PARTS, write_daily_jsonl
from forgelake.sinks.warehouse import LOAD_ID, STORED, Warehouse
from forgelake.sources.lines import commit_lines, issue_lines

#: Top-level account objects of each kind of document.
ROLES = {"commit": ("author", "committer"), "issue": ("user",)}

_S = T.StringType()
ZONE = T.StructType([T.StructField("value", _S), *[T.StructField(p, T.IntegerType()) for p in PARTS]])
LANDED_RUN = T.StructType([*LINES.fields, T.StructField("kind", _S), T.StructField("run_day", T.DateType())])


def without_account(doc: str, account: str) -> str:
    """``doc`` with null for the account's objects, and for its name and e-mail address in a commit's signatures."""
    found = {key: (start, end, value) for key, start, end, value in members(doc)}
    roles = [r for r in {*ROLES["commit"], *ROLES["issue"]} & found.keys()
             if isinstance(found[r][2], dict) and str(found[r][2].get("id")) == account]
    spans = [found[r][:2] for r in roles]
    if roles and isinstance(found.get("commit", (0, 0, None))[2], dict):
        for role, start, _, value in members(doc, found["commit"][0]):
            if role in roles and isinstance(value, dict):
                spans += [(lo, hi) for key, lo, hi, old in members(doc, start) if key in ("name", "email") and old is not None]
    return set_null(doc, spans)


def _may_hold(doc: str, account: str):
    """Whether a document may hold the account: its digits stand there, or some digit is written as an escape."""
    return F.col(doc).contains(account) | F.col(doc).contains("\\u003")


def _edited(lines: DataFrame, doc: str, account: str) -> DataFrame:
    """``lines`` that may hold the account, edited, with ``changed``."""
    at = lines.columns.index(doc)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(at).to_pylist()
            new = [without_account(d, account) for d in old]
            columns = list(batch.columns)
            columns[at] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([a != b for a, b in zip(old, new)], pa.bool_())], [*batch.schema.names, "changed"])

    ship_package(lines.sparkSession)
    held = lines.where(_may_hold(doc, account) & top_level_keys(doc).isNotNull())
    return held.mapInArrow(edit, T.StructType([*lines.schema.fields, T.StructField("changed", T.BooleanType())]))


def overwrite_partitions(rows: DataFrame, path: str, fmt: str, parts: list[str]) -> None:
    """Put ``rows`` in place of the stored rows of exactly the partitions that they belong to.

    ``rows`` may come from those partitions: a dynamic overwrite removes them only once all new files are written.
    """
    (rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).format(fmt).save(path))


def _of(parts: DataFrame, lines: DataFrame, names: list[str]) -> DataFrame:
    """The rows of ``lines`` in some of its partitions, null ones included."""
    some = parts.select(*[F.col(n).alias(f"{n}_") for n in names])
    return lines.join(some, reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]), "left_semi")


def erase_documents(read: DataFrameReader, path: str, fmt: str, doc: str, parts: list[str], account: str) -> tuple[int, int]:
    """Erase the account from stored documents; returns how many rows changed and how many aren't JSON objects."""
    lines = read.format(fmt).load(path)
    unreadable = lines.where(top_level_keys(doc).isNull()).count()
    changed = _edited(lines, doc, account).where("changed").groupBy(*parts).count().persist()
    total = changed.agg(F.sum("count")).first()[0] or 0
    if total:
        old = _of(changed, lines, parts)
        kept = old.where(~F.coalesce(_may_hold(doc, account) & top_level_keys(doc).isNotNull(), F.lit(False)))
        overwrite_partitions(kept.unionByName(_edited(old, doc, account).drop("changed")), path, fmt, parts)
    changed.unpersist()
    return total, unreadable


def _copies(spark: SparkSession, path: str) -> list[str]:
    """A stored folder and the copies of it that were set aside when it was replaced."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    dropped = [f"{parent}/_dropped/{n}" for n in list_names(spark, f"{parent}/_dropped") if n.startswith(f"{leaf}-")]
    return [path, *dropped, *[f"{parent}/{n}" for n in list_names(spark, parent) if n.startswith(f".{leaf}.previous-")]]


def _erase_rows(wh: Warehouse, table: str, path: str, account: str) -> int:
    """Clear the account's ids in stored commits, or delete its row in stored users."""
    schema = T.StructType([*STORED[table].fields, T.StructField(LOAD_ID, _S)])
    rows = wh.spark.read.schema(schema).parquet(path)
    ids = ["id"] if table == "users" else ["author_id", "committer_id"]
    held = F.coalesce(reduce(lambda a, b: a | b, [F.col(c).eqNullSafe(F.lit(account)) for c in ids]), F.lit(False))
    loads = rows.where(held).groupBy(LOAD_ID).count().collect()  # at most one row per load
    if not loads:
        return 0
    of_loads = rows.where(F.col(LOAD_ID).isin([r[LOAD_ID] for r in loads]))
    if table == "commits":
        new = of_loads.withColumns({c: F.when(F.col(c) != account, F.col(c)) for c in ids})
    else:
        new = of_loads.where(~held)
        left = {r[LOAD_ID] for r in new.select(LOAD_ID).distinct().collect()}
        for name in {r[LOAD_ID] for r in loads} - left:  # nothing is left to put in place of the load's rows
            wh.spark.createDataFrame([], STORED[table]).write.mode("overwrite").parquet(f"{path}/{LOAD_ID}={name}")
    overwrite_partitions(new, path, "parquet", [LOAD_ID])
    return sum(r["count"] for r in loads)


def erase(wh: Warehouse, commit_zone: str, issue_zone: str, account: str) -> DataFrame:
    """Erase an account from the raw zones (as ``write_daily_jsonl`` leaves them) and the warehouse.

    Returns rows changed, repeated lines each, and unreadable lines per store; what earlier
    jobs set aside, quarantined or landed is cleaned without a row of its own.
    """
    spark, report = wh.spark, []
    wh.remember_erased(account)  # first, so that no load brings the account back meanwhile
    text = lambda: spark.read.schema(ZONE).option("lineSep", "\n")
    for store, zone in (("raw_commits", commit_zone), ("raw_issues", issue_zone)):
        found = [erase_documents(text(), path, "text", "value", PARTS, account) for path in _copies(spark, zone)]
        report.append((store, *found[0]))
    for table in ("commits", "users"):
        found = [_erase_rows(wh, table, path, account) for path in _copies(spark, wh.path(table))]
        report.append((table, found[0], 0))
    quarantined = T.StructType([*STORED["quarantine"].fields, T.StructField(LOAD_ID, _S)])
    for path in _copies(spark, wh.path("quarantine")):
        erase_documents(spark.read.schema(quarantined), path, "parquet", "doc", [LOAD_ID], account)
    for group in list_names(spark, f"{wh.root}/_runs"):
        erase_documents(spark.read.schema(LANDED_RUN), f"{wh.root}/_runs/{group}/lines", "parquet", "doc", ["kind", "run_day"], account)
    return spark.createDataFrame(report, "store string, rows_changed long, unreadable long")


def erase_account(spark: SparkSession, tables_dir: str, account: str = "5000111") -> DataFrame:
    """Land and load all lines, then erase one account from every store; what changed in each."""
    root = new_run_dir(spark, "erasure")
    commits, issues, wh = commit_lines(spark, tables_dir), issue_lines(spark, tables_dir), Warehouse(spark, f"{root}/warehouse")
    write_daily_jsonl(commits.select("doc", commit_day().alias("day")), f"{root}/raw/commits")
    write_daily_jsonl(issues.select("doc", issue_day().alias("day")), f"{root}/raw/issues")
    load_batch(wh, commits, issues)
    return erase(wh, f"{root}/raw/commits", f"{root}/raw/issues", account)
