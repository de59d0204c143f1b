"""Keyed warehouse tables stored as Parquet folders with insert-if-absent loads.

Layout below a warehouse ``root``::

    <root>/<table>/load_id=<id>/part-*.parquet   one folder per load that added rows
    <root>/daily_issues/date=<d>/load_id=<id>/     snapshots: one folder per date, then per load
    <root>/_staging/<id>/<table>/                 new rows of a load before publishing
    <root>/_dropped/<table>-<id>/                 tables set aside by ``init``

A load computes the new rows of *every* target first (an anti-join of the batch
against the stored keys), writes them to staging, checks them, and only then
publishes each target by renaming its staging folder into the table.  Stored
rows never change; a rerun over the same input finds every key stored and adds
nothing.  Parquet has no multi-table transaction, so a crash between two
publishes leaves some targets loaded: rerunning the load completes the rest
without repeating rows.

The ``issues`` history keeps an internal ``synthetic`` flag: a fetched revision
that arrives after a synthetic copy with the same key is appended too, and
readers see the fetched one (fetched revisions beat copies).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.operators.keyed import new_keys, require_keys
from forgelake.schemas import QUARANTINE, TABLES
from forgelake.sinks.files import list_names, mkdirs, path_exists, rename, write_text_file

LOAD_ID = "load_id"

#: Stored schemas: the table columns, plus the internal flag on issues.
STORED = {name: schema for name, (schema, _) in TABLES.items()}
STORED["issues"] = T.StructType(STORED["issues"].fields + [T.StructField("synthetic", T.IntegerType())])
STORED["quarantine"] = QUARANTINE
KEYS = {name: keys for name, (_, keys) in TABLES.items()}
#: Tables partitioned by a column before the load folders, so whole values can be replaced.
DATED = {"daily_issues": "date"}


class Warehouse:
    """The four keyed tables (commits, users, issues, daily_issues) plus quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[tuple[str, str], str] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # -- definition ---------------------------------------------------------------
    def init(self, tables=("commits", "users", "issues", "daily_issues", "quarantine")) -> dict[str, str]:
        """Drop and recreate tables.  Dropped data is set aside, not deleted.

        Returns, per table that existed, the folder its previous rows were moved to.
        """
        token = uuid.uuid4().hex[:12]
        dropped = {}
        for t in tables:
            if self.exists(t):
                dropped[t] = f"{self.root}/_dropped/{t}-{token}"
                rename(self.spark, self.path(t), dropped[t])
            mkdirs(self.spark, self.path(t))
        return dropped

    def read_folder(self, table: str, folder: str) -> DataFrame:
        """Rows of ``table`` stored in ``folder`` (for example a copy set aside by ``init``)."""
        schema = STORED[table]
        df = self.spark.read.schema(schema).option("basePath", folder).parquet(folder)
        return df.select(*schema.fieldNames())

    def ensure(self, tables=("commits", "users", "issues", "daily_issues", "quarantine")) -> None:
        """Create missing tables, keep existing ones."""
        for t in tables:
            if not self.exists(t):
                mkdirs(self.spark, self.path(t))

    # -- reading ------------------------------------------------------------------
    def stored(self, table: str) -> DataFrame:
        """All stored rows with internal columns (no ``load_id``)."""
        schema = STORED[table]
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        return df.select(*schema.fieldNames())

    def table(self, table: str) -> DataFrame:
        """The table as users see it: declared columns only."""
        if table == "issues":
            return self.visible_issues()
        cols = TABLES[table][0].fieldNames() if table in TABLES else QUARANTINE.fieldNames()
        return self.stored(table).select(*cols)

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables as temporary views (``commits``, ``users``, ...) for SQL."""
        for name in ("commits", "users", "issues", "daily_issues", "quarantine"):
            if self.exists(name):
                self.table(name).createOrReplaceTempView(prefix + name)

    def visible_issues(self, with_flag: bool = False) -> DataFrame:
        rows = self.stored("issues")
        fetched_keys = rows.where(F.col("synthetic") == 0).select("id", "updated_at")
        copies = rows.where(F.col("synthetic") == 1).join(fetched_keys, ["id", "updated_at"], "left_anti")
        out = rows.where(F.col("synthetic") == 0).unionByName(copies)
        cols = TABLES["issues"][0].fieldNames() + (["synthetic"] if with_flag else [])
        return out.select(*cols)

    def load_rows(self, table: str, load_id: str) -> DataFrame:
        """Rows one load added to ``table``."""
        schema = STORED[table]
        if table in DATED:
            pattern = f"{self.path(table)}/{DATED[table]}=*/{LOAD_ID}={load_id}"
            return (self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(pattern)
                    .select(*schema.fieldNames()))
        path = f"{self.path(table)}/{LOAD_ID}={load_id}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- erased accounts ------------------------------------------------------------
    def remember_erased(self, account: str) -> None:
        """Have later loads leave an account out; only a hash of its id is kept."""
        row = self.spark.createDataFrame([(account,)], "id string").select(F.sha2("id", 256).alias("hash"))
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_erased")

    def without_erased(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` of commits or users without the ids of erased accounts."""
        path = f"{self.root}/_erased"
        if not path_exists(self.spark, path):
            return rows
        erased = self.spark.read.schema("hash string").parquet(path).distinct()
        if table == "users":
            return rows.join(erased, F.sha2("id", 256) == F.col("hash"), "left_anti")
        for column in ("author_id", "committer_id"):
            rows = rows.join(erased, F.sha2(column, 256) == F.col("hash"), "left").withColumn(
                column, F.when(F.col("hash").isNull(), F.col(column))).drop("hash")
        return rows

    # -- loading ------------------------------------------------------------------
    def is_empty(self, table: str) -> bool:
        """True when no load has added rows to ``table`` (a listing, no Spark job)."""
        prefix = f"{DATED[table]}=" if table in DATED else f"{LOAD_ID}="
        return not any(n.startswith(prefix) for n in list_names(self.spark, self.path(table)))

    def new_rows(self, table: str, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` (one per key) that the table does not hold yet."""
        if self.is_empty(table):
            return batch
        keys = KEYS[table]
        if table != "issues":
            return new_keys(batch, self.stored(table), keys)
        # Only stored rows that share a key with the batch are looked at further.
        stored = self.stored("issues").select(*keys, "synthetic").join(batch.select(*keys).distinct(), keys, "left_semi")
        unseen = batch.join(stored.select(*keys), keys, "left_anti")
        # A fetched revision replaces a stored synthetic copy of the same key.
        copies_only = stored.groupBy(*keys).agg(F.min("synthetic").alias("__min")).where("__min = 1")
        upgrades = batch.where(F.col("synthetic") == 0).join(copies_only.select(*keys), keys, "left_semi")
        return unseen.unionByName(upgrades)

    def stage(self, load_id: str, parts: dict[str, DataFrame]) -> dict[str, int]:
        """Write each target's rows to a staging folder unique to this attempt; return counts.

        Targets are independent Spark jobs, so they are submitted together from a few
        threads and share the cluster; any failure is raised after all have finished,
        and nothing is published by this step.
        """
        attempt = uuid.uuid4().hex[:8]
        for table, df in parts.items():
            if table in KEYS:
                require_keys(df, KEYS[table], table)

        def write(table: str, df: DataFrame) -> int:
            path = f"{self.root}/_staging/{load_id}-{attempt}/{table}"
            # Rows are counted while they are written (no second read of the staged copy).
            seen = Observation(f"staged_{table}_{attempt}")
            rows = df.select(*STORED[table].fieldNames())
            if table in DATED:
                # Cluster by the partition value so each value gets a few files, not one
                # per task; adaptive execution splits a value too large for one task.
                rows = rows.hint("rebalance", DATED[table])
            writer = rows.observe(seen, F.count(F.lit(1)).alias("rows")).write
            if table in DATED:
                writer = writer.partitionBy(DATED[table])
            writer.mode("errorifexists").parquet(path)
            self._staged[(load_id, table)] = path
            return int(seen.get["rows"])

        with ThreadPoolExecutor(max_workers=max(1, min(4, len(parts)))) as pool:
            futures = {table: pool.submit(write, table, df) for table, df in parts.items()}
        return {table: f.result() for table, f in futures.items()}

    def published(self, load_id: str, table: str) -> bool:
        """Whether a load with this id already added its rows to ``table``."""
        if table in DATED:
            return path_exists(self.spark, f"{self.path(table)}/_{LOAD_ID}={load_id}")
        return path_exists(self.spark, f"{self.path(table)}/{LOAD_ID}={load_id}")

    def publish(self, load_id: str, tables, replace: bool = False) -> None:
        """Move staged rows into their tables: one rename per table, or per value of a dated table.

        With ``replace`` (dated tables only) each staged value's stored folder is
        set aside first, so those values hold only the new rows afterwards.
        """
        for table in tables:
            src = self._staged.pop((load_id, table))
            if table not in DATED:
                rename(self.spark, src, f"{self.path(table)}/{LOAD_ID}={load_id}")
                continue
            for name in list_names(self.spark, src):
                if "=" not in name:
                    continue
                target = f"{self.path(table)}/{name}"
                if replace and path_exists(self.spark, target):
                    rename(self.spark, target, f"{self.root}/_dropped/{table}-{load_id}/{name}")
                rename(self.spark, f"{src}/{name}", f"{target}/{LOAD_ID}={load_id}")
            write_text_file(self.spark, f"{self.path(table)}/_{LOAD_ID}={load_id}", load_id)

    def insert_new(self, table: str, batch: DataFrame, load_id: str | None = None) -> int:
        """Append the rows of ``batch`` whose key is not stored; returns how many."""
        load_id = load_id or new_load_id()
        counts = self.stage(load_id, {table: self.new_rows(table, batch)})
        self.publish(load_id, [table])
        return counts[table]

    def replace_dates(self, batch: DataFrame, load_id: str | None = None) -> int:
        """Replace the stored ``daily_issues`` rows of exactly the dates in ``batch``.

        The new rows are staged partitioned by date; then, date by date, the stored
        date folder is set aside and the staged one moved in.  Other dates are not
        touched, and nothing is deleted.
        """
        load_id = load_id or new_load_id()
        counts = self.stage(load_id, {"daily_issues": batch})
        self.publish(load_id, ["daily_issues"], replace=True)
        return counts["daily_issues"]


def compact(wh: "Warehouse", table: str, files: int | None = None) -> str:
    """Rewrite a table's load folders as one folder of ``files`` files, hash-partitioned on its key.

    Streaming epochs and daily loads each add a folder; compaction keeps file
    counts in check.  The rows are written to a new folder first; the table is
    then swapped in one rename and the old folders are set aside, never deleted.
    Returns the compacted load id.
    """
    from forgelake.sinks.files import swap_in

    spark = wh.spark
    load_id = f"compacted-{new_load_id()}"
    keys = KEYS.get(table, [])
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = wh.stored(table)
    fresh = f"{wh.root}/_staging/{load_id}/{table}"
    if table in DATED:
        col = DATED[table]
        written = f"{wh.root}/_staging/{load_id}/written"
        rows.hint("rebalance", col).write.partitionBy(col).parquet(written)
        mkdirs(spark, fresh)
        for name in list_names(spark, written):
            if "=" in name:
                rename(spark, f"{written}/{name}", f"{fresh}/{name}/{LOAD_ID}={load_id}")
    else:
        rows = rows.repartition(n, *keys) if keys else rows.repartition(n)
        rows.write.mode("errorifexists").parquet(f"{fresh}/{LOAD_ID}={load_id}")
    swap_in(spark, fresh, wh.path(table))
    return load_id


def new_load_id() -> str:
    return uuid.uuid4().hex[:16]
