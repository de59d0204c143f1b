"""User-supplied load scripts: Spark SQL over staged raw documents into a keyed table.

The raw lines are staged as a temporary view ``staging(data variant, path
string, written_at timestamp, doc string)``, next to views of the warehouse tables; ``data`` is the parsed document
(null for text that is not JSON).  The script is plain Spark SQL and may use
named parameters such as ``:since``.  Its rows go into a warehouse table with
insert-if-absent semantics: within the script's result the first row per key
(ordered by all columns) is kept, and keys already stored are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.operators.keyed import pick_first, require_keys
from forgelake.session import new_run_dir
from forgelake.sinks.warehouse import KEYS, STORED, Warehouse
from forgelake.sources.lines import commit_lines

#: An example script: commits whose committer date falls on or after ``:since``.
COMMITS_SINCE_SCRIPT = """
SELECT variant_get(data, '$.sha', 'string')                            AS sha,
       variant_get(data, '$.node_id', 'string')                        AS node_id,
       variant_get(data, '$.author.id', 'string')                      AS author_id,
       try_cast(variant_get(data, '$.commit.author.date', 'string') AS TIMESTAMP_NTZ) AS created_at,
       variant_get(data, '$.repo', 'string')                           AS repo,
       variant_get(data, '$.committer.id', 'string')                   AS committer_id
FROM staging
WHERE schema_of_variant(data) LIKE 'OBJECT%'
  AND variant_get(data, '$.sha', 'string') IS NOT NULL
  AND try_to_date(substring(variant_get(data, '$.commit.committer.date', 'string'), 1, 10)) >= :since
"""


def stage(lines: DataFrame, view: str = "staging") -> DataFrame:
    """Register ``lines`` as the staging view with a parsed ``data`` column."""
    staged = lines.select(F.try_parse_json("doc").alias("data"), "path", "written_at", "doc")
    staged.createOrReplaceTempView(view)
    return staged


def run_script(spark: SparkSession, lines: DataFrame, script: str, params: dict | None = None) -> DataFrame:
    """Run ``script`` over the staged ``lines`` with named ``params``."""
    stage(lines)
    return spark.sql(script, args=params or {})


def load_with_script(wh: Warehouse, lines: DataFrame, script: str, table: str,
                     params: dict | None = None) -> int:
    """Insert the script's rows into ``table`` where their key is new; returns rows inserted.

    A row with a null key is an error, as in every other load.

    The warehouse tables are visible to the script as views (``commits``, ``users``,
    ``issues``, ``daily_issues``), so a script may join staged documents with
    stored rows.
    """
    wh.register_views()
    result = run_script(wh.spark, lines, script, params)
    cols = STORED[table].fieldNames()
    keys = KEYS[table]
    missing = [c for c in cols if c not in result.columns and c != "synthetic"]
    if missing:
        raise ValueError(f"script result lacks columns {missing} of {table}")
    if table == "issues" and "synthetic" not in result.columns:
        result = result.withColumn("synthetic", F.lit(0))
    shaped = result.select(*cols)
    others = [c for c in cols if c not in keys]
    require_keys(shaped, keys, table)
    one_per_key = pick_first(shaped, keys,
                             [F.col(c).cast("string") for c in others], others)
    return wh.insert_new(table, one_per_key)


def custom_load_script(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Load commits committed since ``since`` with the example script; return the commits table."""
    wh = Warehouse(spark, new_run_dir(spark, "custom-load"))
    wh.init()
    load_with_script(wh, commit_lines(spark, tables_dir), COMMITS_SINCE_SCRIPT, "commits", {"since": since})
    return wh.table("commits")
