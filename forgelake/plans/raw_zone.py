"""Raw-zone jobs: landing documents by day, compaction, collection windows, exports."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.functions.dates import day_from_text, local_ts, wall_time
from forgelake.functions.json import is_object, parse_doc, with_parsed
from forgelake.schemas import COMMITTER_DATE_DOC, UPDATED_AT_DOC
from forgelake.operators.commits import parse_commits
from forgelake.operators.issues import parse_issues
from forgelake.operators.repos import repo_list_keys as repo_keys
from forgelake.operators.repos import repository_catalog as catalog
from forgelake.session import new_run_dir
from forgelake.sinks.files import remove_own, swap_in
from forgelake.sinks.raw_zone import write_daily_jsonl, write_jsonl
from forgelake.sources.raw_zone import read_daily_jsonl
from forgelake.sources.lines import commit_lines, issue_lines, repo_lines, repo_list



def commit_day(doc: Column | str = "doc") -> Column:
    """The day written by a commit document's committer date; null when absent or unreadable."""
    p = parse_doc(doc, COMMITTER_DATE_DOC)
    return F.when(is_object(p), day_from_text(p.getField("commit").getField("committer").getField("date")))


def issue_day(doc: Column | str = "doc") -> Column:
    """The day written by an issue document's ``updated_at``."""
    p = parse_doc(doc, UPDATED_AT_DOC)
    return F.when(is_object(p), day_from_text(p.getField("updated_at")))


def land_commit_files(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Land every commit line in its committer-day folder and read the zone back."""
    dest = destination or f"{new_run_dir(spark, 'raw')}/commits"
    write_daily_jsonl(commit_lines(spark, tables_dir).select("doc", commit_day().alias("day")), dest)
    return read_daily_jsonl(spark, dest)


def land_issue_files(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Land every issue line in its updated-day folder and read the zone back."""
    dest = destination or f"{new_run_dir(spark, 'raw')}/issues"
    write_daily_jsonl(issue_lines(spark, tables_dir).select("doc", issue_day().alias("day")), dest)
    return read_daily_jsonl(spark, dest)


def write_repository_file(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Write repository documents as one unpartitioned JSON-lines folder and read it back."""
    dest = destination or f"{new_run_dir(spark, 'raw')}/repositories"
    write_jsonl(repo_lines(spark, tables_dir), dest)
    return spark.read.text(dest).select(F.col("value").alias("doc"))


def compact(lines: DataFrame) -> DataFrame:
    """One row per distinct ``(day, doc)``: earliest ``written_at`` and the number of copies."""
    return (lines.select(commit_day().alias("day"), "doc", "written_at")
            .groupBy("day", "doc").agg(F.min("written_at").alias("first_written"), F.count("*").alias("copies")))


def compact_commit_files(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Rewrite the commit zone with each distinct document once per day folder."""
    dest = destination or f"{new_run_dir(spark, 'raw')}/commits-compacted"
    folder = f"{dest}.summary"
    compacted = compact(commit_lines(spark, tables_dir))
    compacted.write.mode("errorifexists").parquet(folder)
    summary = spark.read.parquet(folder)
    write_daily_jsonl(summary.select("doc", "day"), dest)
    return summary.select("day", "doc", "first_written", "copies")


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand nested structs into dotted top-level columns; arrays stay whole."""
    cols = []

    def walk(prefix: str, dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}{sep}{f.name}" if prefix else f.name, f.dataType, path + [f.name])
        else:
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(prefix))

    walk("", df.schema, [])
    return df.select(*cols)


def infer_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land commit documents as files, read them with an inferred schema and flatten them.

    A multi-file JSON scan merges the files' schemas by column name; a key
    missing from a file reads as null.  Unparseable lines keep their text in
    ``_corrupt_record``.
    """
    zone = f"{new_run_dir(spark, 'raw')}/commits"
    write_daily_jsonl(commit_lines(spark, tables_dir).select("doc", commit_day().alias("day")), zone)
    df = spark.read.option("mode", "PERMISSIVE").json(zone)
    return flatten(df.drop("year", "month", "day"))


def collection_window(commit_src: DataFrame, issue_src: DataFrame, until: dt.datetime, num_days: int) -> DataFrame:
    """Good commit lines with ``since <= committer date <= until``; good issue lines updated at or after ``since``."""
    since = wall_time(until - dt.timedelta(days=num_days))
    upto = wall_time(until)
    c = parse_commits(commit_src).where(F.col("reason").isNull())
    cd = local_ts(F.col("p.commit.committer.date"))
    commits = c.where((cd >= since) & (cd <= upto)).select(F.lit("commit").alias("kind"), "path", "written_at", "doc")
    i = parse_issues(issue_src).where(F.col("reason").isNull())
    issues = i.where(local_ts(F.col("p.updated_at")) >= since).select(
        F.lit("issue").alias("kind"), "path", "written_at", "doc")
    return commits.unionByName(issues)


def collection_window_filter(spark: SparkSession, tables_dir: str, until: dt.datetime = dt.datetime(2024, 12, 31),
                             num_days: int = 3) -> DataFrame:
    return collection_window(commit_lines(spark, tables_dir), issue_lines(spark, tables_dir), until, num_days)


def repo_list_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_keys(repo_list(spark, tables_dir))


def repository_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(repo_lines(spark, tables_dir))


def repo_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed repository: whether metadata was collected and how many good commit lines name it."""
    keys = repo_list_keys(spark, tables_dir).select("full_name")
    meta = repository_catalog(spark, tables_dir).select("full_name").where(F.col("full_name").isNotNull()).distinct()
    good = parse_commits(commit_lines(spark, tables_dir)).where(F.col("reason").isNull())
    per_repo = good.groupBy(F.col("p.repo").alias("full_name")).agg(F.count("*").alias("commit_lines"))
    return (keys.join(meta.withColumn("has_metadata", F.lit(True)), "full_name", "left")
            .join(per_repo, "full_name", "left")
            .select("full_name", F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
                    F.coalesce("commit_lines", F.lit(0)).cast("bigint").alias("commit_lines")))


# -- train/test export ---------------------------------------------------------------

EXPORT_KEYS = ["sha", "node_id", "commit", "url", "author", "committer", "parents", "repo"]
_EXPORT_DOC = T.StructType([T.StructField(k, T.StringType()) for k in EXPORT_KEYS]
                           + [T.StructField("_corrupt", T.StringType())])
#: Hash-prefix buckets used to find the train/test cut without a global sort.
SPLIT_BUCKET_HEX = 4


def seeded_split(rows: DataFrame, identity: list[str], portion: float, seed: int) -> DataFrame:
    """Add ``split``: exactly ``floor(portion * n)`` rows 'train', the rest 'test'.

    Rows are ordered by ``md5(seed:identity)``.  Counts over hash prefixes, at most 65,536,
    tell in which of them the cut lies, and the counts of that one's hashes tell where.  Every
    row is then labelled where it is read; only copies of the row at the cut are counted out.
    """
    key = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in identity]))
    keyed, others = rows.withColumn("__key", key), list(rows.columns)
    prefix = F.substring("__key", 1, SPLIT_BUCKET_HEX)
    counts = sorted(keyed.groupBy(prefix.alias("prefix")).count().collect())
    total = sum(n for _, n in counts)
    cut, before, edge = math.floor(portion * total + 1e-9), 0, None
    for name, n in counts:
        if before + n > cut:
            edge = name
            break
        before += n
    if edge is None:
        return rows.select(F.lit("train").alias("split"), *others)
    hashes = keyed.where(prefix == edge).groupBy("__key").agg(F.count("*").alias("copies"))
    passed = F.lit(before) + F.sum("copies").over(Window.orderBy("__key"))
    at, copies, passed_at = hashes.withColumn("passed", passed).where(F.col("passed") > cut).orderBy("__key").first()
    label = F.when(F.col("__key") < at, "train").otherwise("test").alias("split")
    one = keyed.where(F.col("__key") == at).groupBy("__key").agg(F.first(F.struct(*others)).alias("row"))
    of_cut = one.select("row", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    train = cut - (passed_at - copies)
    return keyed.where(F.col("__key") != at).select(label, *others).unionByName(
        of_cut.select(F.when(F.col("copy") <= train, "train").otherwise("test").alias("split"), "row.*"))


def export_rows(lines: DataFrame) -> DataFrame:
    """Commit lines that are JSON objects, with the exported top-level keys as JSON text."""
    p = F.col("p")
    return with_parsed(lines, _EXPORT_DOC).where(is_object(p)).select(
        "path", "written_at", "doc", *[p.getField(k).alias(k) for k in EXPORT_KEYS])


def train_test_split_export(spark: SparkSession, tables_dir: str, portion: float = 0.8, seed: int = 42,
                            target: str = "repo", destination: str | None = None) -> DataFrame:
    """Split commit documents into train and test CSV folders; test lacks ``target``.

    Raises on empty input.  The destination holds ``train/`` and ``test/`` and is
    replaced only after both are written.
    """
    rows = export_rows(commit_lines(spark, tables_dir))
    if rows.isEmpty():
        raise ValueError("train_test_split_export: the input has no rows")
    split = seeded_split(rows, ["path", "written_at", "doc"], portion, seed).drop("path", "written_at", "doc")
    dest = destination or f"{new_run_dir(spark, 'export')}/split"
    options = {"header": "true", "escape": '"', "multiLine": "true"}
    staged = f"{dest}.parts"
    split.write.mode("errorifexists").partitionBy("split").parquet(staged)
    parts = spark.read.parquet(staged)
    train = parts.where(F.col("split") == "train").drop("split")
    test = parts.where(F.col("split") == "test").drop("split")
    if target in test.columns:
        test = test.drop(target)
    folder = f"{dest}.new-{uuid.uuid4().hex[:8]}"
    train.write.options(**options).csv(f"{folder}/train")
    test.write.options(**options).csv(f"{folder}/test")
    swap_in(spark, folder, dest)
    remove_own(spark, staged)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in EXPORT_KEYS])
    test_schema = T.StructType([f for f in schema.fields if f.name != target])
    tr = spark.read.options(**options).schema(schema).csv(f"{dest}/train")
    te = spark.read.options(**options).schema(test_schema).csv(f"{dest}/test")
    if target in EXPORT_KEYS:
        te = te.withColumn(target, F.lit(None).cast("string"))
    return (tr.select(F.lit("train").alias("split"), *EXPORT_KEYS)
            .unionByName(te.select(F.lit("test").alias("split"), *EXPORT_KEYS)))
