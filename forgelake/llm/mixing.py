"""Mixing sources to target weights.

Each source gets a word budget.  Its documents stand in a fixed random order (a
hash of the id); whole epochs are taken first, and a last, partial epoch takes
documents in that order until the budget is reached exactly.  The order is cut
into key ranges, so the running word count is a sum per range, a prefix sum over
the ranges, and a running sum inside the one range that holds the cut.  Only the
cut points go back to the documents: their text is never shuffled.

Defined results: a null source is a source of its own; a null text has no words;
a document without words takes nothing; repeated rows share what falls to their
id; no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.llm.words import unused_name

WORD = r"[^\x20\x09-\x0D]+"

#: No source is repeated more often than this.
MOST_EPOCHS = 3

#: Documents per key range, on average; one range of one source is summed in one task.
RANGE_ROWS = 20_000


def word_count(text: Column | str) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: int = MOST_EPOCHS) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What a capped share leaves over goes to the others by weight, until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_, rest = list(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = rest * weights[i] / total
        over = [i for i in open_ if targets[i] > most * sizes[i]]
        if not over:
            break
        for i in over:
            targets[i] = float(most * sizes[i])
            rest -= targets[i]
        open_ = [i for i in open_ if i not in set(over)]
    return targets


def budgets(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source: its size, target, whole epochs and the words left for the last epoch.

    The Spark driver sees one row per source.  ``weights`` repeat over the sources in code point order.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    targets = share_out([r.size for r in found], [weights[i % len(weights)] for i in range(len(found))])
    rows = []
    for r, target in zip(found, targets):
        words = round(target)
        epochs, rest = divmod(words, r.size) if r.size else (0, 0)
        rows.append((r.source, r.size, target, epochs, rest))
    return sized.sparkSession.createDataFrame(
        rows, "source string, source_size long, target double, epochs long, rest long")


def cut_points(sized: DataFrame, budget: DataFrame) -> DataFrame:
    """Where the last epoch of each source ends: the key and id of the document there, and its words taken."""
    ranges = max(1, -(-sized.count() // RANGE_ROWS))
    keyed = (sized.groupBy("source", "key", "doc_id").agg(F.sum("size").alias("size"), F.count("*").alias("ties"))
             .withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(ranges))))
    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    ends = (sums.join(budget, sums["source"].eqNullSafe(budget["source"]))
            .where("before < rest and rest <= before + held")
            .select(sums["source"].alias("at_source"), F.col("range").alias("at_range"), "before", "rest"))
    inside = keyed.join(ends, keyed["source"].eqNullSafe(ends["at_source"]) & (keyed["range"] == ends["at_range"]))
    running = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (inside.withColumn("above", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
            .where("above < rest and rest <= above + size")
            .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                    F.floor((F.col("rest") - F.col("above")) / F.col("ties")).alias("cut_words")))


def take_words(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7,
               extra: str = "mix") -> DataFrame:
    """Add a struct column ``extra`` (size, source_size, target, epochs, last, taken) to the documents.

    ``epochs`` counts whole copies and ``last`` the leading words of one more; ``taken`` sums both.
    """
    size, key = word_count("text"), F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = documents.select("source", "doc_id", size.alias("size"), key.alias("key"))
    budget = budgets(sized, weights)
    ends = cut_points(sized, budget)
    plan = budget.join(ends, budget["source"].eqNullSafe(ends["cut_source"]), "left").select(
        F.struct(*[F.col(c) for c in ("source", "source_size", "target", "epochs", "cut_key", "cut_id", "cut_words")])
        .alias("plan_"))
    kept = documents.select(F.struct("*").alias("doc_"), size.alias("size_"), key.alias("key_"))
    joined = kept.join(plan, F.col("doc_.source").eqNullSafe(F.col("plan_.source")), "left")
    at, end = F.struct("key_", "doc_.doc_id"), F.struct("plan_.cut_key", "plan_.cut_id")
    last = (F.when(F.col("plan_.cut_key").isNull(), 0).when(at < end, F.col("size_"))
            .when(at == end, F.col("plan_.cut_words")).otherwise(0).cast("long"))
    return joined.withColumn("last_", last).select("doc_.*", F.struct(
        F.col("size_").alias("size"), "plan_.source_size", "plan_.target", "plan_.epochs", F.col("last_").alias("last"),
        (F.col("plan_.epochs") * F.col("size_") + F.col("last_")).alias("taken")).alias(extra))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """The mix itself, in the columns of ``documents``: a row per copy; the copy at a source's cut is cut there."""
    name = unused_name(documents, "mix")
    taken = take_words(documents, weights, seed, name)
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)")), F.lit(1),
                                F.col(f"{name}.last").cast("int")), "")
    whole = F.col(f"{name}.epochs") + (F.col(f"{name}.last") == F.col(f"{name}.size")).cast("long")
    copies = taken.where(F.col(f"{name}.taken") > 0).withColumn(f"{name}_n", F.explode(
        F.sequence(F.lit(1), F.col(f"{name}.epochs") + (F.col(f"{name}.last") > 0).cast("long"))))
    text = F.when(F.col(f"{name}_n") <= whole, F.col("text")).otherwise(part)
    return copies.withColumn("text", text).select(*[f"`{c}`" for c in documents.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2, 3 repeating."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return take_words(documents).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.epochs")
