"""Links between the members of regions, and connected components of links, in DataFrame operations.

Components are a distributed union-find.  Nodes first take the smallest id within a few
links, which settles stars and dense groups.  Then, each round, every node joins its
neighbour that comes first in a random order of that round, and links are drawn anew
between what the nodes have joined.  Random orders shrink long chains as fast as stars, so
the rounds grow with the logarithm of the nodes.  A node with very many links is met by
map-side minima and by joins that Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.session import new_run_dir


def saved(df: DataFrame) -> DataFrame:
    """Compute once: write a table below the shared checkpoint folder and read it back.

    Unlike a checkpoint, what is read back carries no constraints of the old plan, which
    grow without bound when a loop joins its own results.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(df: DataFrame, column: str, joined: DataFrame) -> DataFrame:
    """Replace the nodes of a column by what they have joined."""
    to = joined.select(F.col("node").alias("node_"), F.col("to").alias("to_"))
    return df.join(to, F.col(column) == F.col("node_"), "left").withColumn(column, F.coalesce("to_", column)).drop("node_", "to_")


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the smallest id that links reach, for every node of a link ``a``, ``b``.

    Null ends, links of a node to itself and repeated links change nothing.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    near = saved(_nearest_labels(links))
    roots, step = near.select("id", F.col("known").alias("root")), 0
    to = near.select(F.col("id").alias("node"), F.col("known").alias("to"))
    further = near.where("id <> known").join(near.select(F.col("known").alias("id")).distinct(), "id").select(F.col("id").alias("a"), F.col("known").alias("b"))
    links = saved(_moved(_moved(links, "a", to), "b", to).unionByName(further)
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(step), F.col(c)).alias("rank"), F.col(c).alias("node"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        joined = saved(ends.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("first"))
                       .select("node", F.least("first", order("node"))["node"].alias("to")).where("node <> to"))
        roots = _moved(roots, "root", joined)
        links = saved(_moved(_moved(links, "a", joined), "b", joined).where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        step += 1
    roots = saved(roots)
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")


def _nearest_labels(links: DataFrame, hops: int = 3) -> DataFrame:
    """Give each linked node the smallest id within some links.

    Nodes with one label are surely connected, others may be, too.
    """
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("known"))
    for _ in range(hops - 1):
        near = labels.select(F.col("a").alias("b"), F.col("known").alias("near"))
        labels = ends.join(near, "b").groupBy("a").agg(F.min("near").alias("near")).join(labels, "a").select(
            "a", F.least("near", "known").alias("known"))
    return labels.select(F.col("a").alias("id"), "known")


def distinct_regions(members: DataFrame) -> DataFrame:
    """Of regions with the same members, as near copies share many, keep one.

    Members are compared by their number and three sums of hashes, 93 bits in all.
    """
    about = [c for c in ("doc", "n", "short") if c in members.columns]
    sums = [F.sum(F.pmod(F.xxhash64(*about, F.lit(k)), F.lit(1 << 31))).alias(f"sum{k}") for k in range(3)]
    held = members.groupBy("region").agg(F.count("*").alias("held"), *sums)
    kept = held.groupBy("held", "sum0", "sum1", "sum2").agg(F.min("region").alias("region"))
    return members.join(kept.select("region"), "region", "left_semi")


def linked_sets(members: DataFrame, similar: Callable[[DataFrame], DataFrame], edits: Callable[[DataFrame], DataFrame],
                percent: int, small: int = 32, depth: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever pairs of similar members connect, in time that doesn't grow with
    the square of a group of near copies.

    ``members`` has region, doc, its size n, how usual it is, and ``short``; of two similar members, one at least is
    short in some region that they share.  All members of a region are first compared with its pivot, the most usual
    one.  What is then not yet connected is compared directly in regions of up to ``small`` members.  Members of larger
    ones are described by how they differ from the pivot: two that are similar, but not both to the pivot, have
    differences in common, so ``edits`` names new, smaller regions by the pivot and such a difference.  After
    ``depth`` rounds whatever is left is compared directly.
    """
    links = members.sparkSession.createDataFrame([], "a long, b long")

    def apart(members: DataFrame) -> DataFrame:
        """Members of the regions that aren't in one component yet, with their label and the region's size."""
        found = components(links).select(F.col("id").alias("doc"), "component")
        labelled = members.drop("label", "held").join(found, "doc", "left").withColumn("label", F.coalesce("component", "doc")).drop("component")
        open_ = labelled.groupBy("region").agg(F.count("*").alias("held"), F.min("label").alias("lo"), F.max("label").alias("hi"), F.max("short").alias("any"))
        return saved(labelled.join(open_.where("lo < hi and any").select("region", "held"), "region"))

    def pairs(found: DataFrame) -> DataFrame:
        close = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
        return found.where(close & (F.col("label") != F.col("other_label"))).select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()

    for left in reversed(range(depth)):
        members = apart(distinct_regions(members))
        if members.isEmpty():
            break
        pivots = members.groupBy("region").agg(F.max(F.struct("usual", "doc", "n", "label")).alias("p")).select(
            "region", F.col("p.doc").alias("other"), F.col("p.n").alias("other_n"), F.col("p.label").alias("other_label"))
        met = saved(members.join(pivots, "region").where("doc <> other or n <> other_n"))
        links = saved(links.unionByName(similar(pairs(met))))
        members = apart(met.drop("other_n", "other_label"))
        few = members if not left else members.where(F.col("held") <= small)
        others = few.select("region", F.col("doc").alias("other"), F.col("n").alias("other_n"), F.col("label").alias("other_label"), F.col("short").alias("other_short"))
        direct = few.drop("other").join(others, "region").where("doc < other and (short or other_short)")
        links = saved(links.unionByName(similar(pairs(direct))))
        if not left:
            break
        wide = members.where(F.col("held") > small).select("doc", F.col("other").alias("pivot"), "n", "usual").distinct()
        members = saved(edits(wide))
    return links
