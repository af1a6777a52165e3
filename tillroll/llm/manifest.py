"""A Merkle manifest: one digest that vouches for every document of a dataset.

Each document is a leaf.  The leaves of a source, in order of doc_id, are hashed in
runs of FANOUT until one node is left, and so are the nodes of the sources.  A
document's proof lists the hashes beside its path, which lead from its leaf to
the root again.

Each level is one aggregation: a parent's children are spread into one column
for each slot.  All columns together give the parent's hash, all but the own one a
child's siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import stored
from tillroll.session import new_work_dir

FANOUT = 3
#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: Hashes before and after a node on one level of its path.
STEP = "array<struct<before: string, after: string>>"


def leaf_hash(*values: str | Column) -> Column:
    """SHA-256 of the values, each with its length in bytes so that no two lists of values read the same."""

    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: str, path: str) -> Column:
    """The root that a leaf's hash and the siblings of its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(path: str) -> Column:
    """All hashes of a path as one text, level by level, from left to right."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))


def placed(nodes: DataFrame, order: list[str], work: str) -> DataFrame:
    """``nodes`` with ``place`` (from 0, by ``order`` within ``tree``) and ``nodes`` (how many the tree has).

    Rows are sorted over all partitions, so no tree has to fit into one task:
    a row's place is the one in its partition plus the tree's rows in those before.
    """
    sorted_rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = F.monotonically_increasing_id()
    rows = stored(sorted_rows.withColumn("at", at).withColumn("part", F.shiftright("at", 33)), f"{work}/sorted")
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.col("start") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("rows").over(tree).alias("nodes"))
    joined = rows.join(stored(runs, f"{work}/runs"), ["tree", "part"])
    return joined.withColumn("place", F.col("at") - F.col("start")).drop("at", "part", "start")


class Trees:
    """Hash trees over rows of tree, hash, place and nodes; other columns ride along with their leaf."""

    def __init__(self, leaves: DataFrame, work: str):
        self.columns = [c for c in leaves.columns if c not in ("tree", "place", "nodes")]
        #: One table for each level: a parent with its children in the columns c0, c1 and so on.
        self.levels: list[DataFrame] = []
        child = F.struct(*self.columns)
        nodes = leaves.select("tree", "place", "nodes", child.alias("child"))
        #: Nodes without a parent, by tree: those of one leaf first, then the last ones of each level.
        self.single = nodes.where("nodes = 1").select("tree", "child")
        tops = [self.single.select("tree", F.col("child.hash").alias("hash"))]
        nodes = nodes.where("nodes > 1")
        while not nodes.isEmpty():
            slot = F.col("place") % FANOUT
            spread = [F.first(F.when(slot == k, F.col("child")), ignorenulls=True).alias(f"c{k}") for k in range(FANOUT)]
            parents = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
                F.ceil(F.first("nodes") / FANOUT).alias("nodes"), *spread
            )
            hashes = F.concat_ws("", *[F.col(f"c{k}.hash") for k in range(FANOUT)])
            level = stored(parents.withColumn("hash", F.sha2(hashes, 256)), f"{work}/level{len(self.levels)}")
            self.levels.append(level)
            tops.append(level.where("nodes = 1").select("tree", "hash"))
            nodes = level.where("nodes > 1").select("tree", "place", "nodes", F.struct("hash").alias("child"))
        #: tree and hash of every tree's last node.
        self.tops = reduce(DataFrame.union, tops)

    def leaves(self, above: DataFrame) -> DataFrame:
        """Every leaf's columns, and ``path``: its own steps, then those of ``above`` (tree, path and other columns)."""
        extra = [c for c in above.columns if c not in ("tree", "path")]
        alone = self.single.join(above, "tree").select("tree", "child.*", "path", *extra)
        if not self.levels:
            return alone
        paths = None
        for depth in reversed(range(len(self.levels))):
            level = self.levels[depth]
            ended = level.where("nodes = 1").join(above, "tree")
            parents = ended if paths is None else ended.unionByName(level.where("nodes > 1").join(paths, ["tree", "place"]))
            children = []
            for k in range(FANOUT):
                before = F.concat_ws("", *[F.col(f"c{i}.hash") for i in range(k)])
                after = F.concat_ws("", *[F.col(f"c{i}.hash") for i in range(k + 1, FANOUT)])
                step = F.array(F.struct(before.alias("before"), after.alias("after")))
                children.append(F.struct((F.col("place") * FANOUT + k).alias("place"), F.col(f"c{k}").alias("child"), F.concat(step, "path").alias("path")))
            spread = parents.select("tree", *extra, F.explode(F.array(*children)).alias("c")).where("c.child IS NOT NULL")
            if depth:
                paths = spread.select("tree", "c.place", "c.path", *extra)
            else:
                return alone.unionByName(spread.select("tree", "c.child.*", "c.path", *extra))


def proofs(docs: DataFrame, *kept: str) -> DataFrame:
    """doc_id, leaf, subroot (of its source), root, path and the columns ``kept`` for every row of ``docs``.

    NULL in any column counts as such.  Documents without a source form a source
    of their own, the first.  Rows that share a doc_id are ordered by their hash.  An
    empty table has no root.  Columns that no leaf covers are not read.
    """
    work = new_work_dir(docs.sparkSession, "manifest")
    # Sources in byte order, NULL before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_hash(*COVERED).alias("hash"), F.struct(F.lit(0).alias("_"), *kept).alias("kept"))
    leaves = stored(leaves, f"{work}/leaves")
    sources = Trees(placed(leaves, ["doc_id", "hash"], f"{work}/documents"), f"{work}/documents")
    subroots = stored(sources.tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), f"{work}/subroots")
    dataset = Trees(placed(subroots, ["source"], f"{work}/sources"), f"{work}/sources")
    root = dataset.tops.select("tree", F.col("hash").alias("root"), F.array().cast(STEP).alias("path"))
    above = dataset.leaves(root).select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    found = sources.leaves(stored(above, f"{work}/above"))
    return found.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", *[F.col("kept")[c].alias(c) for c in kept])


def verified(docs: DataFrame, received: str) -> DataFrame:
    """Checks texts read back later, in the column ``received``, against the manifest of ``docs``.

    Gives doc_id, leaf, subroot, root, proof_sha256 (digest of the siblings),
    folded_root (where the received text leads to) and verified (whether that is the root).
    """
    now = leaf_hash(*(received if c == "text" else c for c in COVERED))
    found = proofs(docs.select(*COVERED, now.alias("leaf_now")), "leaf_now")
    found = found.withColumn("folded_root", folded("leaf_now", "path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text("path"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
