"""A Merkle manifest: one digest that vouches for every row of a data set.

Every row is a leaf. The leaves of a group, such as a language, are hashed two by
two up to the group's root, and the groups' roots likewise up to one root. The
trees are kept as content-addressed records: the digest of a subtree of up to
`SEGMENT` levels leads to the nodes below it, level by level, so a tree over
billions of rows has a few layers of records, each built by one grouped job.

A proof starts at the root and follows the binary digits of the leaf's rank
down through the records. At every level it collects the child that it doesn't
take, and at the leaf it turns the collected path round. With its proof, a row
is enough to compute the root. Paths travel down for whole subtrees at a time,
so only the last segment is worked out leaf by leaf.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.session import shared_dir

#: Levels of a tree that one record covers; a record has at most 2 ** SEGMENT nodes on its lowest level.
SEGMENT = 10
NO_PATH = "CAST(array() AS array<struct<left: string, right: string>>)"


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts one after the other, in lower-case hex digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Iterable[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` if it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass(frozen=True)
class Trees:
    """Ranked leaves of one tree or many, and the layers of records above them, the lowest first."""

    leaves: DataFrame
    records: list[DataFrame]

    def roots(self) -> DataFrame:
        return self.records[-1].select("_tree", "_digest")


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, the tree over their roots, and its root (None for a table without rows)."""

    groups: Trees
    top: Trees
    root: str | None


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """`leaves` with `_rank`, the place in its tree from 0, and `_size`, the tree's number of leaves.

    Rows are sorted into ranges and keep their place in them, so that no tree has to fit into one task.
    """
    keys = ["_tree", *order]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint().withColumn("_range", F.shiftright("_at", 33))
    ranges = placed.groupBy("_tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n")
    shifts = ranges.select("_tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size"))
    ranked = placed.join(shifts, ["_tree", "_range"]).withColumn("_rank", F.col("_at") + F.col("_shift"))
    return ranked.drop("_range", "_at", "_shift")


def _parents(nodes: Column) -> Column:
    """Digests of every two neighbours; the last node may be alone."""
    pair = lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit("")))
    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, 1)), pair)


def _records(leaves: DataFrame) -> list[DataFrame]:
    """Layers of records: the digest of a subtree with `_levels`, its nodes from the lowest level to its root."""
    layers, nodes = [], leaves
    while True:
        height = F.when(F.col("_size") > 1, F.length(F.bin(F.col("_size") - 1))).otherwise(0)
        lowest = F.transform(F.array_sort(F.collect_list(F.struct("_rank", "_digest"))), lambda node: node["_digest"])
        grouped = nodes.groupBy("_tree", "_size", F.shiftright("_rank", SEGMENT).alias("_subtree")).agg(lowest.alias("_lowest"))
        levels = F.reduce(F.array_repeat(F.lit(0), F.least(F.lit(SEGMENT), height)), F.array("_lowest"),
                          lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
        nodes = grouped.withColumn("_levels", levels).select(
            "_tree", F.col("_subtree").alias("_rank"), (F.shiftright(F.col("_size") - 1, SEGMENT) + 1).alias("_size"),
            F.element_at("_levels", -1)[0].alias("_digest"), "_levels").checkpoint()
        layers.append(nodes)
        if nodes.where("_size > 1").isEmpty():
            return layers


def _trees(leaves: DataFrame, order: list[str]) -> Trees:
    ranked = _ranked(leaves, order)
    return Trees(ranked, _records(ranked.select("_tree", "_rank", "_size", "_digest")))


def build(leaves: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of rows with a `leaf` digest: a tree for each value of `group`, its leaves by `order`.

    Groups are ordered by the bytes of their names; null is a group of its own and
    comes first, as a null in `order` does. Rows equal in both are ordered by their
    digest, so the root does not depend on how the table is stored. The rows are
    read and hashed once; sorting them works on what `leaves` has.
    """
    shared_dir(leaves.sparkSession)
    keyed = leaves.withColumns({
        "_tree": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), "_digest": F.col("leaf")}).checkpoint()
    groups = _trees(keyed, [order, "_digest"])
    top = _trees(groups.roots().select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest"), ["_group"])
    root = top.roots().first()
    return Manifest(groups, top, root["_digest"] if root else None)


def _siblings(levels: Column, rank: Column) -> Column:
    """Within a record, what stands beside the way from its root down to the node of the lowest level at `rank`."""

    def beside(nodes: Column, level: Column) -> Column:
        at = F.call_function("shiftright", rank, level)
        left = F.when(at % 2 == 1, F.get(nodes, at - 1)).otherwise("")
        right = F.when(at % 2 == 0, F.coalesce(F.get(nodes, at + 1), F.lit(""))).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))

    return F.reverse(F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside))


def _descend(trees: Trees, starts: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of all leaves with `_start`, the root of their tree, and `_path`, from the top down.

    `starts` has the `_digest` of each `_tree`'s root and the `_path` above it.
    """
    nodes = starts.select("_tree", F.lit(0).cast("long").alias("_subtree"), "_digest", F.col("_digest").alias("_start"), "_path")
    records = [r.select("_digest", "_levels").dropDuplicates(["_digest"]) for r in trees.records]
    for layer in reversed(records[1:]):
        children = F.transform(F.col("_levels")[0], lambda child, i: F.struct(
            (F.shiftleft("_subtree", SEGMENT) + i).alias("_subtree"), child.alias("_digest"),
            F.concat("_path", _siblings(F.col("_levels"), i)).alias("_path")))
        nodes = nodes.join(layer, "_digest").select("_tree", "_start", F.inline(children))
    rank = F.col("_rank").bitwiseAND((1 << SEGMENT) - 1).cast("int")
    requests = trees.leaves.groupBy("_tree", F.shiftright("_rank", SEGMENT).alias("_subtree")).agg(
        F.collect_list(F.struct(rank.alias("_rank"), *columns)).alias("_leaves"))
    found = F.transform("_leaves", lambda leaf: F.struct(
        *[leaf[c].alias(c) for c in columns], F.concat("_path", _siblings(F.col("_levels"), leaf["_rank"])).alias("_path")))
    return requests.join(nodes, ["_tree", "_subtree"]).join(records[0], "_digest").select("_start", F.inline(found))


def proofs(manifest: Manifest) -> DataFrame:
    """The leaves' columns with `subroot` (their group's), `root` and `proof`.

    A proof lists, from the leaf up, the digests to the left and to the right of
    the way to the root; both are empty where a node is alone. Columns of the
    leaves that have one of these names are replaced.
    """
    start = manifest.top.roots().withColumn("_path", F.expr(NO_PATH))
    subroots = _descend(manifest.top, start, ["_group", "_digest"]).select(F.col("_group").alias("_tree"), "_digest", "_path")
    names = ("subroot", "root", "proof")
    columns = [c for c in manifest.groups.leaves.columns if not c.startswith("_") and c.lower() not in names]
    leaves = _descend(manifest.groups, subroots, columns)
    return leaves.select(*columns, F.col("_start").alias("subroot"), F.lit(manifest.root).alias("root"), F.reverse("_path").alias("proof"))


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.reduce(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
