"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.llm.positions import with_positions
from drivefit.llm.scratch import Scratch

PROOF = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 byte count, a colon and its text, or `-` if null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another leaf than the original one leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """The hashes of a proof in one string, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


class _Rollup:
    """Builds trees of `fanout` children a node in blocks of `levels` levels.

    Nodes are rows of `tree`, `size` (nodes of that tree), `rank` (their place,
    from 0) and `node`, a struct of `hash` and `item`.
    """

    def __init__(self, scratch: Scratch, fanout: int, levels: int):
        self.scratch, self.fanout, self.levels = scratch, fanout, levels
        self.leaves = fanout ** levels

    def rolled(self, nodes: DataFrame) -> DataFrame:
        """One row per block: `tree`, `size`, `block` and `node`, in which the children are nested.

        The rank within the block becomes a column for each of its digits.
        Grouping by all but the last digit turns siblings into their parent;
        then the next digit goes.  All of it happens where the first shuffle
        put the block.  A node that is alone on its level is the root of its
        tree already and passes through unhashed.
        """
        digits = [f"_digit{k}" for k in range(self.levels)]
        place = lambda k: F.floor(F.col("rank") / F.lit(self.fanout ** k)) % self.fanout
        rows = nodes.select(
            "tree", "size", F.floor(F.col("rank") / F.lit(self.leaves)).alias("block"),
            *[place(k).alias(name) for k, name in enumerate(digits)], "node").repartition("tree", "block")
        for k, name in enumerate(digits):
            kids = F.transform(F.sort_array(F.collect_list(F.struct(name, "node"))), lambda kid: kid["node"])
            hashed = F.col("size") > self.fanout ** k
            rows = rows.groupBy("tree", "size", "block", *digits[k + 1:]).agg(kids.alias("kids")).select(
                "tree", "size", "block", *digits[k + 1:],
                F.struct(
                    F.when(hashed, F.sha2(F.array_join(F.col("kids.hash"), ""), 256)).otherwise(F.col("kids")[0]["hash"]).alias("hash"),
                    hashed.alias("hashed"), "kids").alias("node"))
        return self.scratch.store(rows)

    def unrolled(self, above: Column) -> Column:
        """The leaves of a block's `node` as structs of `node` and `above`, the proof from there to the root."""
        found = F.array(F.struct(F.col("node").alias("node"), above.alias("above")))
        for _ in range(self.levels):
            found = F.flatten(F.transform(found, self._children))
        return found

    def _children(self, parent: Column) -> Column:
        kids = parent["node"]["kids"]
        joined = lambda start, length: F.array_join(F.slice(kids, start, length)["hash"], "")
        level = lambda k: F.array(F.struct(joined(F.lit(1), k).alias("before"), joined(k + 2, F.lit(self.fanout)).alias("after")))
        return F.transform(kids, lambda kid, k: F.struct(
            kid.alias("node"),
            F.when(parent["node"]["hashed"], F.concat(level(k), parent["above"])).otherwise(parent["above"]).alias("above")))

    def above(self, blocks: DataFrame) -> DataFrame:
        """For every block of `rolled`: `above`, the proof from its root to that of its tree, and `top`, the latter's hash."""
        if (blocks.agg(F.max("size")).first()[0] or 0) <= self.leaves:
            return blocks.select("tree", "block", F.array().cast(PROOF).alias("above"), F.col("node.hash").alias("top"))
        upper = self.rolled(blocks.select(
            "tree", F.ceil(F.col("size") / F.lit(self.leaves)).alias("size"), F.col("block").alias("rank"),
            F.struct(F.col("node.hash").alias("hash"), F.col("block").alias("item")).alias("node")))
        return self.leaves_of(upper, self.above(upper)).select("tree", F.col("item").alias("block"), "above", "top")

    def leaves_of(self, blocks: DataFrame, over: DataFrame) -> DataFrame:
        """The nodes that went into `rolled`: `tree`, `item`, `hash`, `above` and `top`."""
        leaf = F.explode(self.unrolled(F.col("above"))).alias("_leaf")
        return blocks.join(over, ["tree", "block"]).select("tree", "top", leaf).select(
            "tree", "_leaf.node.item", "_leaf.node.hash", "_leaf.above", "top")


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
             tree_column: str = "source", carry: Sequence[str] = (), fanout: int = 3, levels: int = 6) -> DataFrame:
    """One row per document: its id, the `carry` columns, `leaf`, `subroot`, `root` and `proof`.

    `leaf` is the `leaf_hash` of the document's `columns`.  The documents of each
    value of `tree_column`, by ascending id, form a tree: `fanout` consecutive
    hashes, joined, give the hash above them, until one is left, the `subroot`.
    The subroots, by their value (null first), form the tree that ends in
    `root`.  `proof` holds for each level the hashes `before` and `after` the
    document's own; `fold` turns it and the leaf into the root.

    Only hashes and `carry` columns are shuffled, never texts.  A block of
    `fanout ** levels` documents is one row while its tree is built, so a large
    source is many rows; only the roots of blocks are joined to what lies above
    them.  Documents with the same id are ordered by their hash.  Null ids come
    first.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    rollup = _Rollup(scratch, fanout, levels)
    item = F.struct(F.col(id_column).alias("id"), *[F.col(name).alias(f"carry{k}") for k, name in enumerate(carry)])
    leaves = scratch.store(docs.select(
        F.col(tree_column).alias("name"), F.col(id_column).alias("id"), leaf_hash(*[F.col(name) for name in columns]).alias("hash"),
        item.alias("item")))
    placed = scratch.store(with_positions(leaves, ["name", "id", "hash"], scratch))
    sizes = scratch.store(placed.groupBy("name").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")))
    trees = scratch.store(with_positions(sizes, ["name"], scratch).withColumnRenamed("position", "tree"))
    nodes = placed.join(trees.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", "size", (F.col("position") - F.col("first")).alias("rank"), F.struct("hash", "item").alias("node"))
    blocks = rollup.rolled(nodes)
    over = scratch.store(rollup.above(blocks))

    subroots = over.where("block = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).alias("size"), F.col("tree").alias("rank"),
        F.struct(F.col("top").alias("hash"), F.col("tree").alias("item")).alias("node"))
    forest = rollup.rolled(subroots)
    beyond = rollup.leaves_of(forest, rollup.above(forest)).select(
        F.col("item").alias("tree"), F.col("above").alias("beyond"), F.col("top").alias("root"))
    whole = over.join(beyond, "tree").select(
        "tree", "block", F.concat("above", "beyond").alias("above"), F.struct(F.col("top").alias("subroot"), "root").alias("top"))
    return rollup.leaves_of(blocks, whole).select(
        F.col("item.id").alias(id_column), *[F.col(f"item.carry{k}").alias(name) for k, name in enumerate(carry)],
        F.col("hash").alias("leaf"), "top.subroot", "top.root", F.col("above").alias("proof"))
