"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows of a group are ranked, and the digits of a rank, in base ``FANOUT``, say where a row hangs in the
tree.  Within a block of ranks the digits are grouped away one after the other, each step nesting the
nodes below in an array of structs.  A block therefore holds its whole subtree, and its proofs come from
unfolding it again, without joining rows to their parents.  The digests of the blocks are the leaves of
the next tier, which is built in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import stored

FANOUT = 8
#: Digits per block: a block holds up to FANOUT ** DIGITS rows.
DIGITS = 3
BLOCK = FANOUT ** DIGITS
STEPS = "array<struct<before: string, after: string>>"


def field_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def merkle_manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Hang every row of ``leaves`` in a tree per group, and the groups in a tree of their own.

    Rows of a group follow each other by ``order_col`` (NULL first, ties by the digest in ``leaf_col``),
    groups by name (NULL first, then bytewise).  While several nodes remain, every ``FANOUT`` consecutive
    ones, or those left at the end, become the SHA-256 of their hexadecimal digests.

    Adds ``subroot`` (the digest of the row's group), ``root`` (that of the dataset) and ``steps``, the
    proof: per level from the leaf to the root the digests ``before`` and ``after`` the row's own node.
    Columns of these names are replaced.  A missing leaf digest counts as an empty text, repeated rows
    are leaves of their own, and an empty table gives no rows.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    item = F.struct(*(F.col(f"`{c}`") for c in names)).alias("item")
    # "" stands for the missing name and sorts before "=" and any name behind it.
    group = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("group")
    ranked = _ranked(leaves.select(group, F.col(f"`{order_col}`").alias("place"),
                                   F.coalesce(F.col(f"`{leaf_col}`"), F.lit("")).alias("digest"), item))
    trees = _proofs(ranked).select("group", "item", F.col("top").alias("subroot"), "steps")
    subroots = stored(trees.groupBy("group").agg(F.first("subroot").alias("digest")), "subroots")
    whole = _proofs(_ranked(subroots.select(F.lit("").alias("group"), F.col("group").alias("place"), "digest",
                                            F.struct("group").alias("item"))))
    return trees.join(whole.select("item.group", F.col("top").alias("root"), F.col("steps").alias("last_steps")), "group").select(
        "item.*", "subroot", "root", F.concat("steps", "last_steps").alias("steps"))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(steps, leaf, lambda node, s: _joined(s["before"], node, s["after"]))


def _joined(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests).cast("binary"), 256)


def _ranked(nodes: DataFrame) -> DataFrame:
    """Replace ``place`` by the rank of a node in its group, from 0, and add the group's ``size``.

    Rows are dealt by ranges and counted within them, so no group has to pass through one task.
    """
    # Rows that are equal in all else are told apart by where they were read, so that they can be spread.
    order = "group", "place", "digest", "_row"
    dealt = (nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
             .drop("_row").withColumn("_at", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright("_at", 33)))
    dealt = stored(dealt.drop("place"), "ranked-leaves")
    parts = dealt.groupBy("group", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("group", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_n").over(Window.partitionBy("group")).alias("size"))
    return dealt.join(starts, ["group", "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _proofs(nodes: DataFrame) -> DataFrame:
    """From (group, rank, size, digest, item) to (group, item, top, steps)."""
    tree = nodes.select("group", F.floor(F.col("rank") / BLOCK).alias("block"), "size",
                        *(F.floor(F.col("rank") / FANOUT ** k % FANOUT).cast("int").alias(f"digit{k}") for k in range(DIGITS)),
                        "digest", F.struct("digest", "item").alias("node"))
    # One shuffle brings a block together; all further grouping stays within its task.
    tree = tree.repartition("group", "block")
    for k in range(DIGITS):
        keys = ["group", "block", "size", *(f"digit{j}" for j in range(k + 1, DIGITS))]
        children = F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "node")),
                                lambda a, b: a["digit"] - b["digit"])
        children = F.transform(children, lambda c: c["node"])
        tree = tree.groupBy(*keys).agg(children.alias("children"))
        # A level with a single node is the top already and is passed on as it is.
        digest = F.when(F.col("size") > FANOUT ** k, F.sha2(F.array_join("children.digest", "").cast("binary"), 256))
        tree = tree.withColumn("digest", F.coalesce(digest, F.col("children")[0]["digest"]))
        tree = tree.select(*keys, "digest", F.struct("digest", "children").alias("node"))
    blocks = stored(tree, "manifest-blocks")

    above = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                          F.struct("block").alias("item"))
    if above.where("size > 1").isEmpty():
        unfolded = blocks.select("group", "size", "node", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    else:
        upper = _proofs(above).select("group", "item.block", "top", "steps")
        unfolded = blocks.drop("digest").join(upper, ["group", "block"])
    for k in reversed(range(DIGITS)):
        unfolded = (unfolded.withColumn("child", F.explode(F.transform("node.children", _with_steps(k))))
                    .select("group", "size", "top", "child.node", "child.steps"))
    return unfolded.select("group", "node.item", "top", "steps")


def _with_steps(level: int) -> Callable[[Column, Column], Column]:
    """A function that puts the siblings of the i-th child in front of the steps above it."""
    digests = F.col("node.children.digest")

    def opened(child: Column, i: Column) -> Column:
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("after"))
        own = F.when(F.col("size") > FANOUT ** level, F.array(step)).otherwise(F.array().cast(STEPS))
        return F.struct(child.alias("node"), F.concat(own, F.col("steps")).alias("steps"))

    return opened
