"""Audit copies of an archive with hash trees.

Every record is hashed together with its offset. Records are grouped into leaves by ranges of
offsets, leaves into nodes of FANOUT children, up to one root. Two copies with equal roots hold
the same records; otherwise only the children of nodes that differ are compared, down to the
records themselves, so little is read again when little is damaged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.sources.store import snapshot

#: Children of a node, and offsets in a leaf.
FANOUT = 64


class HashTree(NamedTuple):
    """Records (offset, digest) and the levels above them (node, digest), leaves first."""

    records: DataFrame
    levels: list[DataFrame]


def build_tree(records: DataFrame, height: int) -> HashTree:
    """Hash tree of ``records``, whose column ``offset`` (long) orders them; all other columns are
    the content. The tree has ``height`` levels above the records.

    A node's digest sums up its children by aggregates that need no order and no list of them:
    their number, and two sums of hashes that contain the child's place. Records that repeat an
    offset all count. A null offset counts as offset -1.
    """
    content = sorted(c for c in records.columns if c != "offset")
    # Each value is hashed with its length, so that neither nulls nor shifted columns are confused.
    parts = [F.coalesce(F.concat_ws(":", F.length(F.col(c).cast("string")), F.col(c).cast("string")), F.lit("-")) for c in content]
    level = records.select(F.coalesce("offset", F.lit(-1)).cast("long").alias("node"), F.sha2(F.concat_ws("|", *parts), 256).alias("digest"))
    level = snapshot(level, "record_hashes")
    hashed, levels = level.withColumnRenamed("node", "offset"), []
    for _ in range(height):
        sums = [F.sum(F.xxhash64(F.lit(seed), "node", "digest").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
        level = level.groupBy(F.floor(F.col("node") / FANOUT).alias("parent")).agg(
            F.concat_ws("/", F.count("*").cast("string"), *sums).alias("sums")).select(
            F.col("parent").alias("node"), F.sha2("sums", 256).alias("digest"))
        level = snapshot(level, "tree_level")
        levels.append(level)
    return HashTree(hashed, levels)


def tree_height(*copies: DataFrame) -> int:
    """Levels needed until the offsets of all copies meet in one node (or in two next to zero, if
    there are negative offsets)."""
    most = max(copy.agg(F.max(F.abs("offset"))).first()[0] or 0 for copy in copies)
    height = 1
    while most >= FANOUT**height:
        height += 1
    return height


def damaged_records(original: HashTree, replica: HashTree) -> DataFrame:
    """(offset, state) of the records that differ between two trees of equal height: ``changed``,
    ``missing`` from the replica or ``extra`` in it."""
    suspects = None
    for ours, theirs in zip(reversed(original.levels), reversed(replica.levels), strict=True):
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT)
            ours, theirs = (x.withColumn("parent", parent).join(suspects, "parent", "left_semi") for x in (ours, theirs))
        differ = ours.select("node", F.col("digest").alias("a")).join(
            theirs.select("node", F.col("digest").alias("b")), "node", "full").where("not a <=> b")
        suspects = snapshot(differ.select(F.col("node").alias("parent")), "suspects")

    def below(tree: HashTree, name: str) -> DataFrame:
        inside = tree.records.withColumn("parent", F.floor(F.col("offset") / FANOUT)).join(suspects, "parent", "left_semi")
        # Records that repeat an offset are compared as one: their number and the sum of hashes.
        return inside.groupBy("offset").agg(F.concat_ws(
            "/", F.count("*").cast("string"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).cast("string")).alias(name))

    both = below(original, "a").join(below(replica, "b"), "offset", "full").where("not a <=> b")
    return both.select("offset", F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed").alias("state"))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``original``; both have a column ``offset`` and the same
    content columns. Equal copies and empty tables give no rows."""
    height = tree_height(original, replica)
    return damaged_records(build_tree(original, height), build_tree(replica, height))
