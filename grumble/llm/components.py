"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.sources.store import snapshot


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links by (node, smallest node reached inside the partition)."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())],
        ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are the linked
    nodes (long); component is the smallest node reachable, itself included.

    Each partition first reduces its own links to a forest. Then every node's larger neighbours,
    and after that its smaller ones, are hung below the smallest neighbour, until nothing
    changes; that takes a number of rounds logarithmic in the longest chain. No neighbourhood is
    ever gathered in one task: only minima are aggregated, and joined back.
    """
    a, b = links.columns[:2]
    pairs = links.select(
        F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("root")
    ).where("node is not null and root is not null")
    edges = snapshot(pairs.mapInArrow(_forest, "node long, root long").distinct(), "links")
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("low"))
        large = both.join(low, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root > low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        edges = snapshot(small.union(low).distinct(), "links")
    nodes = edges.withColumnRenamed("root", "component")
    return nodes.union(edges.select("root", "root").distinct())
