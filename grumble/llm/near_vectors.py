"""Near-duplicate embeddings by spherical-cap filters.

A filter is the cap around one of many directions. Directions are structured: a randomly rotated
vector is cut into two halves, each half has a small random codebook, and every pair of codewords
is one direction, so 2 x 256 codewords make 65,536 directions. A vector passes the filters whose
score is close to its best one; they are listed without trying all directions, because each half
must then be close to its own best as well. Similar vectors share filters, so vectors are joined
on filters and verified there by their exact cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.llm.components import connected_components
from grumble.sources.store import snapshot

#: Codewords of each half.
CODEWORDS = 256
#: How far below a vector's best score a filter still takes it, in standard deviations of the
#: score of a random vector. At a cosine of 0.98 more than 99.9 % of pairs then share a filter.
SLACK = 0.4
#: Vectors compared with each other at once; larger groups are compared in blocks of this size.
BLOCK = 1000


def _codewords(size: int) -> int:
    """Codewords of each half of vectors of one (even) length: short vectors lie close together on
    few directions, so more would only repeat each other."""
    return min(CODEWORDS, 2 * 4 ** min(size // 2 - 1, 10))


@functools.lru_cache(maxsize=8)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation and the codebooks of both halves for vectors of one (even) length."""
    rng = np.random.default_rng(size)
    rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
    halves = rng.normal(size=(2, _codewords(size), size // 2))
    halves *= np.sqrt(size / 2) / np.linalg.norm(halves, axis=2, keepdims=True)
    return rotation, halves[0], halves[1]


def filters(vectors: np.ndarray) -> list[np.ndarray]:
    """The ascending numbers of the filters that each unit vector passes."""
    if vectors.shape[1] % 2:
        vectors = np.pad(vectors, ((0, 0), (0, 1)))
    rotation, first, second = _directions(vectors.shape[1])
    turned = vectors @ rotation
    a, b = (part @ codes.T for part, codes in zip(np.hsplit(turned, 2), (first, second), strict=True))
    a -= a.max(axis=1, keepdims=True)
    b -= b.max(axis=1, keepdims=True)
    found = []
    for x, y in zip(a, b, strict=True):
        i, j = np.flatnonzero(x >= -SLACK), np.flatnonzero(y >= -SLACK)
        near = x[i][:, None] + y[j] >= -SLACK
        found.append((i[:, None] * CODEWORDS + j)[near])
    return found


def _units(column: pa.ListArray, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size in batch["size"].unique().to_pylist():
            part = batch.filter(pa.array(batch["size"].to_numpy() == size))
            codes = filters(_units(part["vector"], size)) if size else []
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(codes, pa.list_(pa.int32()))], ["id", "codes"])


def _pairs(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the linked pairs of one group that share no earlier filter."""
    size = group["size"][0].as_py()
    units, block = _units(group["vector"].combine_chunks(), size), group["part"].to_numpy()
    i, j = np.nonzero(np.triu(units @ units.T >= least, 1))
    if group["low"][0].as_py() != group["high"][0].as_py():
        across = block[i] != block[j]
        i, j = i[across], j[across]
    if len(i):
        own, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        here, lists = group["code"][0].as_py(), group["codes"].take(pa.array(own)).to_pylist()
        row = np.repeat(np.arange(len(own)), [len(x) for x in lists])
        code = np.concatenate(lists)
        earlier, column = np.unique(code[code < here], return_inverse=True)
        met = np.zeros(len(i), bool)
        for start in range(0, len(earlier), 4096):
            use = (column >= start) & (column < start + 4096)
            has = np.zeros((len(own), min(4096, len(earlier) - start)), np.float32)
            has[row[code < here][use], column[use] - start] = 1
            met |= (has @ has.T)[place[: len(i)], place[len(i) :]] > 0
        i, j = i[~met], j[~met]
    return i, j


def _linked(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each vector of each group, how many vectors it links with, and one of them. ``batches``
    are sorted by group, and a group may go over several batches."""

    def solve(group: pa.Table) -> pa.RecordBatch | None:
        i, j = _pairs(group, least)
        if not len(i):
            return None
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        # Links that connect the group: every vector hangs below the first one it reaches.
        root = np.arange(len(ids))
        while True:
            before = root.copy()
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            root = root[root]
            if (root == before).all():
                break
        own = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(ids[root[own]]), pa.array(links[own].astype(np.int64))], ["id", "other", "links"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest else table
        marks = np.stack([rest[x].to_numpy() for x in ("label", "size", "code", "low", "high")])
        starts = np.append(0, np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if end - start > 1 and (found := solve(rest.slice(start, end - start))):
                yield found
        rest = rest.slice(starts[-1])
    if rest and len(rest) > 1 and (found := solve(rest)):
        yield found


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors`` (id long, label, vector
    array of numbers).

    Two vectors link when their labels are equal and not null, they have the same length, and
    their cosine in double precision is at least ``cosine``. Null, empty and zero vectors, and
    those that hold null or non-finite numbers, link with nothing. n_links counts all linked
    vectors, copies included; component_id is the smallest id reachable by links, itself included,
    and kept tells whether that is the vector itself. Rows that repeat an id are vectors of their own.

    Equal vectors are compared once. A group that passes one filter is compared in blocks, so that
    no task holds more than two blocks of it, and only counts and connecting links leave a task.
    """
    rows = vectors.select(F.col("id").cast("long"), "label", "vector")
    sound = "label is not null and id is not null and size(vector) > 0 and not exists(vector, " \
            "x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(vector, x -> x != 0)"
    sets = snapshot(rows.where(sound).groupBy(F.xxhash64("label").alias("label"), "vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")).withColumn(
        "id", F.monotonically_increasing_id()), "vectors")  # different vectors may share their first id
    listed = snapshot(sets.select("id", "size", "vector").mapInArrow(_listed, "id long, codes array<int>"), "filters")
    member = sets.select("id", "label", "size").join(listed, "id").select("id", "label", "size", F.explode("codes").alias("code"))
    shared = member.groupBy("label", "size", "code").agg(F.count("*").alias("n")).where("n > 1")
    met = member.join(shared, ["label", "size", "code"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn(
        "part", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = ["label", "size", "code", "low", "high"]
    met = met.select("id", "label", "size", "code", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    met = met.join(sets.select("id", "vector", "copies"), "id").join(listed, "id")
    found = snapshot(met.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        functools.partial(_linked, least=cosine), "id long, other long, links long"), "links")
    parts = connected_components(found.where("id != other").select("id", "other"))
    known = sets.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        parts.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("part"), "first_id")
    known = known.drop("first_id").join(known.groupBy("part").agg(F.min("first_id").alias("component_id")), "part")
    linked = rows.where(sound).select("id", F.xxhash64("label").alias("label"), "vector").join(
        known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({sound}, false)").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("id") == F.col("component_id"))
