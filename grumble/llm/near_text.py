"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join rests on parity sketches. Every shingle is hashed to one slot of a sketch and XORed into
it, so whatever two documents have in common cancels out: slots that differ hold at least one
shingle of the symmetric difference, and the number of differing slots never exceeds it.

* Two documents of sizes a and b reach the threshold only if their symmetric difference is at
  most a fixed share of a + b. Documents are compared within bands of similar size, and each band
  has one more slot than the largest difference allowed there. By the pigeonhole principle a pair
  that reaches the threshold agrees in at least one whole slot, so an equi-join on slots finds it.
* A second sketch of single bits gives a cheap lower bound of the difference. It is tested inside
  the joins, so that documents that merely share a passage are dropped before any text is read.
* What remains is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.llm import words as W
from grumble.llm.components import connected_components
from grumble.sources.store import snapshot

#: Slots written per document and band, unless ``near_duplicates`` is told otherwise. A pair at the
#: threshold agrees in over a third of all slots, so none of these with a chance under 1e-8. Bands
#: that need fewer slots repeat the division with other hashes up to this number.
SLOTS = 40
#: Keeps the slot numbers of two bands apart.
_BAND = 1 << 32
#: Longs that hold the single-bit sketch.
BITS = 8
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, SLOTS + 2, dtype=np.uint64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """First set size of each band. Sets that reach the threshold lie in one band or in
    neighbouring ones."""
    edges = [0, 1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array([*edges, edges[-1] * 100 // percent + 1])


def _keys(shingles: np.ndarray, rows: np.ndarray, percent: int, most: int = SLOTS) -> pa.Array:
    """Slot keys of each row: one for each slot that holds a shingle, for the row's own band
    joined with the band below, and with the band above. At most ``most`` slots are written."""
    count = np.diff(rows)
    edges = size_bands(percent, int(count.max(initial=0)))
    band = np.searchsorted(edges, count, "right") - 1
    of_row = np.repeat(np.arange(len(count)), count)
    found = []
    for upper in (band, band + 1):
        top = edges[np.minimum(upper + 1, len(edges) - 1)] - 1
        differ = 2 * top * (100 - percent) // (100 + percent)
        need = np.where(differ > 0, differ + 1, SLOTS)  # without a difference only equal sets link
        written = np.clip(need, SLOTS, max(most, SLOTS))
        width = int(written.max(initial=SLOTS))
        use = (differ > 0)[of_row]
        values, row, slots = shingles[use], of_row[use], need[of_row[use]]
        held = np.zeros(len(count) * width, np.uint64)
        turn = 0
        while len(values):
            slot = (W.mix(values ^ _SEEDS[turn]) % slots.astype(np.uint64)).astype(np.int64) + turn * slots
            into = slot < written[row]
            np.bitwise_xor.at(held, row[into] * width + slot[into], W.mix(values[into]))
            turn += 1
            more = turn * slots < SLOTS
            values, row, slots = values[more], row[more], slots[more]
        place = np.arange(len(held)) % width + (np.repeat(upper, width) + 1) * _BAND
        found.append(np.where(held != 0, W.mix(held ^ W.mix(place.astype(np.uint64))), np.uint64(0)).reshape(len(count), width))
    keys = np.concatenate(found, axis=1)
    offsets = np.concatenate([[0], np.cumsum((keys != 0).sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[keys != 0].view(np.int64)))


def _sketch(batches: Iterable[pa.RecordBatch], words: int, percent: int, slots: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            shingles, rows = W.distinct(*W.sequences(*W.hash_words(batch["text"]), words))
            n = batch.num_rows
            marks = []
            for seed in _SEEDS[-2:]:
                total = np.zeros(len(shingles) + 1, np.uint64)
                np.cumsum(W.mix(shingles ^ seed), out=total[1:])
                marks.append((total[rows[1:]] - total[rows[:-1]]).view(np.int64))
            at = np.repeat(np.arange(n), np.diff(rows)) * (BITS * 64) + (shingles % np.uint64(BITS * 64)).astype(np.int64)
            odd = (np.bincount(at, minlength=n * BITS * 64) & 1).astype(np.uint8)
            bits = np.packbits(odd).view(np.int64).reshape(n, BITS)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(rows)), *map(pa.array, marks),
                 *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(BITS)), _keys(shingles, rows, percent, slots)],
                ["id", "size", "mark1", "mark2", *(f"bits{i}" for i in range(BITS)), "keys"])


def _similar(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets reach the threshold."""
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            a, a_rows = W.distinct(*W.sequences(*W.hash_words(batch["text_a"]), words))
            b, b_rows = W.distinct(*W.sequences(*W.hash_words(batch["text_b"]), words))
            sizes = np.diff(a_rows) + np.diff(b_rows)
            union = np.fromiter(
                (len(np.union1d(a[i:j], b[k:m])) for i, j, k, m in zip(
                    a_rows[:-1], a_rows[1:], b_rows[:-1], b_rows[1:], strict=True)), np.int64, len(sizes))
            yield batch.select(["a", "b"]).filter(pa.array(100 * (sizes - union) >= percent * union))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two joined rows allow the threshold: the number of differing
    bits is a lower bound of the symmetric difference."""
    differ = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(BITS)), F.lit(0))
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size")) & (
        (100 + percent) * differ <= (100 - percent) * total)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, slots: int = SLOTS) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs`` (id long, text string).

    Two documents link when the sets of their distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a shorter text is one shingle. component_id is the
    smallest id reachable by links, itself included. Documents without words (null, empty or
    blank text) link with nothing and keep their own id. Rows that share an id count as versions
    of one document; a row with a null id gets a null component.

    A pair whose sets may differ in ``slots`` or more shingles can be missed, with a chance under 1e-8
    (from 180 shingles on, by default). To rule that out, let ``slots`` exceed the number by which
    the largest sets may differ; each document then takes room in proportion to its length.

    Documents with equal sets are first reduced to the one with the smallest id. In each slot the
    others are compared with one leader only, which joins most groups in a single pass; documents
    that meet in a slot and are still apart after that are compared with each other.
    """
    sketch_type = "id long, size long, mark1 long, mark2 long, " + "".join(
        f"bits{i} long, " for i in range(BITS)) + "keys array<long>"
    docs = docs.select(F.col("id").cast("long"), "text")
    sketched = snapshot(docs.mapInArrow(partial(_sketch, words=words, percent=percent, slots=slots), sketch_type), "sketches")
    sets = sketched.where("size > 0 and id is not null").groupBy("mark1", "mark2", "size").agg(F.min("id").alias("lead"))
    leads = sketched.join(sets.select(F.col("lead").alias("id")), "id", "left_semi")
    slots = leads.select("id", F.explode("keys").alias("key"))
    shared = slots.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = snapshot(slots.join(shared.select("key", "first"), "key"), "shared_slots")
    members = met.select("id").distinct()
    profiles = snapshot(leads.drop("keys", "mark1", "mark2").join(members, "id", "left_semi"), "profiles")
    texts = snapshot(docs.join(members, "id", "left_semi"), "candidate_texts")

    def verified(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return snapshot(rows.select("a", "b", "text_a", "text_b").mapInArrow(
            partial(_similar, words=words, percent=percent), "a long, b long"), "links")

    a, b = profiles.alias("a"), profiles.alias("b")
    star = met.where("first < id").select(F.col("first").alias("x"), F.col("id").alias("y")).distinct()
    star = snapshot(star.join(a, F.col("x") == F.col("a.id")).join(
        b, (F.col("y") == F.col("b.id")) & _may_link("a", "b", percent)).select(
        F.col("x").alias("a"), F.col("y").alias("b")), "pairs")
    near = snapshot(connected_components(verified(star)), "components")

    labelled = met.select("key", "id").join(near.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("part"))
    apart = labelled.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = snapshot(labelled.join(apart.select("key"), "key", "left_semi").join(profiles, "id"), "apart")
    a, b = apart.alias("a"), apart.alias("b")
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part"))
                  & (F.col("a.id") < F.col("b.id")) & _may_link("a", "b", percent))
    rest = rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    bridges = verified(rest)
    for end in ("a", "b"):
        bridges = bridges.join(near.withColumnRenamed("node", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    joined = connected_components(bridges.select("a", "b")).select(
        F.col("node").alias("component"), F.col("component").alias("final"))
    parts = near.join(joined, "component", "left").select(
        F.col("node").alias("lead"), F.coalesce("final", "component").alias("part"))
    parts = parts.union(joined.join(near, joined["component"] == near["node"], "left_anti").select("component", "final"))

    leads = sets.join(parts, "lead", "left").select(
        "mark1", "mark2", "size", F.coalesce("part", "lead").alias("component_id"))
    # Texts without words have no set; they stay on their own.
    own = sketched.select("id", "size", "mark1", "mark2").join(leads, ["mark1", "mark2", "size"], "left")
    return own.select("id", F.col("size").alias("n_shingles"), F.when(
        F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
