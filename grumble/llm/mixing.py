"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's words lie in a seeded order and are cut into blocks of equal length. The blocks of
the mix are seats, given one by one to the source with the highest quotient of its target by
1, 3, 5, ...; a source's seats are given to its shards in the same way. Within a shard, whole
passes take every block, and a seeded, evenly spaced selection takes the rest.

A document's words are then a matter of arithmetic on where it begins and ends, so no row is made
for a block, and only ids, sources and sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.operators.running import running_sums
from grumble.sources.store import snapshot

#: Words of a block.
BLOCK = 16
#: Blocks of a shard.
SHARD = 1 << 16


def apportion(parties: DataFrame) -> DataFrame:
    """(mix, party, won): the seats that each party wins by the highest quotients of its weight by
    1, 3, 5, ...; equal quotients go to the smaller party.

    ``parties`` has one row per party: mix long, party long, weight (not negative), and seats
    long, how many its mix has. Rounding the weights to slightly fewer seats than there are gives
    each party a number it surely wins, and to slightly more, one that it can't exceed. Only the
    quotients between are compared: about two per party, however many seats there are.
    """
    totals = parties.groupBy("mix").agg(F.sum("weight").alias("all"), F.count("*").alias("n"))
    share = F.col("weight") / F.col("all")
    bounds = parties.join(totals, "mix").where("all > 0").select(
        "mix", "party", "weight", "seats",
        F.round(share * F.greatest(F.col("seats") - F.col("n") / 2, F.lit(0))).cast("long").alias("sure"),
        F.round(share * (F.col("seats") + F.col("n") / 2)).cast("long").alias("most"))
    bounds = snapshot(bounds, "seats")
    open_seats = bounds.groupBy("mix").agg((F.first("seats") - F.sum("sure")).alias("left"))
    quotients = bounds.where("most > sure").select(
        "mix", "party", "weight", F.explode(F.sequence(F.col("sure") + 1, "most")).alias("seat")).select(
        "mix", "party", (-F.col("weight") / (2 * F.col("seat") - 1)).alias("quotient"), F.lit(1).alias("place"))
    won = running_sums(quotients, ["place"], ["quotient", "party"], ["mix"]).join(open_seats, "mix").where(
        "place_before < left").groupBy("mix", "party").agg(F.count("*").alias("more"))
    return bounds.join(won, ["mix", "party"], "left").select(
        "mix", "party", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("won"))


def targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(source, party, source_size, target) for every source of ``sizes`` (source, size).

    Sources in ascending order, null last, take the weights in turn and share the words of all by
    them. No target exceeds ``most`` times its source; what is cut off is shared by the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("party"))
    sources = running_sums(sources, ["party"], ["unnamed", "source"]).select(
        "source", "source_size", F.col("party_before").alias("party"), (F.col("source_size") * most).alias("cap"),
        F.element_at(F.array(*map(F.lit, weights)), (F.col("party_before") % len(weights) + 1).cast("int")).alias("weight"))
    # The sources that are cut are those with the least words for their weight.
    sources = running_sums(
        sources.withColumn("room", F.col("cap") / F.col("weight")), ["cap", "weight"], ["room", "party"])
    whole = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    sources = sources.crossJoin(F.broadcast(whole)).withColumn(
        "rate", (F.col("words") - F.col("cap_before")) / (F.col("weights") - F.col("weight_before")))
    rate = sources.agg(F.max(F.when(F.col("room") > F.col("rate"), F.col("rate"))).alias("final_rate"))
    return sources.crossJoin(F.broadcast(rate)).select(
        "source", "party", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("weight") * F.col("final_rate"), F.col("cap"))).alias("target"))


def _taken(at: Column, shard: Column) -> Column:
    """How many words the mix takes of those before the word ``at`` of a source."""
    block, rest = F.floor(at / BLOCK), at % BLOCK
    inner = block - shard["party"] * SHARD
    passes, extra = F.floor(shard["won"] / shard["blocks"]), shard["won"] % shard["blocks"]
    extras = lambda n: F.floor((n * extra + shard["shift"]) / shard["blocks"])
    return ((shard["won_before"] + passes * inner + extras(inner)) * BLOCK
            + rest * (passes + extras(inner + 1) - extras(inner)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """(id, size, source, source_size, target, taken) for every row of ``docs`` (id, text, source).

    size counts the words of the text, that is, runs of characters other than space and the
    control characters 9 to 13; null text has none. ``targets`` explains target, the words that
    the mix should take of the source. taken is how many it takes of the row's words, repeats
    counted: none to ``most`` times its size. All taken words of a source come to its target but
    for about a block. The same rows, seed and weights give the same result, in whatever order
    they come. Null sources form one source; rows that repeat an id are documents of their own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = snapshot(docs.select("id", "source", words.alias("size")), "sizes")
    sources = snapshot(targets(sizes, weights, most), "targets")
    mix = sources.select(F.lit(0).cast("long").alias("mix"), "party", F.col("target").alias("weight"))
    seats = mix.agg(F.round(F.sum("weight") / BLOCK).cast("long").alias("seats"))
    quotas = apportion(mix.crossJoin(F.broadcast(seats))).select("party", F.col("won").alias("seats"))

    blocks = F.ceil(F.col("source_size") / BLOCK)
    shards = sources.where("source_size > 0").join(quotas, "party").select(
        F.col("party").alias("mix"), F.least("seats", blocks * most).alias("seats"), blocks.alias("blocks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((blocks - 1) / SHARD))).alias("party"))
    shards = shards.withColumn("weight", F.least(F.lit(SHARD), F.col("blocks") - F.col("party") * SHARD))
    shards = running_sums(
        apportion(shards).join(shards.select("mix", "party", F.col("weight").alias("blocks")), ["mix", "party"]),
        ["won"], ["party"], ["mix"])
    shards = snapshot(shards.withColumn("shift", F.pmod(F.xxhash64(F.lit(seed), "mix", "party"), "blocks")), "shards")

    known = sources.select("party", "source_size", "target", F.col("source").alias("name"))
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "place", F.xxhash64(F.lit(seed), "id"))
    rows = running_sums(rows, ["size"], ["place", "id", "size"], ["party"]).withColumnRenamed("party", "mix")
    start, end = F.col("size_before"), F.col("size_before") + F.col("size")
    for name, at in (("first", start), ("last", end - 1)):
        shard = shards.select(F.struct("*").alias(name))
        rows = rows.join(shard, (F.col("mix") == F.col(f"{name}.mix")) & (
            F.floor(at / (BLOCK * SHARD)) == F.col(f"{name}.party")), "left")
    taken = F.when(F.col("size") > 0, _taken(end, F.col("last")) - _taken(start, F.col("first"))).otherwise(0)
    return rows.select("id", "size", "source", "source_size", "target", taken.alias("taken"))
