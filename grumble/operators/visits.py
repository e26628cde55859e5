"""Restaurant visits in the order of time: what was known before each, and places in decline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grumble.operators import evaluate as E


def _history(visits: DataFrame, key: str, name: str) -> DataFrame:
    """(key, date, <name>_visits, <name>_bad, <name>_topics): what the key's visits of earlier dates
    add up to, for each of its dates. Bit t of the topics is set if an earlier bad visit has topic t.

    Visits are summed by date first, so a window sees one row per key and date, however many visits
    a key has.
    """
    topic = F.when(F.col("bad"), F.expr("shiftleft(1L, topic)"))
    dates = visits.groupBy(key, "date").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"), F.bit_or(topic).alias("topics"))
    earlier = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda x: F.coalesce(x.over(earlier), F.lit(0).cast("bigint"))
    return dates.select(
        key, "date", known(F.sum("n")).alias(f"{name}_visits"), known(F.sum("bad")).alias(f"{name}_bad"),
        known(F.bit_or("topics")).alias(f"{name}_topics"))


def known_before(visits: DataFrame) -> DataFrame:
    """Add to each visit (user_id, business_id, date, bad, topic) how many visits its user and its
    business had on earlier dates, how many of them were bad, and how many topics (0 to 62, null for
    none) the bad ones of both have in common."""
    return visits.join(_history(visits, "user_id", "user"), ["user_id", "date"]).join(
        _history(visits, "business_id", "business"), ["business_id", "date"]).withColumn(
        "shared_topics", F.bit_count(F.col("user_topics").bitwiseAND(F.col("business_topics"))).cast("int")
    ).drop("user_topics", "business_topics")


def declining_places(visits: DataFrame, since: str, alpha: float = 0.05) -> DataFrame:
    """Compare each business's share of bad visits from the date ``since`` on with its earlier share.

    One row per business with visits on both sides: their numbers n0 and n1, the shares p0 and p1, z
    of a one-sided test for a higher recent share, and whether it is significant. z is null if all
    visits are bad or none is.
    """
    recent = F.col("date") >= since
    sums = visits.groupBy("business_id").agg(
        F.first("rating").alias("rating"), F.count_if(~recent).alias("n0"), F.count_if(recent).alias("n1"),
        F.count_if(~recent & F.col("bad")).alias("bad0"), F.count_if(recent & F.col("bad")).alias("bad1"),
    ).where("n0 > 0 and n1 > 0")
    share: Column = (F.col("bad0") + F.col("bad1")) / (F.col("n0") + F.col("n1"))
    return sums.withColumns({"p0": F.col("bad0") / F.col("n0"), "p1": F.col("bad1") / F.col("n1")}).withColumn(
        "z", E.proportion_z(F.col("p0"), F.col("p1"), F.col("n0"), F.col("n1"), share)).select(
        "business_id", "rating", "n0", "n1", "p0", "p1", "z",
        F.coalesce(E.p_value(F.col("z"), "upper") < alpha, F.lit(False)).alias("declined"))
