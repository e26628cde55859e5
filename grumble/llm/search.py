"""Ranked search for many queries at once, by scanning the documents for the queries' terms.

An Aho-Corasick automaton holds every term of the queries, each between two boundary marks, so
that only whole terms are found. It is sent to the tasks, which count terms straight from the
texts; there is no index of the documents. A first scan gathers how many documents hold each term,
and a second one ranks: the automaton's outputs lead to the queries that hold the term, and each
task keeps only the best documents that it has met for each query.
"""

from __future__ import annotations

import collections
import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query text searched for in one pair of scans.
BLOCK_BYTES = 1 << 21
#: Scores computed at once in a task.
SCORES = 1 << 19
#: Stands for a missing id while scores are sorted: such documents come last among equals.
_NO_ID = np.iinfo(np.int64).max

#: Separators become spaces and A-Z lower case; digits, letters and all other characters stay.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def folded(text: bytes) -> bytes:
    """A UTF-8 text with only spaces between its terms, which are maximal runs of ASCII letters,
    digits and characters outside ASCII. Only A-Z are lower-cased."""
    return text.translate(_FOLD)


@dataclass
class Queries:
    """The terms of some queries, and for each term the queries that hold it: those from
    ``first[term]`` to ``first[term + 1]`` in ``holders``."""

    terms: list[bytes]
    first: np.ndarray
    holders: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Queries:
        holders = collections.defaultdict(list)
        for i, text in enumerate(texts):
            for term in set(folded(text).split()):
                holders[term].append(i)
        terms = sorted(holders)
        first = np.cumsum([0, *(len(holders[x]) for x in terms)])
        return cls(terms, first, np.array([i for x in terms for i in holders[x]], np.int64), len(texts))

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {_text(term)} ", i)
        found.make_automaton()
        return found


def _text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _counts(texts: pa.Array, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of all terms of each text; and for each text and query term in it, the text's
    place, the term and how often it occurs."""
    sizes, rows, terms, counts = [], [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        own = folded(text or b"")
        found = collections.Counter(term for _, term in queries.automaton.iter(f" {_text(own)} "))
        sizes.append(len(own.split()))
        rows.append(len(found))
        terms.extend(found)
        counts.extend(found.values())
    return (np.array(sizes, np.int64), np.repeat(np.arange(len(rows)), rows), np.array(terms, np.int64), np.array(counts, np.int64))


def _surveyed(batches: Iterable[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition hold each term; after the terms, how many documents hold
    any term at all, and how many terms there are."""
    held = np.zeros(len(queries.terms) + 2, np.int64)
    for batch in batches:
        sizes, _, terms, _ = _counts(batch["text"], queries)
        held += np.bincount(terms, minlength=len(held))
        held[-2:] += (sizes > 0).sum(), sizes.sum()
    own = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(held[own])], ["term", "held"])


def _ranked(batches: Iterable[pa.RecordBatch], queries: Queries, held: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query."""
    documents, words = int(held[-2]), int(held[-1])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in held[:-2].tolist()], np.int64)
    best = np.empty((3, 0), np.int64)  # query, negative score, document
    least = np.ones(queries.count, np.int64)
    for batch in batches:
        sizes, row, term, count = _counts(batch["text"], queries)
        ids = batch["id"].fill_null(_NO_ID).to_numpy()
        norm = 10 + 90 * sizes * documents // max(words, 1)
        part = weight[term] * (10**9 * count // (1000 * count + 8 * norm[row]))
        step = max(1, SCORES // queries.count)
        for low in range(0, len(ids), step):
            here = slice(*np.searchsorted(row, [low, low + step]))
            size = min(step, len(ids) - low)
            many = queries.first[term[here] + 1] - queries.first[term[here]]
            ends = np.cumsum(many)
            holder = queries.holders[np.arange(many.sum()) + np.repeat(queries.first[term[here]] - ends + many, many)]
            scores = np.zeros((size, queries.count), np.int64)
            np.add.at(scores.reshape(-1), np.repeat(row[here] - low, many) * queries.count + holder, np.repeat(part[here], many))
            doc, query = np.nonzero(scores >= least)
            best = np.concatenate([best, [query, -scores[doc, query], ids[low + doc]]], axis=1)
            best = best[:, np.lexsort(best[::-1])]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            least[best[0, place == top - 1]] = -best[1, place == top - 1]
            best = best[:, place < top]
    ids = pa.array(best[2], mask=best[2] == _NO_ID)
    yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids, pa.array(-best[1])], ["query", "id", "score"])


def _search(docs: DataFrame, texts: Sequence[bytes], top: int) -> DataFrame | None:
    """(query, id, score): the best documents of every partition for each of ``texts``, by place."""
    queries = Queries.of(texts)
    if not queries.terms:
        return None
    held = np.zeros(len(queries.terms) + 2, np.int64)
    survey = docs.select("text").mapInArrow(functools.partial(_surveyed, queries=queries), "term long, held long")
    for x in survey.groupBy("term").agg(F.sum("held").alias("held")).toLocalIterator():
        held[x.term] = x.held
    return docs.mapInArrow(
        functools.partial(_ranked, queries=queries, held=held, top=top), "query long, id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, id, score): the ``top`` documents of ``docs`` (id long, text) for each item
    of ``items`` (item_id long, text), best first.

    A term weighs the more, the fewer documents hold it, and counts the less, the longer the
    document is against the average and the more often the term was counted already (BM25 in whole
    numbers). Documents without any of an item's terms are not listed, so an item has fewer than
    ``top`` rows if fewer documents match, and none if its text is null or holds no term. Equal
    scores go by ascending id, null last. Rows that repeat a document's id are documents of their
    own; rows that repeat an item's id are one item with the terms of all.

    Items are searched for in blocks of bounded size, each with two scans of the documents.
    """
    docs = docs.select(F.col("id").cast("long"), "text")
    items = items.where("text is not null").groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    ranked = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        found = _search(docs, rows["text"].cast(pa.binary()).to_pylist(), top)
        if found is None:
            continue
        names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(len(rows)), "item_id": rows["item_id"]}))
        found = found.join(F.broadcast(names), "query").drop("query")
        ranked = ranked.union(found) if ranked else found
    if ranked is None:
        ranked = docs.where("false").select("id", F.lit(0).cast("long").alias("score")).crossJoin(items.select("item_id"))
    # Every task has sent its best rows; they are cut down in groups before those of an item meet.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for group in (["item_id", F.pmod(F.xxhash64("id"), F.lit(256))], ["item_id"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "id", "score")
