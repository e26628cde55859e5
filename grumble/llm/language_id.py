"""Identify the language of web pages from several pieces of evidence.

The text gives a likelihood per language, the markup may declare a language, and pages of one host
mostly share theirs. The likelihoods come from hashed letter triples of labelled documents. How far
a declared language can be trusted, and what each host, its domain and its address suffix prefer,
is learnt from all pages by grouped sums of the text's verdicts. Bayes' rule puts them together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.llm.words import utf8
from grumble.sources.store import snapshot

#: Hashed letter triples.
SLOTS = 4096
#: Triples that a text counts for at most; neighbouring ones repeat each other.
SIGHT = 60
#: Pages of the wider group (domain, suffix, all) that weigh as much as one's own group.
PRIOR_PAGES = 5.0

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 0  # what is no letter separates words


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each letter triple, and its row."""
    data, rows = utf8(column)
    letter = _FOLD[data]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    if len(letter) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    slot = ((letter[:-2] * 257 + letter[1:-1]) * 257 + letter[2:]) * 2654435761 % (1 << 32) >> 20
    use = (row[:-2] == row[2:]) & (letter[1:-1] > 0)
    return slot[use], row[:-2][use]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            slot, row = _triples(batch["text"])
            codes = batch["language"].dictionary_encode()
            own = codes.indices.to_numpy()[row]
            for i, language in enumerate(codes.dictionary.to_pylist()):
                totals[language] = totals.get(language, 0) + np.bincount(slot[own == i], minlength=SLOTS)
    for language, counts in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * SLOTS), pa.array(range(SLOTS)), pa.array(counts)], ["language", "slot", "n"])


def fit_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of the letter triples of each language, from all rows of ``docs`` (text,
    language) whose language is known."""
    counted = docs.select("text", "language").where("language is not null").mapInArrow(
        _count, "language string, slot long, n long").groupBy("language", "slot").agg(F.sum("n").alias("n")).collect()
    tables = {x.language: np.ones(SLOTS) for x in sorted(counted)}
    for x in counted:
        tables[x.language][x.slot] += x.n
    return {language: np.log(n / n.sum()) for language, n in tables.items()}


def _likelihoods(batches: Iterable[pa.RecordBatch], tables: np.ndarray) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            slot, row = _triples(batch["text"])
            count = np.bincount(row, minlength=len(batch))
            weight = np.minimum(count, SIGHT) / np.maximum(count, 1)
            total = np.stack([np.bincount(row, x[slot], len(batch)) * weight for x in tables], axis=1)
            total -= total.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(total.tolist(), pa.list_(pa.float64()))], [*batch.schema.names, "evidence"])


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def _fused(batches: Iterable[pa.RecordBatch], languages: list[str], overall: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Combine each page's evidence with the sums of its groups."""
    for batch in batches:
        def table(name: str) -> np.ndarray:
            return batch[name].flatten().to_numpy().reshape(-1, len(languages))

        evidence = np.exp(table("evidence"))
        own = _normal(evidence)
        prior = _normal(np.tile(overall + 1, (len(batch), 1)))
        for group in ("suffix", "domain", "host"):
            prior = _normal(np.maximum(table(group + "_sum") - own, 0) + PRIOR_PAGES * prior)
        told = (np.maximum(table("declared_sum") - own, 0) + 0.5) / (overall + 1)
        silent = batch["declared"].to_numpy(zero_copy_only=False) == ""
        final = _normal(evidence * prior * np.where(silent[:, None], 1, told))
        names = np.array(languages, dtype=object)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(names[final.argmax(axis=1)], pa.string()), pa.array(final.max(axis=1)),
             pa.array(names[own.argmax(axis=1)], pa.string()), batch["declared"], batch["host"]],
            ["id", "language", "probability", "text_language", "declared", "host"])


def page_text(html: str | Column) -> Column:
    """Text of a page without scripts, styles, tags and entities."""
    bare = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w+;", " ")


def identify_languages(pages: DataFrame, tables: dict[str, np.ndarray]) -> DataFrame:
    """(id, language, probability, text_language, declared, host) for every row of ``pages`` (id
    long, url, html); ``tables`` come from ``fit_languages``.

    text_language is the verdict of the text alone; where two languages are equally likely the
    first in the alphabet wins. Without ``tables`` all verdicts are null. A page without text, declaration and address gets the most common
    language. A page's own text never counts in the preferences of its host.
    """
    if not tables:
        return pages.select(F.col("id").cast("long"), *(F.lit(None).cast(kind).alias(x) for x, kind in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"), ("host", "string"))))
    languages = list(tables)
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    read = pages.select(
        F.col("id").cast("long"), page_text("html").alias("text"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)), F.lit("")).alias("declared"))
    seen = snapshot(read.mapInArrow(
        partial(_likelihoods, tables=np.stack(list(tables.values()))),
        "id long, text string, host string, declared string, evidence array<double>").drop("text").withColumn(
        "domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)).withColumn(
        "suffix", F.regexp_extract("host", r"[^.]*$", 0)), "page_languages")
    count = range(len(languages))
    chance = F.transform("evidence", lambda x: F.exp(x))
    total = F.aggregate("chance", F.lit(0.0), lambda a, b: a + b)
    verdicts = seen.withColumn("chance", chance).withColumn("total", total)
    sums = [F.sum(F.col("chance")[i] / F.col("total")) for i in count]
    overall = np.array([x or 0.0 for x in verdicts.agg(*sums).first()])
    for group in ("host", "domain", "suffix", "declared"):
        seen = seen.join(verdicts.groupBy(group).agg(F.array(*sums).alias(f"{group}_sum")), group)
    found = seen.mapInArrow(partial(_fused, languages=languages, overall=overall),
                            "id long, language string, probability double, text_language string, declared string, host string")
    return found.withColumns({x: F.nullif(x, F.lit("")) for x in ("declared", "host")})
