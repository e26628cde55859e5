"""Find benchmark passages in documents, small edits included.

By the q-gram lemma, a passage of n characters that was changed by k edits still shares at least
n - q + 1 - k * q of its character q-grams with the original, and they all lie near one diagonal
(position in the document minus position in the passage). Shared q-grams are therefore counted in
overlapping bands of diagonals; a band that reaches the bound is a region that may hold the
passage, and a banded alignment decides.

Documents often copy only a part of a passage. Long passages are therefore also looked for as
overlapping windows, each with its own bound; neighbouring windows that were found are joined.

A passage of a few words shares too few q-grams with its copies for such a count. It is looked for
as it stands, between word boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.llm.words import utf8

#: Bytes in a q-gram: one machine word.
Q = 8
#: Bytes of the shortest part of a long passage that is always found, unless told otherwise.
PART = 127
#: Words without which a short text is no passage.
LEAST_WORDS = 2
#: Texts that are searched at once.
TEXTS = 125
#: Bytes of passages and windows that one scan of the documents looks for.
SCAN_BYTES = 4_000_000
_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(text: np.ndarray) -> np.ndarray:
    """The q-gram at every position, as one number."""
    count = max(0, len(text) - Q + 1)
    grams = np.empty(count, np.uint64)
    for shift in range(min(Q, count)):
        own = grams[shift::Q]
        own[:] = text[shift : shift + Q * len(own)].view("<u8")
    return grams


def windows(part: int) -> tuple[int, int]:
    """Bytes in a window, and between the starts of two windows, such that every ``part`` bytes of a
    passage hold a whole window."""
    size = max(2 * Q, 3 * (part + 1) // 4)
    return size, max(1, part + 1 - size)


class Passages:
    """Index of the q-grams of the passages and, after them, of the windows of long passages.
    ``whole`` has the passage that each belongs to, ``offset`` its place there."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, part: int = PART):
        self.window, step = windows(part)
        self.ids = [key for key, _ in items]
        self.texts = [_FOLD[np.frombuffer(text.encode(), np.uint8)] for _, text in items]
        self.whole, self.offset = list(range(len(items))), [0] * len(items)
        for item, text in enumerate(self.texts[:]):
            if len(text) > self.window:
                for start in (*range(0, len(text) - self.window, step), len(text) - self.window):
                    self.texts.append(text[start : start + self.window])
                    self.whole.append(item)
                    self.offset.append(start)
        length = np.array([len(x) for x in self.texts])
        # As many edits as the share allows, and as still leave a q-gram in common.
        self.edits = np.minimum((length * edit_share).astype(np.int64), (length - Q) // Q)
        self.needed = length - Q + 1 - self.edits * Q
        self.width = 2 * self.edits + 1
        grams = [_grams(x) for x in self.texts]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])[order]
        self.place = np.concatenate([np.arange(len(x)) for x in grams])[order]
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> np.uint64(64 - _TABLE_BITS)

    def regions(self, text: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """(row, item, band) of every band of diagonals that shares enough q-grams. Band b covers
        diagonals from b * width up to (b + 2) * width."""
        grams = _grams(text)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        low = np.searchsorted(self.keys, grams[at])
        times = np.searchsorted(self.keys, grams[at], "right") - low
        row = np.searchsorted(rows, at, "right") - 1
        times[at + Q > rows[row + 1]] = 0  # not across two texts
        posting = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        row, position, item = np.repeat(row, times), np.repeat(at, times), self.item[posting]
        place = self.place[posting]
        band = (position - rows[row] - place) // self.width[item]
        half = np.int64(1) << 31
        marks = (row * len(self.texts) + item) * (2 * half) + band + half

        def enough(found: np.ndarray, count: np.ndarray) -> np.ndarray:
            return found[count >= self.needed[found // (2 * half) % len(self.texts)]]

        # A band counts the diagonals of its own mark and of the next one.
        own, count = np.unique(marks, return_counts=True)
        follows = np.diff(own, prepend=-2) == 1
        both = count + np.append(np.where(follows, count, 0)[1:], 0)[: len(count)]
        likely = np.sort(np.concatenate([enough(own, both), enough(own[~follows] - 1, count[~follows])]))
        near = np.union1d(likely, likely + 1)
        use = np.append(near, -1)[np.searchsorted(near, marks)] == marks
        marks, place = np.concatenate([marks[use], marks[use] - 1]), np.concatenate([place[use], place[use]])
        # Repeated words hit one place of a passage again and again; each place counts once.
        use = np.isin(marks, likely)
        once = np.unique(np.stack([marks[use], place[use]]), axis=1)[0]
        found = enough(*np.unique(once, return_counts=True))
        pair = found // (2 * half)
        return np.stack([pair // len(self.texts), pair % len(self.texts), found % (2 * half) - half], axis=1)


def align(passage: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int] | None:
    """The fewest edits that turn the passage into a part of the region, and where that part ends;
    None if more than ``edits`` are needed."""
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact + len(passage)
    step = np.arange(len(region) + 1)
    cost = np.zeros(len(region) + 1, np.int64)
    for i, sign in enumerate(passage, 1):
        below = np.append(i, np.minimum(cost[1:] + 1, cost[:-1] + (region != sign)))
        cost = np.minimum.accumulate(below - step) + step
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(cost[end]), end


def _join(text: np.ndarray, passage: np.ndarray, windows: list[tuple[int, int, int, int]], size: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the parts of a passage in a text, from its windows found there, as
    (start, end, edits, offset in the passage), each of ``size`` bytes. Windows that overlap in the text are one part."""
    windows = sorted(windows)
    while windows:
        start, end, edits, first = windows[0]
        last, n = first, 1
        while n < len(windows) and windows[n][0] < end:
            end, first, last = max(end, windows[n][1]), min(first, windows[n][3]), max(last, windows[n][3])
            n += 1
        if n > 1:
            edits = align(passage[first : last + size], text[start:end], len(passage))[0]
        yield start, end, edits
        windows = windows[n:]


def _find_short(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    """Exact places of short passages, by one automaton for all of them. Each byte stands for a
    character there, so that places are places in the UTF-8 text."""
    plain = lambda text: _FOLD[np.frombuffer(text, np.uint8)].tobytes().decode("latin-1")
    keys = defaultdict(list)
    for key, text in items:
        keys[plain(text.encode())].append(key)
    automaton = ahocorasick.Automaton()
    for text, own in keys.items():
        automaton.add_word(text, (len(text), own))
    automaton.make_automaton()
    inside = lambda sign: sign.isalnum() or sign > "\x7f"
    for batch in batches:
        found = []
        for row, raw in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            text = f" {plain(raw or b'')} "
            for last, (length, own) in automaton.iter(text):
                first = last - length + 1
                if not (inside(text[first]) and inside(text[first - 1]) or inside(text[last]) and inside(text[last + 1])):
                    start = len(raw[: first - 1].decode("utf-8", "replace"))
                    size = len(raw[first - 1 : last].decode("utf-8", "replace"))
                    found += [(row, key, start, start + size, 0) for key in own]
        row, *columns = zip(*found, strict=True) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in columns)],
            ["id", "item_id", "start", "end", "edits"])


def _find(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]], edit_share: float, part: int) -> Iterator[pa.RecordBatch]:
    passages = Passages(items, edit_share, part)
    for whole in batches:
        for start in range(0, whole.num_rows, TEXTS):
            batch = whole.slice(start, TEXTS)
            raw, rows = utf8(batch["text"])
            text = _FOLD[raw]
            places = defaultdict(list)
            parts = defaultdict(list)
            last = {}
            # Whole passages come before windows.
            for row, piece, band in passages.regions(text, rows).tolist():
                passage, edits, width = passages.texts[piece], int(passages.edits[piece]), int(passages.width[piece])
                item = passages.whole[piece]
                low = max(rows[row], rows[row] + band * width - edits, last.get((row, piece), 0))
                high = min(rows[row + 1], rows[row] + (band + 2) * width + len(passage) + edits)
                known = places[row, item] if piece >= len(items) else ()
                # A window in such a region would overlap the whole passage found there.
                if high <= low or any(low > a - len(passage) // 2 and high < b + len(passage) // 2 for a, b, _ in known):
                    continue
                if not (best := align(passage, text[low:high], edits)):
                    continue
                end = low + best[1]
                back = align(passage[::-1], text[low:end][::-1], best[0])
                begin = end - back[1]
                last[row, piece] = end
                if piece < len(items):
                    places[row, item].append((begin, end, best[0]))
                elif not any(begin < b and a < end for a, b, _ in known):
                    parts[row, item].append((begin, end, best[0], passages.offset[piece]))
            for (row, item), windows in parts.items():
                places[row, item] += _join(text, passages.texts[item], windows, passages.window)
            found = []
            for (row, item), spans in sorted(places.items()):
                for begin, end, edits in spans:
                    before = raw[rows[row] : end]
                    signs = (before & 0xC0) != 0x80  # first bytes of characters
                    found.append((row, passages.ids[item], int(signs[: begin - rows[row]].sum()), int(signs.sum()), edits))
            row, *columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in columns)],
                ["id", "item_id", "start", "end", "edits"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, part: int = PART) -> DataFrame:
    """(id, item_id, start, end, edits) for every place in ``docs`` (id long, text string) that
    holds a passage of ``benchmark`` (item_id long, text string), or of a longer one any part of at
    least ``part`` bytes (20 at least).

    Upper and lower case of A-Z and kinds of white space don't count. Up to ``edit_share`` of a
    passage's or window's bytes may be inserted, deleted or replaced (fewer in passages under 100
    bytes).
    Positions are in characters, end exclusive. Passages under 16 bytes are found as whole words and
    without edits. A single short word, null and empty texts are no passages. Passages are sent to the executors in blocks of at most SCAN_BYTES (or one
    passage), with one scan of the documents for each block.
    """
    docs = docs.select(F.col("id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), F.trim("text").alias("text")).distinct()
    short = F.octet_length("text") < 2 * Q
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    window, step = windows(part)
    found = None
    for chosen, copies, find in (
            (~short, 2 * (1 + window // step), partial(_find, edit_share=edit_share, part=part)),
            (short & (words >= LEAST_WORDS), 8, _find_short)):
        own = items.where(chosen)
        scans = -(-copies * (own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SCAN_BYTES)
        for scan in range(scans):
            block = [tuple(x) for x in own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).collect()]
            if block:
                places = docs.mapInArrow(partial(find, items=block), "id long, item_id long, start long, end long, edits long")
                found = found.union(places) if found else places
    return found if found else docs.limit(0).selectExpr(
        "id", "id as item_id", "id as start", "id as end", "id as edits")
