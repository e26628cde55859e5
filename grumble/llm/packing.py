"""Pack tokenized documents into training sequences of several context lengths.

Every length is a power of two. A document longer than the longest context first fills whole
windows of that length. What is left of it is routed to the shortest context that holds it, and
packing goes from the longest context down: the longest piece left opens a window, gaps are filled
with the longest pieces of shorter contexts that fit, and only when none fits a piece is cut. All
windows are therefore full, and no padding is needed.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space at the edge of a part or beside other white space.
_LOOSE_SPACE = re.compile(r"^\0?\s|\s\s|\s$")
#: Distinct text parts whose ids a worker remembers (about 220 bytes each).
REMEMBERED = 1_000_000
#: Signs that end a part; after a letter or digit they are tokens of their own.
_TAIL = ".,;:!?%&$#*)\"'"
#: Parts encoded in one string.
JOINED = 2000
#: Sequence numbers that one partition may use.
PER_PARTITION = 1 << 36
#: Texts tokenized together.
TOGETHER = 500


class PieceEncoder:
    """Token ids of whole texts, remembering the ids of parts seen before.

    A byte-level tokenizer never joins a space to what stands before it, and a newline between two
    other characters is a token of its own. So a text without neighbouring white space can be cut
    at its spaces without changing any id, and many parts can be encoded as lines of one string.
    Other texts, and those that hold a special token's name, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self._encode(["\n"])[0]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of parts. The first part of a text is marked by a leading NUL; all
        others follow a space."""
        for low in range(0, len(parts), JOINED):
            some = parts[low : low + JOINED]
            lines = "\n".join([x[1:] if x[0] == "\0" else " " + x for x in some])
            ids = self._encode([lines])[0]
            breaks = np.append(np.flatnonzero(ids == self.newline[0]), len(ids))
            ends = breaks[np.cumsum([x.count("\n") + 1 for x in some]) - 1].tolist()
            raw, start = ids.tobytes(), 0
            for part, end in zip(some, ends, strict=True):
                self.known[part] = raw[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [["", ""] if "\0" in x or any(name in x for name in self.special) else ("\0" + x).split(" ") for x in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        odd = {x for x in new if not x.lstrip("\0") or _LOOSE_SPACE.search(x)}
        ended = {}
        for part in new - odd:
            stem = part.rstrip(_TAIL)
            if len(stem) < len(part) and stem[-1:].isalnum():
                ended[part] = stem, "\0" + part[len(stem) :]
        self._learn(list((new - odd - ended.keys()).union(*ended.values()).difference(self.known)))
        find = self.known.__getitem__
        self.known.update([(part, find(stem) + find(tail)) for part, (stem, tail) in ended.items()])
        for text, parts in zip(texts, cut, strict=True):
            if odd and not odd.isdisjoint(parts):
                yield self._encode([text])[0]
            else:
                yield np.frombuffer(b"".join(map(find, parts)), dtype="<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


class Packer:
    """Packs the pieces of one partition; ``rows`` takes what has its place."""

    def __init__(self, longest: int, first: int, step_tokens: int):
        self.longest, self.next, self.first, self.step_tokens = longest, first, first, step_tokens
        self.waiting: list[list[tuple]] = [[] for _ in range(longest)]
        self.lengths = 0  # bit n is set when pieces of n tokens wait
        self.tokens = 0
        self.filled: dict[int, int] = {}
        self.rows: list[tuple] = []

    def put(self, doc: tuple, ids: np.ndarray, start: int = 0) -> None:
        while len(ids) >= self.longest:
            self.emit([(doc, start, ids[: self.longest])], self.longest)
            ids, start = ids[self.longest :], start + self.longest
        if len(ids):
            self.wait((doc, start, ids))

    def wait(self, piece: tuple) -> None:
        n = len(piece[2])
        self.waiting[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def take(self, n: int) -> tuple:
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def emit(self, pieces: list[tuple], context: int) -> None:
        """Give a full window its number and its step group. A group holds windows of one context
        and the same number of tokens as any other full group."""
        done = self.filled[context] = self.filled.get(context, 0) + context
        group = (done - context) // self.step_tokens
        offset = 0
        for doc, start, ids in pieces:
            self.rows.append((*doc, start, len(ids), zlib.crc32(ids.tobytes()), self.next, offset, context, group))
            offset += len(ids)
        self.next += 1

    def pack(self, last: bool = False) -> None:
        """Build windows while the pieces that wait can fill them; at the end, the last ones are
        made as short as needed."""
        while self.lengths:
            n = self.lengths.bit_length() - 1
            context = 1 << (n - 1).bit_length()
            if self.tokens < context:
                if not last:
                    return
                context = 1 << (self.tokens.bit_length() - 1)
            pieces, gap = [], context
            while gap:
                fit = self.lengths & ((2 << gap) - 1)
                if fit:
                    piece = self.take(fit.bit_length() - 1)
                else:
                    doc, start, ids = self.take((self.lengths & -self.lengths).bit_length() - 1)
                    piece = (doc, start, ids[:gap])
                    self.wait((doc, start + gap, ids[gap:]))
                pieces.append(piece)
                gap -= len(piece[2])
            self.emit(pieces, context)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(_NAMES)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], _NAMES)


_NAMES = ["id", "doc_tokens", "start", "length", "ids_crc32", "sequence_id", "offset", "context", "step_group"]


def _pack(batches: Iterable[pa.RecordBatch], tokenizer: str, longest: int, end_id: int, step_tokens: int) -> Iterator[pa.RecordBatch]:
    packer = Packer(longest, TaskContext.get().partitionId() * PER_PARTITION, step_tokens)
    end = np.array([end_id], dtype="<u4")
    for batch in batches:
        for low in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(low, TOGETHER)
            texts = [x or "" for x in part["text"].to_pylist()]
            for key, ids in zip(part["id"].to_pylist(), encoder(tokenizer).encode(texts), strict=True):
                packer.put((key, len(ids) + 1), np.concatenate([ids, end]))
            packer.pack()
            yield packer.batch()
    packer.pack(last=True)
    yield packer.batch()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, longest: int = 1024, end_id: int = 0,
                   step_tokens: int = 1 << 16) -> DataFrame:
    """Pack ``docs`` (id long, text string) into sequences of ``longest`` tokens or a shorter power
    of two, without padding.

    A document's tokens are the ids of its whole text by the byte-level tokenizer file
    ``tokenizer`` (default: byte_bpe_50k.json in the folder that TOKENIZER_DIR names), followed by
    ``end_id``; a null or empty text is that id alone. Returns one row per piece: id, doc_tokens,
    start (tokens of the document before it), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), sequence_id, offset in the sequence, context (length of the sequence), and
    step_group: sequences of one partition and context that hold ``step_tokens`` tokens together.

    Packing needs no shuffle: partitions are packed on their own, and a worker holds only the
    pieces that wait for a window.
    """
    if longest & (longest - 1) or longest < 2:
        raise ValueError("longest must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select(F.col("id").cast("long"), "text").mapInArrow(
        functools.partial(_pack, tokenizer=path, longest=longest, end_id=end_id, step_tokens=step_tokens),
        ", ".join(f"{x} long" for x in _NAMES))
