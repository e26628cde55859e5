"""Decision trees for many targets, grown together.

A node looks at a few randomly drawn cuts and takes the one that divides the target best. There are
two ways to grow the same trees:

- If a task can hold the rows of one target (``HELD`` at most), Spark deals out small groups of trees
  and sends each group its target's rows. Nothing is exchanged while they grow.
- Otherwise all trees grow one level at a time. The tasks send their rows down the trees and sum, for
  every open node, what lies behind each cut. Spark adds these sums up and picks the best cuts. This
  exchanges a row of sums for every open node and task.

Sums are kept as whole numbers, so a run repeats exactly, however its rows are partitioned.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grumble.sources import store

#: Whole numbers in one unit of a sum.
UNIT = 1 << 20
#: Candidate cuts looked at together in a task.
CANDIDATES = 1 << 21
#: A cut that no value reaches: what a leaf has.
NEVER = 255
#: Rows of a target that a task may hold, packed to some 100 bytes each.
HELD = 1 << 20
#: Trees of a forest that stand in one row of its table.
TOGETHER = 20
#: Rows of trees that are grown in one task. Every task is sent its target's rows.
PACKS = 5
#: A table of trees. Each row has some trees of one target; their nodes are packed, roots first.
FOREST_SCHEMA = "target int, trees int, depth int, feature binary, cut binary, child binary, value binary"
_NODE = {"feature": np.int16, "cut": np.uint8, "child": np.int32, "value": np.float64}
#: Whole numbers in one unit of a summed prediction.
FINE = 1 << 48

ROW_SCHEMA = "target int, key long, fold int, label double, weight double, bins array<int>"


@dataclass
class Trees:
    """Trees and their nodes. The first nodes are the roots. A row goes from a node to its
    ``child`` or, if its bin of the node's feature is ``cut`` or more, to the one behind. A leaf is
    its own child. Every node has a ``value``, so trees can be read at any depth."""

    target: np.ndarray  # what the tree predicts, ascending
    fold: np.ndarray  # rows of this fold are not learnt from; -1 for none
    draws: np.ndarray  # cuts drawn for each node
    depth: np.ndarray
    tree: np.ndarray = field(default=None)
    feature: np.ndarray = field(default=None)
    cut: np.ndarray = field(default=None)
    child: np.ndarray = field(default=None)
    value: np.ndarray = field(default=None)
    name: np.ndarray = field(default=None)  # decides a node's draws while trees grow

    def __post_init__(self) -> None:
        if self.tree is None:
            n = len(self.target)
            self.tree, self.child = np.arange(n, dtype=np.int32), np.arange(n, dtype=np.int32)
            self.feature, self.cut, self.value = np.zeros(n, np.int16), np.full(n, NEVER, np.uint8), np.zeros(n)
            self.name = np.arange(n, dtype=np.uint64)

    def down(self, bins: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
        """The nodes (rows x trees) that rows reach from ``nodes`` in some levels more."""
        row, by_feature = np.arange(len(bins)), np.ascontiguousarray(bins.T).reshape(-1)
        # One number tells all about a node, so that a step looks up two values for each row.
        steps = self.child.astype(np.int64) << 32 | self.feature.astype(np.int64) << 8 | self.cut
        found = np.empty(nodes.shape[::-1], np.int64)
        for tree, at in enumerate(nodes.T):
            for _ in range(levels):
                step = steps.take(at)
                at = (step >> 32) + (by_feature.take((step >> 8 & 0xFFFFFF) * len(bins) + row) >= (step & 0xFF))
            found[tree] = at
        return found.T

    def of(self, target: int) -> np.ndarray:
        return np.arange(*np.searchsorted(self.target, [target, target + 1]))

    def only(self, target: int) -> Trees:
        """The trees of one target."""
        own, nodes = self.of(target), np.flatnonzero(self.target[self.tree] == target)
        return Trees(*(x[own] for x in (self.target, self.fold, self.draws, self.depth)), self.tree[nodes] - own[0], self.feature[nodes],
                     self.cut[nodes], np.searchsorted(nodes, self.child[nodes]).astype(np.int32), self.value[nodes])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values for numbers, the same on every machine."""
    x = (x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _behind(names: np.ndarray) -> np.ndarray:
    """The names of the two nodes (nodes x 2) behind each node."""
    return _mixed(names[:, None] * np.uint64(2) + np.arange(2, dtype=np.uint64))


def _draws(names: np.ndarray, draws: int, cuts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The features and cuts (nodes x draws) drawn for nodes of these names; ``cuts`` has each
    feature's number of cuts."""
    chance = _mixed(_mixed(names + np.uint64(seed * 1_000_003))[:, None] + np.arange(draws, dtype=np.uint64))
    feature = (chance % np.uint64(len(cuts))).astype(np.int64)
    cut = 1 + ((chance >> np.uint64(32)) % np.maximum(cuts, 1).astype(np.uint64)[feature]).astype(np.int64)
    return feature, np.where(cuts[feature] > 0, cut, NEVER)


def _drawn(trees: Trees, nodes: np.ndarray, cuts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The features and cuts drawn for nodes of growing trees."""
    feature, cut = _draws(trees.name[nodes], int(trees.draws.max()), cuts, seed)
    return feature, np.where(np.arange(feature.shape[1]) < trees.draws[trees.tree[nodes]][:, None], cut, NEVER)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bagged(rows: dict[str, np.ndarray], trees: Trees, own: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """What a forest's trees learn from: the label, from as many copies of a row as a draw with
    replacement would give."""
    chance = _mixed(_mixed(rows["key"])[:, None] ^ _mixed(own + seed * 7_368_787)) / 2.0**64
    copies = sum((chance > x).astype(np.int8) for x in (0.36788, 0.73576, 0.91970, 0.98101, 0.99634, 0.99941))
    weight = copies * rows["weight"][:, None] * (rows["fold"][:, None] != trees.fold[own])
    return weight * rows["label"][:, None], weight


def _level(batches: Iterable[pa.RecordBatch], trees: Trees, level: int, first: int, cuts: np.ndarray, seed: int,
           learn: Callable) -> Iterator[pa.RecordBatch]:
    """For each open node, the sums of its rows, and of those behind each drawn cut."""
    for batch in batches:
        whole = {x: matrix(batch[x]) if x in ("bins", "margins") else batch[x].to_numpy() for x in batch.schema.names}
        for target in np.unique(whole["target"]).tolist():
            rows = {k: v[whole["target"] == target] for k, v in whole.items()}
            trees_of = trees.of(target)
            trees_of = trees_of[trees.depth[trees_of] > level]
            step = max(1, CANDIDATES // (len(rows["key"]) * trees.draws.max()))
            for low in range(0, len(trees_of), step):
                own = trees_of[low : low + step]
                node = trees.down(rows["bins"], np.broadcast_to(own, (len(rows["key"]), len(own))), level)
                top, bottom = learn(rows, trees, own, seed)
                row, column = np.nonzero((node >= first) & (bottom > 0))
                if not len(row):
                    continue
                found = node[row, column]
                order = np.argsort(found, kind="stable")
                row, column, found = row[order], column[order], found[order]
                starts = np.flatnonzero(np.diff(found, prepend=-1))
                group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(found)))
                feature, cut = _drawn(trees, found[starts], cuts, seed)
                behind = rows["bins"][row[:, None], feature[group]] >= cut[group]
                sums = [pa.array(found[starts], pa.int64())]
                for x in (top, bottom):
                    x = np.rint(x[row, column] * UNIT).astype(np.int64)
                    sums += [pa.array(np.add.reduceat(x, starts)),
                             pa.array(list(np.add.reduceat(behind * x[:, None], starts, axis=0)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(sums, ["node", "top", "tops", "bottom", "bottoms"])


def _best(draws: int, least: float, shrink: float) -> Column:
    """The cut that divides a node best: (gain, place among those drawn, top and bottom behind)."""
    side = lambda a, b: f"({a}) * double({a}) / (({b}) + {shrink * UNIT})"
    behind, before = ("tops[i]", "bottoms[i]"), ("top - tops[i]", "bottom - bottoms[i]")
    return F.expr(f"""array_max(transform(sequence(0, {draws - 1}), i -> if(
        least({behind[1]}, {before[1]}) >= {least * UNIT}, struct({side(*behind)} + {side(*before)} - {side('top', 'bottom')}
        as gain, -i as i, tops[i] as top, bottoms[i] as bottom), null)))""")


def shares(rows: DataFrame, trees: Trees) -> np.ndarray:
    """For each tree, the weighted share of positive labels among the rows that it learns from."""
    sums = rows.groupBy("target", "fold").agg(F.sum(F.col("label") * F.col("weight")).alias("a"), F.sum("weight").alias("n")).collect()
    known = {(t, f): [sum(x[k] for x in sums if x.target == t and x.fold != f) for k in ("a", "n")]
             for t, f in set(zip(trees.target.tolist(), trees.fold.tolist(), strict=True))}
    return np.array([a / n if n else 0.0 for a, n in (known[x] for x in zip(trees.target.tolist(), trees.fold.tolist(), strict=True))])


def grow(rows: DataFrame, trees: Trees, cuts: np.ndarray, seed: int = 179, learn: Callable = bagged,
         least: float = 5.0, shrink: float = 10.0, from_parent: bool = True,
         by_place: bool = False) -> Trees:
    """Grow ``trees`` on ``rows`` (see ``ROW_SCHEMA``) until no node is worth dividing.

    A root's value is the share of positive labels. Another node's value is the weighted mean of
    what its rows teach, pulled towards its parent's as ``shrink`` units of weight would; without
    ``from_parent`` all start from 0. Both sides of a cut keep ``least`` units.
    A node's cuts are drawn by its number or, with ``by_place``, by its place in its tree, as in tasks.
    ``cuts`` has the number of cuts of each feature; bins run from 0 to that number.
    """
    first, draws = 0, int(trees.draws.max())
    if from_parent:
        trees.value = shares(rows, trees)
    for level in range(int(trees.depth.max())):
        if first == len(trees.tree):
            break
        parts = rows.mapInArrow(
            functools.partial(_level, trees=trees, level=level, first=first, cuts=cuts, seed=seed, learn=learn),
            "node long, top long, tops array<long>, bottom long, bottoms array<long>")
        summed = parts.groupBy("node").agg(F.sum("top").alias("top"), F.sum("bottom").alias("bottom"), *(
            F.array(*(F.sum(F.col(x)[i]) for i in range(draws))).alias(x) for x in ("tops", "bottoms")))
        best = summed.select("node", "top", "bottom", _best(draws, least, shrink).alias("best")).select(
            "node", "top", "bottom", "best.gain", "best.i", F.col("best.top").alias("top_behind"),
            F.col("best.bottom").alias("bottom_behind")).toArrow().sort_by("node")
        found = {x: best[x].to_numpy() for x in best.column_names}
        node = found["node"]
        split = np.nan_to_num(found["gain"]) > 1e-9 * UNIT
        found, node = {x: v[split] for x, v in found.items()}, node[split]
        feature, cut = _drawn(trees, node, cuts, seed)
        place = (np.arange(len(node)), -found["i"].astype(np.int64))
        first, pulled = len(trees.tree), trees.value[node] if from_parent else 0
        value = lambda top, bottom: (top + shrink * UNIT * pulled) / (bottom + shrink * UNIT)
        values = np.stack([value(found["top"] - found["top_behind"], found["bottom"] - found["bottom_behind"]),
                           value(found["top_behind"], found["bottom_behind"])], axis=1).reshape(-1)
        new = np.arange(first, first + len(values), dtype=np.int32)
        trees.feature[node], trees.cut[node], trees.child[node] = feature[place], cut[place], new[::2]
        trees = Trees(trees.target, trees.fold, trees.draws, trees.depth, *(np.concatenate(x) for x in (
            (trees.tree, np.repeat(trees.tree[node], 2)), (trees.feature, np.zeros(len(new), np.int16)),
            (trees.cut, np.full(len(new), NEVER, np.uint8)), (trees.child, new), (trees.value, values),
            (trees.name, _behind(trees.name[node]).reshape(-1) if by_place else new.astype(np.uint64)))))
    return trees


PACKED = {"key": np.int64, "fold": np.int32, "label": np.float64, "weight": np.float64, "bins": np.uint8}


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = {x: matrix(batch[x]) if x == "bins" else batch[x].to_numpy() for x in ("target", *PACKED)}
        for target in np.unique(whole["target"]).tolist():
            here = whole["target"] == target
            yield pa.RecordBatch.from_pydict({
                "target": pa.array([target], pa.int32()), **{x: [whole[x][here].astype(kind).tobytes()] for x, kind in PACKED.items()}})


def _fit_tasks(rows: DataFrame) -> bool:
    """Whether a task can hold the rows of any one target."""
    return (rows.groupBy("target").count().agg(F.max("count")).first()[0] or 0) <= HELD


def _in_groups(rows: DataFrame, trees: Trees, group: np.ndarray, work: Callable, schema: str) -> DataFrame:
    """Call ``work`` with the numbers of the trees of each group and the rows of their target."""
    spark, width = rows.sparkSession, F.max(F.size("bins"))
    numbers, first = np.unique(group, return_index=True)
    groups = spark.createDataFrame(pa.table({"group": numbers, "target": trees.target[first].astype(np.int32)}))
    features = rows.agg(width).first()[0]

    def call(table: pa.Table) -> pa.Table:
        whole = {x: np.frombuffer(b"".join(table[x].to_pylist()), kind) for x, kind in PACKED.items()}
        whole["bins"] = whole["bins"].reshape(-1, features)
        return work(whole, np.flatnonzero(group == table["group"][0].as_py()))

    packed = rows.mapInArrow(_pack, "target int, " + ", ".join(f"{x} binary" for x in PACKED))
    return packed.join(F.broadcast(groups), "target").repartition(len(numbers), "group").groupBy("group").applyInArrow(call, schema)


class Columns:
    """The bins of rows that are all at hand, kept by feature, and the cells that each row fills: all
    its bins but the lowest. Each feature has a cell for every cut."""

    def __init__(self, bins: np.ndarray, cuts: np.ndarray):
        self.rows, self.cuts, self.ends = len(bins), cuts, np.cumsum(cuts)
        self.flat = np.ascontiguousarray(bins.T).reshape(-1)
        row, feature = np.nonzero(bins)
        self.cell = (self.ends - cuts)[feature] + bins[row, feature] - 1
        self.filled = np.bincount(row, minlength=self.rows)
        self.start = np.cumsum(self.filled) - self.filled
        self.by_cell = row[np.argsort(self.cell.astype(np.int32), kind="stable")]
        self.used, self.first = np.unique(np.sort(self.cell), return_index=True)

    def sides(self, rows: np.ndarray, feature: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows before a cut, and those behind it."""
        behind = self.flat[feature * self.rows : (feature + 1) * self.rows].take(rows) >= cut
        return rows[~behind], rows[behind]

    def total(self, x: np.ndarray) -> np.ndarray:
        """For each cell, the sum of ``x`` over all rows that fill it."""
        some = np.flatnonzero(x != 0)
        if 4 * len(some) < self.rows:
            return self.sums(x, some, np.zeros(len(some), np.int64), 1)
        found = np.zeros((1, self.ends[-1]))
        if len(self.used):
            found[0, self.used] = np.add.reduceat(x.take(self.by_cell), self.first)
        return found

    def sums(self, x: np.ndarray, rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
        """For each group (groups x cells), the sums of ``x`` over its rows that fill a cell."""
        known = np.flatnonzero(x.take(rows) != 0)
        rows, group = rows.take(known), group.take(known)
        filled = self.filled.take(rows)
        at = np.repeat(self.start.take(rows) - np.cumsum(filled) + filled, filled) + np.arange(filled.sum())
        place = np.repeat(group * self.ends[-1], filled) + self.cell.take(at)
        return np.bincount(place, np.repeat(x.take(rows), filled), groups * self.ends[-1]).reshape(groups, -1)


def _tree(columns: Columns, top: np.ndarray, bottom: np.ndarray, trees: Trees, number: int, seed: int, least: float,
          shrink: float, from_parent: bool) -> dict[str, np.ndarray]:
    """Tree ``number`` of ``trees``, grown as :func:`grow` does, on rows that are all at hand. Its
    nodes are numbered from 0, the root.

    Only the smaller side of a cut is summed. The sums of the other are what is left of the node's."""
    side = lambda a, b: a * a / (b + shrink * UNIT)
    new = lambda n, first, value: {"feature": np.zeros(n, np.int16), "cut": np.full(n, NEVER, np.uint8),
                                   "child": np.arange(first, first + n), "value": value}
    taught, cuts, ends = (np.rint(top * UNIT), np.rint(bottom * UNIT)), columns.cuts, columns.ends
    node, names, rows = np.zeros(1, np.int64), trees.name[[number]], [np.flatnonzero(taught[1] > 0)]  # the rows of each node
    above = np.array([[x[rows[0]].sum()] for x in taught])
    levels, first, size = [new(1, 0, trees.value[[number]])], 0, 1
    depth = int(trees.depth[number]) if len(rows[0]) else 0
    found = [columns.total(x) for x in taught] if depth else []
    for level in range(1, depth + 1):
        feature, cut = (x.T for x in _draws(names, int(trees.draws[number]), cuts, seed))
        # What lies behind a cut is a difference of running sums over the node's cells.
        last, every, behind = ends[feature], np.arange(len(node)), []
        start = np.where(cut == NEVER, last, last - cuts[feature] + cut - 1)
        for x in found:
            running = np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0)))
            behind.append(running[every, last] - running[every, start])
        fits = np.minimum(behind[1], above[1] - behind[1]) >= least * UNIT
        gain = np.where(fits, side(*behind) + side(above[0] - behind[0], above[1] - behind[1]) - side(*above), -np.inf)
        best = gain.argmax(axis=0), every
        split = np.flatnonzero(gain[best] > 1e-9 * UNIT)
        if not len(split):
            break
        feature, cut = feature[best], cut[best]
        a, b = (np.stack([x[split] - y[best][split], y[best][split]], axis=1).reshape(-1) for x, y in zip(above, behind, strict=True))
        old, here = levels[-1], node[split] - first
        pulled = np.repeat(old["value"][here], 2) if from_parent else 0
        old["feature"][here], old["cut"][here], old["child"][here] = feature[split], cut[split], size + 2 * np.arange(len(split))
        levels.append(new(len(a), size, (a + shrink * UNIT * pulled) / (b + shrink * UNIT)))
        # Nodes too light to divide stay as they are, and so do those of one label, which no cut improves.
        still = b >= 2 * least * UNIT
        if from_parent:
            still &= (a > 0) & (a < b)
        node, first, size = size + np.flatnonzero(still), size, size + len(a)
        if level == depth or not len(node):
            break
        names, above = _behind(names[split]).reshape(-1)[still], np.stack([a, b])[:, still]
        parted = np.flatnonzero(still.reshape(-1, 2).any(axis=1))
        at = split[parted]
        sides = [columns.sides(rows[i], f, c) for i, f, c in zip(at.tolist(), feature[at].tolist(), cut[at].tolist(), strict=True)]
        smaller = np.array([len(x[0]) > len(x[1]) for x in sides], int)
        few = [x[i] for x, i in zip(sides, smaller.tolist(), strict=True)]
        group, few = np.repeat(np.arange(len(few)), [*map(len, few)]), np.concatenate(few)
        still, is_small = still.reshape(-1, 2)[parted].reshape(-1), (smaller[:, None] == [0, 1])[:, :, None]
        summed = ((columns.sums(x, few, group, len(at))[:, None], y[at][:, None]) for x, y in zip(taught, found, strict=True))
        found = [np.where(is_small, x, y - x).reshape(len(still), -1)[still] for x, y in summed]
        rows = [x for x, more in zip((x for pair in sides for x in pair), still.tolist(), strict=True) if more]
    whole = {x: np.concatenate([level[x] for level in levels]) for x in levels[0]}
    return {"tree": np.full(size, number), "node": np.arange(size), **whole}


def _together(trees: Trees, numbers: np.ndarray, nodes: dict[str, np.ndarray]) -> Trees:
    """The ensemble of the trees ``numbers``, from all their nodes in the order of tree and node."""
    roots = np.flatnonzero(nodes["node"] == 0)
    tree = np.searchsorted(numbers, nodes["tree"])
    order = np.argsort(nodes["node"] > 0, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    child = place[roots[tree] + nodes["child"]]
    return Trees(*(x[numbers] for x in (trees.target, trees.fold, trees.draws, trees.depth)), tree[order].astype(np.int32),
                 nodes["feature"][order], nodes["cut"][order].astype(np.uint8), child[order], nodes["value"][order])


def _forest(rows: dict[str, np.ndarray], numbers: np.ndarray, trees: Trees, cuts: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """The nodes of some of a forest's trees, grown on rows that are all at hand."""
    grown, columns = [], Columns(rows["bins"], cuts)
    for number in numbers.tolist():
        top, bottom = bagged(rows, trees, np.array([number]), seed)
        grown.append(_tree(columns, top[:, 0], bottom[:, 0], trees, number, seed, 5.0, 10.0, True))
    return {x: np.concatenate([tree[x] for tree in grown]) for x in grown[0]}


def _packed(trees: Trees) -> dict:
    """Trees of one target as a row of ``FOREST_SCHEMA``."""
    return {"target": int(trees.target[0]), "trees": len(trees.target), "depth": int(trees.depth.max()),
            **{x: getattr(trees, x).astype(kind).tobytes() for x, kind in _NODE.items()}}


def as_table(spark: SparkSession, trees: Trees) -> DataFrame:
    """Trees at hand as a table, with one row for each target."""
    own = [_packed(trees.only(target)) for target in np.unique(trees.target).tolist()]
    return spark.createDataFrame(pa.Table.from_pylist(own, _FOREST), FOREST_SCHEMA)


def grow_forest(rows: DataFrame, trees: Trees, cuts: np.ndarray, seed: int = 179) -> DataFrame:
    """The forests that :func:`grow` returns, but for the numbers of nodes, as a table of trees
    (see ``FOREST_SCHEMA``). It is written where the trees grow, so no process holds all of them."""
    if not len(trees.target) or not _fit_tasks(rows):
        return as_table(rows.sparkSession, grow(rows, trees, cuts, seed, by_place=True) if len(trees.target) else trees)
    trees.value = shares(rows, trees)
    place = np.arange(len(trees.target)) - np.searchsorted(trees.target, trees.target)
    group = np.unique(np.stack([trees.target, place // (PACKS * TOGETHER)], axis=1), axis=0, return_inverse=True)[1].reshape(-1)

    def work(whole: dict[str, np.ndarray], own: np.ndarray) -> pa.Table:
        nodes = _forest(whole, own, trees, cuts, seed)
        packs = [(x, np.isin(nodes["tree"], x)) for x in (own[low : low + TOGETHER] for low in range(0, len(own), TOGETHER))]
        return pa.Table.from_pylist([_packed(_together(trees, x, {k: v[here] for k, v in nodes.items()})) for x, here in packs], _FOREST)

    return store.snapshot(_in_groups(rows, trees, group, work, FOREST_SCHEMA), "forest")


_FOREST = pa.schema([*((x, pa.int32()) for x in ("target", "trees", "depth")), *((x, pa.binary()) for x in _NODE)])


def save(spark: SparkSession, trees: Trees | DataFrame, path: str) -> None:
    """Write trees, or a table of them, with a folder for each target."""
    store.write_table(as_table(spark, trees) if isinstance(trees, Trees) else trees, f"{path}/trees", ["target"])


def load(spark: SparkSession, path: str) -> DataFrame:
    """The table of trees that ``save`` has written."""
    return spark.read.schema(FOREST_SCHEMA).parquet(f"{path}/trees")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"]),
                "bins": [matrix(batch["bins"]).astype(np.uint8).tobytes()]})


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed values of some trees for every row of a block."""
    for batch in batches:
        for row in range(len(batch)):
            target, n, depth = (batch[x][row].as_py() for x in ("target", "trees", "depth"))
            node = {x: np.frombuffer(batch[x][row].as_buffer(), kind) for x, kind in _NODE.items()}
            trees, ids = Trees(*(np.full(n, x) for x in (target, -1, 0, depth)), np.zeros(len(node["cut"]), np.int32), **node), batch["ids"][row].values
            bins = np.frombuffer(batch["bins"][row].as_buffer(), np.uint8).reshape(len(ids), -1)
            found = trees.value[trees.down(bins, np.broadcast_to(np.arange(n), (len(ids), n)), depth)].sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(ids), target, np.int32)), pa.array(np.full(len(ids), n)), pa.array(
                np.rint(found * FINE).astype(np.int64))], ["id", "target", "trees", "total"])


def predict(rows: DataFrame, trees: Trees | DataFrame) -> DataFrame:
    """(id, target, p): the mean value of each target's trees for every row (id string, bins), whose
    ids are distinct. Each task applies some trees to some rows."""
    forest, tasks = as_table(rows.sparkSession, trees) if isinstance(trees, Trees) else trees, 2 * rows.sparkSession.sparkContext.defaultParallelism
    blocks = store.snapshot(rows.select("id", "bins").repartition(tasks, "id").mapInArrow(_blocks, "ids array<string>, bins binary"), "rows_to_score")
    sums = forest.repartition(tasks).crossJoin(blocks).mapInArrow(_sums, "id string, target int, trees long, total long")
    return sums.groupBy("id", "target").agg((F.sum("total") / F.sum("trees") / FINE).alias("p"))


def losses(p: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Negative log likelihoods, with probabilities clipped to [1e-15, 1 - 1e-15]."""
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -np.log(np.where(label > 0.5, p, 1 - p))


def _losses_of_forest(rows: dict[str, np.ndarray], trees: Trees, own: np.ndarray, depths: Sequence[int], weighted: bool) -> pa.Table:
    """The losses of one forest, the trees ``own``, cut off at each depth, over rows held out from it."""
    weight = rows["weight"] if weighted else np.ones(len(rows["label"]))
    nodes, at, found = np.broadcast_to(own, (len(weight), len(own))), 0, []
    for depth in sorted(depths):
        nodes, at = trees.down(rows["bins"], nodes, depth - at), depth
        loss = losses(trees.value[nodes].mean(axis=1), rows["label"]) * weight
        found.append((int(trees.target[own[0]]), int(trees.fold[own[0]]), depth, float(trees.draws[own[0]]), loss.sum(), weight.sum()))
    return pa.table([*map(pa.array, zip(*found, strict=True))], ["target", "fold", "depth", "setting", "loss", "n"])


def _held_out(batches: Iterable[pa.RecordBatch], trees: Trees, depths: Sequence[int], weighted: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = {x: matrix(batch[x]) if x == "bins" else batch[x].to_numpy() for x in batch.schema.names}
        for target, fold in np.unique(np.stack([whole["target"], whole["fold"]], axis=1), axis=0).tolist():
            rows, every = {x: v[(whole["target"] == target) & (whole["fold"] == fold)] for x, v in whole.items()}, trees.of(target)
            for draws in np.unique(trees.draws).tolist():
                own = every[(trees.fold[every] == fold) & (trees.draws[every] == draws)]
                yield from _losses_of_forest(rows, trees, own, depths, weighted).to_batches()


HELD_OUT_SCHEMA = "target long, fold long, depth long, setting double, loss double, n double"


def cross_validate_forest(rows: DataFrame, cuts: np.ndarray, targets: Sequence[int], folds: int, depths: Sequence[int],
                          draws: Sequence[int], trees: int, weighted: bool = False) -> DataFrame:
    """(target, depth, setting, mean_log_loss, gain, doubt) of forests with each depth and number of
    draws, over rows of the fold that they have not learnt from; rows count by their weight if
    ``weighted``. A tree serves all depths: the shallower forests are its upper levels."""
    plan = np.array([(t, f, m) for t in sorted(targets) for f in range(folds) for m in draws for _ in range(trees)]).reshape(-1, 3)
    if not len(plan):
        return rows.sparkSession.createDataFrame([], "target int, depth int, setting double, mean_log_loss double, gain double, doubt double")
    bare = Trees(plan[:, 0], plan[:, 1], plan[:, 2], np.full(len(plan), max(depths)))
    if _fit_tasks(rows):
        bare.value = shares(rows, bare)

        def work(whole: dict[str, np.ndarray], own: np.ndarray) -> pa.Table:
            forest = _together(bare, own, _forest(whole, own, bare, cuts, 179))
            here = whole["fold"] == forest.fold[0]
            held_out = {x: v[here] for x, v in whole.items()}
            return pa.concat_tables(_losses_of_forest(held_out, forest, np.flatnonzero(forest.draws == m), depths, weighted) for m in draws)

        return _mean_losses(_in_groups(rows, bare, np.arange(len(plan)) // (trees * len(draws)), work, HELD_OUT_SCHEMA))
    grown = grow(rows, bare, cuts, by_place=True)
    return _mean_losses(rows.mapInArrow(functools.partial(_held_out, trees=grown, depths=depths, weighted=weighted), HELD_OUT_SCHEMA))


def _mean_losses(parts: DataFrame) -> DataFrame:
    """Mean losses over folds. ``gain`` is how far a loss lies below that of bare roots, and ``doubt``
    the standard error of this; both are null if no roots were tried. As folds share what they learn
    from, they tell less than as many independent trials (Nadeau and Bengio, 2003)."""
    each = parts.groupBy("target", "fold", "depth", "setting").agg((F.sum("loss") / F.sum("n")).alias("loss"))
    bare = F.min(F.when(F.col("depth") == 0, F.col("loss"))).over(Window.partitionBy("target", "fold"))
    folds = F.count("*")
    return each.withColumn("gain", bare - F.col("loss")).groupBy(F.col("target").cast("int"), F.col("depth").cast("int"), "setting").agg(
        F.avg("loss").alias("mean_log_loss"), F.avg("gain").alias("gain"),
        (F.stddev("gain") * F.sqrt(1 / folds + 1 / F.nullif(folds - 1, F.lit(0)))).alias("doubt"))


def boosted(rows: dict[str, np.ndarray], trees: Trees, own: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """What the next trees of boosted models learn from: how far off the models are so far, on a
    random four fifths of the rows."""
    p = 1 / (1 + np.exp(-rows["margins"][:, own - trees.of(int(trees.target[own[0]]))[0]]))
    used = (_mixed(_mixed(rows["key"])[:, None] ^ _mixed(own + seed * 7_368_787)) / 2.0**64 < 0.8) & (
        rows["fold"][:, None] != trees.fold[own])
    return used * (rows["label"][:, None] - p), used * p * (1 - p)


def _margins(batches: Iterable[pa.RecordBatch], rounds: Sequence[Trees], start: np.ndarray, rate: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the log odds that each boosted model of a row's target gives so far."""
    plan = rounds[0]
    for batch in batches:
        bins, target = matrix(batch["bins"]), batch["target"].to_numpy()
        margins = np.empty((len(bins), len(plan.of(int(target[0])))))
        for x in np.unique(target).tolist():
            own, here = plan.of(x), target == x
            nodes = np.broadcast_to(own, (here.sum(), len(own)))
            margins[here] = start[own] + rate[own] * sum(
                trees.value[trees.down(bins[here], nodes, int(trees.depth.max()))] for trees in rounds)
        yield batch.append_column("margins", pa.array(list(margins), pa.list_(pa.float64())))


def _held_out_boosted(batches: Iterable[pa.RecordBatch], plan: Trees, rate: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        target, fold, label = (batch[x].to_numpy() for x in ("target", "fold", "label"))
        p = 1 / (1 + np.exp(-matrix(batch["margins"])))
        for i in np.flatnonzero(np.isin(plan.target, target)).tolist():
            here = (target == plan.target[i]) & (fold == plan.fold[i])
            loss = losses(p[here, i - plan.of(int(plan.target[i]))[0]], label[here])
            yield pa.RecordBatch.from_pydict({
                "target": [plan.target[i]], "fold": [plan.fold[i]], "depth": [plan.depth[i]], "setting": [rate[i]],
                "loss": [loss.sum()], "n": [float(len(loss))]})


def _boosted_model(rows: dict[str, np.ndarray], own: np.ndarray, plan: Trees, start: np.ndarray, rate: np.ndarray, rounds: int,
                   cuts: np.ndarray) -> pa.Table:
    """Fit one boosted model on rows that are all at hand; its loss on those held out."""
    first, total = plan.of(int(plan.target[own[0]]))[0], np.zeros(len(rows["label"]))
    columns, margins = Columns(rows["bins"], cuts), lambda: start[own] + rate[own] * total
    for number in range(rounds):
        # ``boosted`` finds a model's margins at its place among those of the target.
        state = {**rows, "margins": np.broadcast_to(margins()[:, None], (len(total), own[0] - first + 1))}
        top, bottom = boosted(state, plan, own, number)
        tree = _together(plan, own, _tree(columns, top[:, 0], bottom[:, 0], plan, int(own[0]), number, 1.0, 1.0, False))
        total += tree.value[tree.down(rows["bins"], np.zeros((len(total), 1), np.int32), int(tree.depth[0]))[:, 0]]
    here = rows["fold"] == plan.fold[own[0]]
    loss = losses(1 / (1 + np.exp(-margins()[here])), rows["label"][here])
    return pa.table({"target": plan.target[own], "fold": plan.fold[own], "depth": plan.depth[own], "setting": rate[own],
                     "loss": [loss.sum()], "n": [float(len(loss))]})


def cross_validate_boosted(rows: DataFrame, cuts: np.ndarray, targets: Sequence[int], folds: int, depths: Sequence[int],
                           rates: Sequence[float], rounds: int, draws: int = 25) -> DataFrame:
    """(target, depth, setting, mean_log_loss) of boosted trees with each depth and learning rate,
    over rows of the fold that they have not learnt from. A round grows one tree for every model
    of all targets, folds and settings."""
    plan = np.array([(t, f, d, r) for t in sorted(targets) for f in range(folds) for d in depths for r in rates]).reshape(-1, 4)
    if not len(plan):
        return rows.sparkSession.createDataFrame([], "target int, depth int, setting double, mean_log_loss double, gain double, doubt double")
    new = lambda: Trees(*(plan[:, i].astype(np.int64) for i in (0, 1)), np.full(len(plan), draws), plan[:, 2].astype(np.int64))
    share = np.clip(shares(rows, new()), 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    if _fit_tasks(rows):
        work = functools.partial(_boosted_model, plan=new(), start=start, rate=plan[:, 3], rounds=rounds, cuts=cuts)
        return _mean_losses(_in_groups(rows, new(), np.arange(len(plan)), work, HELD_OUT_SCHEMA))
    grown, rate = [new()], plan[:, 3]  # the first, bare roots, add nothing
    with_margins = lambda: rows.mapInArrow(
        functools.partial(_margins, rounds=grown, start=start, rate=rate), f"{ROW_SCHEMA}, margins array<double>")
    for number in range(rounds):
        state = with_margins().persist()
        grown = [*grown, grow(state, new(), cuts, seed=number, learn=boosted, least=1.0, shrink=1.0, from_parent=False, by_place=True)]
        state.unpersist()
    return _mean_losses(with_margins().mapInArrow(functools.partial(_held_out_boosted, plan=grown[0], rate=rate), HELD_OUT_SCHEMA))
