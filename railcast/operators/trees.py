"""Regression trees for boosting, grown level by level from sums over bins.

Feature values are put into bins once; each row then keeps only the bins of its
values other than zero, since most slots of one-hot features are zero.  For
every level of a tree, each task adds up what is left of the labels per node and
bin, and the best splits follow from the totals.  Of two nodes that share a
parent only the smaller one's rows are added up; the rest of the parent's sums is
the other's.  All of these sums are exact, so the trees don't depend on how the
rows are partitioned.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bins of a feature.
MOST_BINS = 32
#: Bins of their own: one that every row is in, and one that fills up short rows.
EVERY_ROW, NO_VALUE = 0, 1
#: Rows lie in blocks, each either for training or for validation, with a line of ``bins`` per value.
BLOCK_SCHEMA = "training boolean, labels binary, sums binary, bins binary"
#: Training rows per task, about: growing trees takes many short passes over the rows.
TASK_ROWS = 400_000
#: Levels of a tree whose answers for a bin fit into 32 bits.
WORD_LEVELS = 5
#: Labels count in sixteenths of a second, which add up without rounding errors.
PARTS = 16


class Tree(NamedTuple):
    """A tree; node ``i`` has the children ``2i + 1`` (values up to the cut) and ``2i + 2``.

    ``slots`` has the feature slot that a node asks for, or -1 where it asks nothing.
    """

    slots: list[int]
    cuts: list[float]
    values: list[float]

    @property
    def toDebugString(self) -> str:
        """The tree in words, named as in MLlib's trees."""
        lines = [f"{i}: feature {slot} <= {cut}" if slot >= 0 else f"{i}: predict {value}"
                 for i, (slot, cut, value) in enumerate(zip(*self))]
        return "\n".join(["Tree", *lines])

    def predict(self, features: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Values for rows of ``features``, whose columns are the slots ``held``, in order."""
        slots, cuts, at = np.array(self.slots), np.array(self.cuts), np.zeros(len(features), int)
        column = np.searchsorted(held, slots)
        while (asks := slots[at] >= 0).any():
            above = features[np.arange(len(at)), column[at]] > cuts[at]
            at = np.where(asks, 2 * at + 1 + above, at)
        return np.array(self.values)[at]


#: A tree that has not been split yet.
EMPTY = Tree([-1], [0.0], [0.0])


class Bins(NamedTuple):
    """Cuts between bins, in the order of ``slots`` and values; bins are numbered through.

    The bins of ``slots[i]`` start at ``first[i]``; ``zero[i]`` is the one of value zero.
    """

    slots: np.ndarray
    cuts: list[np.ndarray]
    first: np.ndarray
    zero: np.ndarray
    count: int


class Binned(NamedTuple):
    """Training and validation rows with the bins of their values, kept in memory or on disk.

    ``start`` is the first prediction, which boosting goes on from.
    """

    blocks: DataFrame
    bins: Bins
    start: float


class Paths(NamedTuple):
    """A tree in terms of bins, with a table for every ``WORD_LEVELS`` levels.

    A table has a line per node that its levels begin with, and a word per bin
    whose bits are the nodes below.  A row's words, taken together by exclusive
    or, have the bits of the nodes where it goes to the second child.  ``ends``
    names the node where each way to the bottom really ends.
    """

    tables: list[np.ndarray]
    depth: int
    ends: np.ndarray
    values: np.ndarray

    def leaves(self, lines: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        begin = np.zeros(lines.shape[1], np.int64)
        for i, table in enumerate(self.tables):
            words = np.bitwise_xor.reduce(table.take(begin * table.shape[1] + lines if i else lines), axis=0)
            levels = min(WORD_LEVELS, self.depth - i * WORD_LEVELS)
            at = np.zeros(len(words), np.uint32)
            for _ in range(levels):
                at = 2 * at + 1 + (words >> at & 1)
            begin = (begin << levels) + at - (2 ** levels - 1)
        return self.ends.take(begin)


def entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of everything other than zero in a column of vectors."""
    values, sparse = vectors.field("values"), vectors.field("type").to_numpy() == 0
    lengths = pc.list_value_length(values).to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    slot = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
    slot[sparse[row]] = vectors.field("indices").flatten().to_numpy()
    value = values.flatten().to_numpy()
    return row[value != 0], slot[value != 0], value[value != 0]


def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows per slot and value other than zero."""
    for batch in batches:
        _, slot, value = entries(batch["features"])
        found = pd.DataFrame({"slot": slot.astype(np.int32), "value": value, "rows": 1})
        yield pa.RecordBatch.from_pandas(found.groupby(["slot", "value"], as_index=False).sum(), preserve_index=False)


def cut_points(values: np.ndarray, rows: np.ndarray, most: int) -> list[float]:
    """At most ``most`` cuts between ascending values: between all, or else about evenly many rows apart."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) <= most:
        return middles.tolist()
    share, cuts, below = rows.sum() / (most + 1), [], np.cumsum(rows)
    for middle, before, after in zip(middles, below, below[1:]):
        target = share * (len(cuts) + 1)
        if abs(before - target) < abs(after - target):
            cuts.append(float(middle))
    return cuts


def find_bins(train: DataFrame) -> Bins:
    """Bins of the training rows' values; a task sees the different values of one slot."""
    total = train.count()
    most = min(MOST_BINS, total) - 1

    def cut(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        zeros = total - found["rows"].sum()
        if zeros:
            found = pd.concat([found, pd.DataFrame({"value": [0.0], "rows": [zeros]})])
        found = found.sort_values("value")
        return pd.DataFrame({"slot": [key[0]], "cuts": [cut_points(found["value"].to_numpy(), found["rows"].to_numpy(), most)]})

    counted = (train.select("features").mapInArrow(count_values, "slot int, value double, rows long")
               .groupBy("slot", "value").agg(F.sum("rows").alias("rows")))
    found = sorted(r for r in counted.groupBy("slot").applyInPandas(cut, "slot int, cuts array<double>").collect() if r.cuts)
    cuts = [np.array(r.cuts) for r in found]
    ends = np.cumsum([NO_VALUE + 1, *(len(c) + 1 for c in cuts)])
    zero = [first + np.searchsorted(c, 0.0) for first, c in zip(ends, cuts)]
    return Bins(np.array([r.slot for r in found], int), cuts, ends[:-1], np.array(zero, int), int(ends[-1]))


def bin_lines(vectors: pa.StructArray, bins: Bins) -> np.ndarray:
    """The bins of each row's values other than zero, one row per column."""
    row, slot, value = entries(vectors)
    known = np.isin(slot, bins.slots)
    row, slot, value = row[known], np.searchsorted(bins.slots, slot[known]), value[known]
    place = bins.first[slot] + (value > np.array([c[0] for c in bins.cuts])[slot]) if len(row) else row
    for i, cuts in enumerate(bins.cuts):
        if len(cuts) > 1:
            place[slot == i] = bins.first[i] + np.searchsorted(cuts, value[slot == i])
    counts = np.bincount(row, minlength=len(vectors))
    lines = np.full((counts.max(initial=0) + 1, len(vectors)), NO_VALUE, np.min_scalar_type(bins.count))
    lines[0] = EVERY_ROW
    lines[1 + np.arange(len(row)) - (np.cumsum(counts) - counts)[row], row] = place
    return lines


def put_into_bins(train: DataFrame, validation: DataFrame | None, start: float) -> Binned:
    """Both tables' (label, features) rows in bins, with ``start`` as the first prediction."""
    bins, tasks = find_bins(train), max(1, train.count() // TASK_ROWS)

    def blocks(frame: DataFrame, training: bool) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({
                    "training": [training], "labels": [batch["label"].to_numpy().tobytes()],
                    "sums": [np.full(batch.num_rows, start).tobytes()],
                    "bins": [bin_lines(batch["features"], bins).tobytes()]})

        return frame.select(F.col("label").cast("double"), "features").mapInArrow(encode, BLOCK_SCHEMA)

    both = blocks(train, True)
    if validation is not None:
        both = both.unionByName(blocks(validation, False))
    return Binned(both.repartition(tasks).persist(), bins, start)


def read_blocks(batches: Iterator[pa.RecordBatch], bins: Bins) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Whether a block is for training, its labels, sums and lines of bins."""
    for batch in batches:
        for training, *parts in zip(*batch.columns):
            labels, sums, lines = (np.frombuffer(part.as_buffer(), kind) for part, kind in zip(
                parts, (float, float, np.min_scalar_type(bins.count))))
            if len(labels):
                yield training.as_py(), labels, sums, lines.reshape(-1, len(labels))


def paths(tree: Tree, bins: Bins) -> Paths:
    slots, depth = np.array(tree.slots), len(tree.slots).bit_length() - 1
    tables = [np.zeros((2 ** level, bins.count), np.uint32) for level in range(0, depth, WORD_LEVELS)]
    ends = np.zeros(1, int)
    for level in range(depth):
        table, below = divmod(level, WORD_LEVELS)
        for place in np.flatnonzero(slots[2 ** level - 1:2 ** (level + 1) - 1] >= 0).tolist():
            node = 2 ** level - 1 + place
            i = np.searchsorted(bins.slots, slots[node])
            first, cuts = bins.first[i], bins.cuts[i]
            above = np.arange(len(cuts) + 1) > np.searchsorted(cuts, tree.cuts[node])
            zero_above = above[bins.zero[i] - first]
            words, bit = tables[table][place >> below], 2 ** below - 1 + place % 2 ** below
            words[first:first + len(above)] |= (above != zero_above).astype(np.uint32) << bit
            words[EVERY_ROW] |= np.uint32(zero_above) << bit
        parents = np.repeat(ends, 2)
        ends = np.where(slots[parents] >= 0, 2 ** (level + 1) - 1 + np.arange(len(parents)), parents)
    return Paths(tables, depth, ends, np.array(tree.values))


def add_trees(blocks: DataFrame, bins: Bins, trees: list[Tree], step: float) -> DataFrame:
    """``blocks`` with the values of ``trees`` added to their sums."""
    added = [paths(tree, bins) for tree in trees]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for training, labels, sums, lines in read_blocks(batches, bins):
            yield pa.RecordBatch.from_pydict({
                "training": [training], "labels": [labels.tobytes()],
                "sums": [add_values(sums, lines, added, step).tobytes()], "bins": [lines.tobytes()]})

    return blocks.mapInArrow(add, BLOCK_SCHEMA)


def add_values(sums: np.ndarray, lines: np.ndarray, trees: list[Paths], step: float) -> np.ndarray:
    for tree in trees:
        sums = sums + step * tree.values[tree.leaves(lines)]
    return sums


class Sums(NamedTuple):
    """Per node of a level and bin: training rows and what is left of their labels; and validation errors."""

    bins: np.ndarray
    squared: float | None
    absolute: float | None


def add_up(blocks: DataFrame, bins: Bins, trees: list[Tree], step: float, clip: float, tree: Tree, nodes: list[int]) -> Sums:
    """One pass over the rows: what ``trees`` leave of the labels, per node of ``tree`` in ``nodes``.

    The errors are those of ``trees`` on the validation rows; only a tree that
    has not been split yet gets them.
    """
    added, grown, whole = [paths(t, bins) for t in trees], paths(tree, bins), len(tree.slots) == 1
    lines_of = np.full(len(tree.slots), -1)
    lines_of[nodes] = np.arange(len(nodes))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, errors = np.zeros((2, len(nodes) * bins.count)), [0, 0, 0]
        for training, labels, sums, lines in read_blocks(batches, bins):
            place = np.zeros((), int)
            if not whole:
                place = lines_of.take(grown.leaves(lines))
                asked = np.flatnonzero(place >= 0)
                place, labels, sums, lines = place[asked], labels[asked], sums[asked], lines.take(asked, axis=1)
            rest = labels - add_values(sums, lines, added, step)
            if not training:
                found = len(rest), *(int(np.rint(e * 1e6).astype(np.int64).sum()) for e in (rest * rest, np.abs(rest)))
                errors = [a + b for a, b in zip(errors, found)]
                continue
            # Halves are rounded away from zero.
            rest = np.clip(rest, -clip, clip) * PARTS
            rest = np.copysign(np.floor(np.abs(rest) + 0.5), rest) / PARTS
            place = (place * bins.count + lines).ravel()
            totals[0] += np.bincount(place, minlength=totals.shape[1])
            totals[1] += np.bincount(place, np.tile(rest, len(lines)), totals.shape[1])
        yield pa.RecordBatch.from_pydict({"totals": [totals.tobytes()], "errors": [[str(e) for e in errors]]})

    read = blocks if whole else blocks.where("training")
    parts = read.mapInArrow(task, "totals binary, errors array<string>").collect()
    totals = sum((np.frombuffer(p.totals) for p in parts), np.zeros(2 * len(nodes) * bins.count))
    count, squared, absolute = (sum(int(p.errors[i]) for p in parts) for i in range(3))
    return Sums(totals.reshape(2, len(nodes), bins.count), *(e / 1e6 / count if count else None for e in (squared, absolute)))


def grow_tree(root: np.ndarray, depth: int, bins: Bins, sums_of: Callable[[Tree, list[int]], Sums]) -> Tree:
    """A tree of at most ``depth`` levels; ``root`` has the sums of all rows, ``sums_of`` finds those of nodes."""
    tree, sums = EMPTY, root
    for level in range(depth):
        tree, smaller = split(tree, level, sums, bins)
        if not smaller or level == depth - 1:
            break
        found, first = sums_of(tree, smaller).bins, 2 ** (level + 1) - 1
        parents, sums = sums, np.zeros((2, 2 ** (level + 1), bins.count))
        for i, node in enumerate(smaller):
            place = node - first
            sums[:, place] = found[:, i]
            sums[:, place ^ 1] = parents[:, place // 2] - found[:, i]
    return tree


def split(tree: Tree, level: int, sums: np.ndarray, bins: Bins) -> tuple[Tree, list[int]]:
    """``tree`` with the nodes of its last level split where that lowers the variance most.

    Also gives the child with fewer rows of each node that was split.
    """
    slots, cuts, values = (list(part) for part in tree)
    smaller = []
    slots += [-1] * 2 ** (level + 1)
    cuts += [0.0] * 2 ** (level + 1)
    values += [0.0] * 2 ** (level + 1)
    ends = np.append(bins.first[1:], bins.count)
    asked = np.concatenate([[], *(np.full(len(c), i) for i, c in enumerate(bins.cuts))]).astype(int)
    cut = np.concatenate([[], *bins.cuts])
    # The last bin below each cut.
    last = np.concatenate([[], *(first + np.arange(len(c)) for first, c in zip(bins.first, bins.cuts))]).astype(int)
    for node in range(2 ** level):
        whole, held = sums[:, node, EVERY_ROW, None], sums[:, node].copy()
        if level == 0 and whole[0, 0]:
            values[0] = float(whole[1, 0] / whole[0, 0])
        if not whole[0, 0] or not len(cut):
            continue
        up_to = np.cumsum(held, axis=1)
        held[:, bins.zero] += whole - (up_to[:, ends - 1] - up_to[:, bins.first - 1])
        up_to = np.cumsum(held, axis=1)
        below = up_to[:, last] - up_to[:, bins.first[asked] - 1]
        above = whole - below
        with np.errstate(divide="ignore", invalid="ignore"):
            # What splitting takes off the sum of squared distances to the mean.
            gain = below[1] ** 2 / below[0] + above[1] ** 2 / above[0] - whole[1] ** 2 / whole[0]
        gain[(below[0] == 0) | (above[0] == 0)] = 0
        best, at = int(np.argmax(gain)), 2 ** level - 1 + node
        if gain[best] > 0:
            slots[at], cuts[at] = int(bins.slots[asked[best]]), float(cut[best])
            for child, side in ((2 * at + 1, below), (2 * at + 2, above)):
                values[child] = float(side[1, best] / side[0, best])
            smaller.append(2 * at + 1 + int(above[0, best] < below[0, best]))
    return Tree(slots, cuts, values), smaller


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``: a start value plus a part of the sum of all trees' values."""

    state = Param(Params._dummy(), "state", "start value, step and trees as JSON", typeConverter=TypeConverters.toString)

    @classmethod
    def of(cls, start: float, step: float, trees: list[Tree]) -> BoostedTrees:
        model = cls()
        model._set(state=json.dumps([start, step, trees]))
        return model

    def trees(self) -> list[Tree]:
        return [Tree(*tree) for tree in json.loads(self.getOrDefault(self.state))[2]]

    def _transform(self, df: DataFrame) -> DataFrame:
        start, step, _ = json.loads(self.getOrDefault(self.state))
        trees = self.trees()

        held = np.unique([slot for tree in trees for slot in tree.slots if slot >= 0]).astype(int)

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            row, slot, value = entries(features)
            asked = np.isin(slot, held)
            values = np.zeros((len(features), len(held) + 1))
            values[row[asked], np.searchsorted(held, slot[asked])] = value[asked]
            return pa.array(start + step * sum((tree.predict(values, held) for tree in trees), np.zeros(len(values))))

        return df.withColumn("prediction", predict("features"))
