"""Boosted trees and random forests over numbers and categories with very many values.

A split asks whether a number is at most some bound, or whether a category is one certain value:
the question that an indicator column of that value answers.  The indicators themselves are
never built.  A row holds one small number for each input, so its memory and the work for it do
not grow with the values that the categories have.

The rows lie in blocks over the partitions.  One pass over them adds up, for every node of a
tree level, how many rows have each input value and the sum of their labels; the sums of a tree
meet in one task, which picks the splits, and only those go to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.session import ensure_checkpoint_dir

BLOCK_ROWS = 65_536
#: Bytes of sums that one task holds for the trees of a pass; the others wait for the next pass.
SUMS_BYTES = 64 << 20
#: Boosting stores its rows after so many trees, so that a lost machine costs few of them.
STORED_EVERY = 20
_TREES_SCHEMA = "tree int, columns array<int>, lows array<long>, widths array<long>, leaves array<double>"


class Inputs:
    """How inputs become small whole numbers, and where the sums of each value stand.

    ``cuts`` are the upper bounds of each number's bins but the last; ``sizes`` counts the values
    of each category, whose last one stands for unknown values and has no question of its own.
    """

    def __init__(self, cuts: Sequence[Sequence[float]], sizes: Sequence[int]) -> None:
        self.cuts = [np.asarray(c, np.float64) for c in cuts]
        self.sizes = [*(len(c) + 1 for c in cuts), *sizes]
        self.starts = np.cumsum([0, *self.sizes])
        self.dtype = np.min_scalar_type(max(self.sizes))
        numbers = len(cuts)
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.value = np.arange(self.starts[-1]) - self.starts[self.column]
        self.is_number = self.column < numbers
        self.askable = self.value < np.asarray(self.sizes)[self.column] - 1
        # A number is one feature, and so is each value of a category.
        self.feature = np.where(self.is_number, self.column, numbers + np.cumsum(~self.is_number & self.askable) - 1)
        self.n_features = numbers + int((~self.is_number & self.askable).sum())

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """One line for each input, one column for each row."""
        numbers = [np.searchsorted(cut, c) for cut, c in zip(self.cuts, columns, strict=False)]
        return np.stack([c.astype(self.dtype) for c in [*numbers, *columns[len(numbers):]]])


class Tree(NamedTuple):
    """``levels`` holds input, lowest value and width of the values that go left, for every node of a level."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.leaves[nodes_of(self.levels, bins)]


def nodes_of(levels: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], bins: np.ndarray) -> np.ndarray:
    """The node below ``levels`` that each row falls into."""
    count, flat = bins.shape[1], bins.reshape(-1)
    rows, node = np.arange(count), np.zeros(count, np.int64)
    for column, low, width in levels:
        # Unsigned: a value below the lowest wraps around to a large one.
        right = flat.take(column.take(node) * count + rows) - low.take(node) > width.take(node)
        node = 2 * node + right
    return node


def value_sums(inputs: Inputs, bins: np.ndarray, label: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Rows and sum of labels for each node and each value of each input."""
    sums = np.empty((2, nodes, inputs.starts[-1]))
    for column, size in enumerate(inputs.sizes):
        cell, at = node * size + bins[column], slice(inputs.starts[column], inputs.starts[column + 1])
        sums[0, :, at] = np.bincount(cell, minlength=nodes * size).reshape(nodes, size)
        sums[1, :, at] = np.bincount(cell, label, nodes * size).reshape(nodes, size)
    return sums


def best_splits(inputs: Inputs, sums: np.ndarray, least: int, usable: np.ndarray) -> tuple[tuple, np.ndarray, np.ndarray]:
    """The split of each node that lowers the squared error most, which nodes have one, and their children's means.

    All rows of a node without a split go left.
    """
    left = sums.copy()
    for column in range(len(inputs.cuts)):
        at = slice(inputs.starts[column], inputs.starts[column + 1])
        left[:, :, at] = np.cumsum(sums[:, :, at], axis=2)
    total = sums[:, :, : inputs.sizes[0]].sum(axis=2, keepdims=True)
    right = total - left
    allowed = usable & inputs.askable & (left[0] >= least) & (right[0] >= least)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - total[1] ** 2 / total[0], 0.0)
    nodes, best = np.arange(len(gain)), gain.argmax(axis=1)
    split = gain[nodes, best] > 1e-12 * np.abs(total[1, :, 0])
    value = inputs.value[best]
    column = np.where(split, inputs.column[best], 0)
    low = np.where(split & ~inputs.is_number[best], value, 0).astype(inputs.dtype)
    width = np.where(split, np.where(inputs.is_number[best], value, 0), np.iinfo(inputs.dtype).max).astype(inputs.dtype)
    children = np.stack([np.where(split, left[:, nodes, best], total[:, :, 0]), np.where(split, right[:, nodes, best], 0.0)], axis=2)
    count, label = children.reshape(2, -1)
    return (column, low, width), split, label / np.maximum(count, 1)


def grown_trees(blocks: RDD, inputs: Inputs, trees: int, depth: int, least: int, seed: int | None = None) -> list[Tree]:
    """Grow trees side by side, a level at a time.

    With a ``seed``, each tree learns from rows drawn with replacement, as many as a block has from
    each block, and each node may use a random third of the features.
    """
    levels: list[list] = [[] for _ in range(trees)]
    leaves: list[np.ndarray] = [np.zeros(1)] * trees
    growing = [np.ones(1, bool)] * trees
    for level in range(depth):
        nodes = 2**level
        waiting = [t for t in range(trees) if growing[t].any()]
        at_once = max(1, SUMS_BYTES // (16 * nodes * int(inputs.starts[-1])))
        for first in range(0, len(waiting), at_once):
            known = {t: levels[t] for t in waiting[first : first + at_once]}

            def add_up(part: int, held: Iterator, known: dict = known, nodes: int = nodes) -> Iterator:
                sums: dict[int, np.ndarray] = {}
                for number, (bins, label) in enumerate(held):
                    for t, above in known.items():
                        taken, wanted = bins, label
                        if seed is not None:
                            drawn = np.random.default_rng([seed, t, part, number]).integers(0, len(label), len(label))
                            taken, wanted = bins[:, drawn], label[drawn]
                        found = value_sums(inputs, taken, wanted, nodes_of(above, taken), nodes)
                        sums[t] = sums[t] + found if t in sums else found
                return iter(sums.items())

            def choose(tree_sums: tuple, level: int = level, nodes: int = nodes) -> tuple:
                t, sums = tree_sums
                usable = np.ones((nodes, inputs.starts[-1]), bool)
                if seed is not None:
                    chance, third = np.random.default_rng([seed, t, level]).random((nodes, inputs.n_features)), -(-inputs.n_features // 3)
                    usable = (chance <= np.partition(chance, third - 1, axis=1)[:, third - 1 : third])[:, inputs.feature]
                return t, best_splits(inputs, sums, least, usable & growing[t][:, None])

            added = blocks.mapPartitionsWithIndex(add_up).reduceByKey(np.add, max(1, min(len(known), blocks.getNumPartitions())))
            for t, (splits, split, means) in added.map(choose).collect():
                levels[t] = [*levels[t], splits]
                leaves[t], growing[t] = means, np.repeat(split, 2)
    return [Tree(*tree) for tree in zip(levels, leaves, strict=True)]


class _TreeParams(HasLabelCol, HasPredictionCol):
    numberCols = Param(Params._dummy(), "numberCols", "inputs that are numbers, without nulls", TypeConverters.toListString)
    categoryCols = Param(Params._dummy(), "categoryCols", "inputs indexed by a StringIndexer that keeps invalid values", TypeConverters.toListString)

    def _inputs(self) -> list[str]:
        return [*self.getOrDefault("numberCols"), *self.getOrDefault("categoryCols")]


class _TreeRegressor(Estimator, _TreeParams, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a number", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "fewest rows on each side of a split", TypeConverters.toInt)

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(maxDepth=5, maxBins=32, minInstancesPerNode=1)
        self._set(**params)

    def _number_cuts(self, rows: DataFrame) -> list[list[float]]:
        """Bounds between bins of about equally many rows; few different values have a bin each."""
        most, finer = self.getOrDefault("maxBins"), 16
        shares = [i / (finer * most) for i in range(finer * most + 1)]
        found = rows.approxQuantile(self.getOrDefault("numberCols"), shares, 1 / (2 * finer * most))
        return [sorted(set(f))[:-1] if len(set(f)) <= most else sorted(set(f[finer:-1:finer])) for f in found]

    def _fit(self, rows: DataFrame) -> TreeEnsembleModel:
        ensure_checkpoint_dir(rows.sparkSession)
        columns = self._inputs()
        schema = rows.select(columns).schema
        inputs = Inputs(self._number_cuts(rows), [len(schema[c].metadata["ml_attr"]["vals"]) for c in self.getOrDefault("categoryCols")])

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
                table = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
                return pa.RecordBatch.from_arrays([pa.array([inputs.bins(table[:-1]).tobytes()]), pa.array([table[-1].tobytes()])], names=["bins", "label"])

            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                    yield block(held)
                    held = []
            if sum(b.num_rows for b in held):
                yield block(held)

        def unpacked(row: Any) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(row.bins, inputs.dtype).reshape(len(columns), -1), np.frombuffer(row.label)

        label = F.col(self.getOrDefault("labelCol")).cast("double")
        blocks = rows.select(*columns, label).mapInArrow(packed, "bins binary, label binary").rdd.map(unpacked)
        # Tasks read one block after the other, so few long ones need no more memory than many short ones.
        blocks = blocks.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        model = TreeEnsembleModel(inputs, self._trees(blocks, inputs))
        blocks.unpersist()
        return self._copyValues(model)

    def _trees(self, blocks: RDD, inputs: Inputs) -> list[Tree]:
        raise NotImplementedError


class ForestRegressor(_TreeRegressor):
    """The mean of ``numTrees`` trees, each grown from other draws of the rows."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)

    def _trees(self, blocks: RDD, inputs: Inputs) -> list[Tree]:
        count, depth, least = (self.getOrDefault(p) for p in ("numTrees", "maxDepth", "minInstancesPerNode"))
        return [t._replace(leaves=t.leaves / count) for t in grown_trees(blocks, inputs, count, depth, least, self.getSeed() % 2**63)]


class BoostedTreesRegressor(_TreeRegressor, HasMaxIter, HasStepSize):
    """A sum of ``maxIter`` trees, each fitted to what those before it leave of the label.

    The first tree counts in full, the others go ``stepSize`` along the slope of the squared error,
    which is twice the error.
    """

    def _trees(self, blocks: RDD, inputs: Inputs) -> list[Tree]:
        trees: list[Tree] = []
        rest, before = blocks, None
        for number in range(self.getMaxIter()):
            tree = grown_trees(rest, inputs, 1, self.getOrDefault("maxDepth"), self.getOrDefault("minInstancesPerNode"))[0]
            tree = tree._replace(leaves=tree.leaves * (2 * self.getStepSize() if number else 1.0))
            trees.append(tree)
            if before is not None:
                before.unpersist()
            before = rest
            rest = rest.map(lambda block, tree=tree: (block[0], block[1] - tree.predict(block[0]))).persist(StorageLevel.MEMORY_AND_DISK)
            if number % STORED_EVERY == STORED_EVERY - 1:
                rest.checkpoint()
        for held in (before, rest):
            if held is not None:
                held.unpersist()
        return trees


class TreeEnsembleModel(Model, _TreeParams, MLReadable, MLWritable):
    """Predicts the sum of its trees' leaves."""

    def __init__(self, inputs: Inputs, trees: list[Tree]) -> None:
        super().__init__()
        self.inputs, self.trees = inputs, trees

    def _transform(self, rows: DataFrame) -> DataFrame:
        inputs, trees = self.inputs, self.trees

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            bins = inputs.bins([c.to_numpy() for c in columns])
            return pd.Series(sum((t.predict(bins) for t in trees), np.zeros(bins.shape[1])))

        return rows.withColumn(self.getOrDefault("predictionCol"), predicted(*self._inputs()))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: TreeEnsembleModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        inputs = self.model.inputs
        numbers = len(inputs.cuts)
        extra = {"cuts": [c.tolist() for c in inputs.cuts], "sizes": [int(s) for s in inputs.sizes[numbers:]]}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extra)
        rows = [
            (number, *(np.concatenate([level[part] for level in tree.levels] or [[]]).astype(int).tolist() for part in range(3)), tree.leaves.tolist())
            for number, tree in enumerate(self.model.trees)
        ]
        self.sparkSession.createDataFrame(rows, _TREES_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> TreeEnsembleModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        inputs, trees = Inputs(metadata["cuts"], metadata["sizes"]), []
        for row in self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect():
            parts = np.array(row.columns, np.int64), np.array(row.lows, inputs.dtype), np.array(row.widths, inputs.dtype)
            bounds = [2**level - 1 for level in range(len(row.leaves).bit_length())]
            levels = [tuple(p[a:b] for p in parts) for a, b in zip(bounds, bounds[1:], strict=False)]
            trees.append(Tree(levels, np.array(row.leaves)))
        model = TreeEnsembleModel(inputs, trees)
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model._resetUid(metadata["uid"])
