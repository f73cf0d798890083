"""Random forests of regression trees, all grown together, one level in each pass.

Tasks sum the labels of every open node by feature and bin, for some of the trees over some
of the rows. The sums of a tree are added up, its best splits are chosen, and the next
pass follows them. What a pass returns grows with the number of nodes, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that describe a feature in one partition; all of them, if there are no more.
SUMMARY = 500
#: Rows that a task looks at together, so that what it computes stays in the cache.
CHUNK = 1 << 16
#: About so many tasks share a level; the trees do not depend on it.
TASKS = 32
#: How often a row is drawn, by a random number of 16 bits: a Poisson variable of mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
#: Keeps the random numbers for rows apart from those for features.
OF_ROWS = 1 << 20
#: A gain below this share of a node's sum of squares is a rounding error.
LEAST_GAIN = 1e-13


class Fit(NamedTuple):
    """One forest to grow. Rows of fold ``without`` are left out."""

    trees: int
    bins: int
    seed: int
    without: int = -1


class Trees(NamedTuple):
    """Binary trees of one depth. Node i of a tree has the children 2i+1 and 2i+2.

    Below a leaf every node repeats its value, so each row can be followed to any depth.
    """

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # likewise: larger values go to the right
    gain: np.ndarray  # likewise: decrease of the sum of squared errors; 0 in leaves
    value: np.ndarray  # trees x nodes: mean label

    def sums(self, x: np.ndarray, depths: Sequence[int]) -> np.ndarray:
        """For each of ``depths``, the sum of what the trees, cut there, predict for each row."""
        total, start = np.zeros((len(depths), len(x))), np.arange(len(x)) * x.shape[1]
        flat = x.ravel()
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for depth in range(max(depths) + 1):
                for i in np.flatnonzero(np.equal(depths, depth)):
                    total[i] += value[node]
                if depth < max(depths):
                    node = 2 * node + 2 - (flat[start + feature[node]] <= threshold[node])
        return total


def matrix(arrays: pa.Array) -> np.ndarray:
    """Rows of equally long arrays of doubles."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def arrays_of(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """All rows of a partition as x, y and fold."""
    batches = list(batches)
    if not batches:
        return None
    table = pa.Table.from_batches(batches)
    return matrix(table["x"].combine_chunks()), table["y"].to_numpy(), table["fold"].to_numpy()


def _summary(values: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` of the sorted values, each counting for those since the last one."""
    if len(values) <= size:
        return values, counts
    ends = counts.cumsum()
    at = np.unique(np.searchsorted(ends, np.arange(1, size + 1) / size * ends[-1]).clip(max=len(ends) - 1))
    return values[at], np.diff(ends[at], prepend=0)


def _edges(rows: DataFrame, fits: Sequence[Fit], width: int) -> dict[tuple[int, int], list[np.ndarray]]:
    """For each fold left out and number of bins, the values of each feature to split at."""
    folds = {f.without for f in fits}

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := arrays_of(batches)) is None:
            return
        x, _, fold = found
        for without in folds:
            for i in range(width):
                values, counts = _summary(*np.unique(x[fold != without, i], return_counts=True), SUMMARY)
                yield pa.RecordBatch.from_pydict({
                    "without": np.full(len(values), without), "feature": np.full(len(values), i), "value": values, "n": counts})

    found = rows.mapInArrow(summaries, "without long, feature long, value double, n long").groupBy(
        "without", "feature", "value").agg(F.sum("n").alias("n")).toArrow().sort_by("value")
    without, feature, value, n = (found[c].to_numpy() for c in ("without", "feature", "value", "n"))
    edges = {}
    for f, bins in {(f.without, f.bins) for f in fits}:
        # Nothing is above the largest value.
        edges[f, bins] = [_summary(value[of], n[of], bins)[0][:-1] for of in ((without == f) & (feature == i) for i in range(width))]
    return edges


def _subsets(fit: Fit, tree: int, level: int, width: int) -> np.ndarray:
    """The features that each node of a level may split by: a third, or all in a single tree."""
    if fit.trees == 1:
        return np.tile(np.arange(width), (1 << level, 1))
    drawn = np.random.default_rng([fit.seed, tree, level]).random((1 << level, width)).argsort(axis=1)
    return np.sort(drawn[:, :-(-width // 3)], axis=1)


def _histogram(x: np.ndarray, y: np.ndarray, drawn: np.ndarray, feature: np.ndarray, cut: np.ndarray,
               subsets: np.ndarray, bins: int) -> np.ndarray:
    """Numbers and label sums of the drawn rows by feature of the subset, node and bin."""
    level, width = len(subsets).bit_length() - 1, x.shape[1]
    flat, out = x.ravel(), np.zeros((2, subsets.shape[1], len(subsets) * bins))
    for lo in range(0, len(x), CHUNK):
        rows = lo + np.flatnonzero(drawn[lo:lo + CHUNK])
        weight, start = drawn[rows].astype(np.float64), rows * width
        label, node = weight * y[rows], np.zeros(len(rows), dtype=np.int64)
        for _ in range(level):
            node = 2 * node + 1 + (flat[start + feature[node]] > cut[node])
        node -= len(subsets) - 1
        for j in range(subsets.shape[1]):
            at = node * bins + flat[start + subsets[:, j][node]]
            out[0, j] += np.bincount(at, weight, out.shape[2])
            out[1, j] += np.bincount(at, label, out.shape[2])
    return out


def _best_splits(sums: np.ndarray, subsets: np.ndarray) -> dict[str, np.ndarray]:
    """The split of each node that lowers the squared error most, from its histograms."""
    n, s = sums.reshape(2, subsets.shape[1], len(subsets), -1).transpose(0, 2, 1, 3)
    left_n, left_s = n.cumsum(axis=2), s.cumsum(axis=2)
    all_n, all_s = left_n[:, :1, -1:], left_s[:, :1, -1:]
    right_n, right_s = all_n - left_n, all_s - left_s
    with np.errstate(divide="ignore", invalid="ignore"):
        base = all_s**2 / all_n
        gain = np.where((left_n > 0) & (right_n > 0), left_s**2 / left_n + right_s**2 / right_n - base, 0)
    gain = gain.reshape(len(subsets), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(subsets))
    gain = gain[nodes, best]
    gain[~(gain > LEAST_GAIN * base.ravel())] = 0

    def pick(of: np.ndarray) -> np.ndarray:
        return of.reshape(len(subsets), -1)[nodes, best]

    with np.errstate(divide="ignore", invalid="ignore"):
        return {"feature": subsets[nodes, best // n.shape[2]], "cut": best % n.shape[2], "gain": gain,
                "value": (all_s / all_n).ravel(), "left": pick(left_s) / pick(left_n), "right": pick(right_s) / pick(right_n)}


def grow(rows: DataFrame, fits: Sequence[Fit], depth: int) -> list[Trees]:
    """The trees of each forest, at most ``depth`` deep.

    ``rows`` has x (array of doubles), y and fold. It is read several times. Draws depend on the
    seed, the partition and the place in it, so equally placed rows give the same trees
    again. A partition is packed as a whole: one byte for each feature, eight for the label.
    """
    if any(not 2 <= f.bins <= 256 for f in fits):
        raise ValueError("trees have 2 to 256 bins")
    spark = rows.sparkSession
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("there are no rows to learn from")
    width, edges = first[0], _edges(rows, fits, first[0])
    trees = [(fit, t) for fit in fits for t in range(fit.trees)]
    parts = rows.rdd.getNumPartitions()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := arrays_of(batches)) is None:
            return
        x, y, fold = found
        for (without, bins), cuts in edges.items():
            kept = fold != without
            binned = np.stack([np.searchsorted(c, x[kept, i]) for i, c in enumerate(cuts)], axis=1) if kept.any() else x[:0]
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "without": without, "bins": bins,
                                               "x": binned.astype(np.uint8).tobytes(), "y": y[kept].tobytes()}])

    size = -(-len(trees) * parts // TASKS)
    shares, at = [], 0
    for fit in fits:
        shares += [(fit.without, fit.bins, lo, min(lo + size, at + fit.trees)) for lo in range(at, at + fit.trees, size)]
        at += fit.trees
    shares = [(i, *s) for i, s in enumerate(shares)]
    work = (rows.select("x", "y", "fold").mapInArrow(pack, "part long, without long, bins long, x binary, y binary")
            .join(F.broadcast(spark.createDataFrame(shares, "share long, without long, bins long, first long, last long")), ["without", "bins"])
            .repartitionById(len(shares) * parts, (F.col("share") * parts + F.col("part")).cast("int")).persist())

    inner = (1 << depth) - 1
    feature, cut = np.zeros((len(trees), inner), np.int16), np.full((len(trees), inner), 255, np.uint8)
    gain, value = np.zeros((len(trees), inner)), np.zeros((len(trees), 2 * inner + 1))

    def level_of(level: int) -> pa.Table:
        shared = spark.sparkContext.broadcast((feature, cut))

        def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for b in batches for r in b.to_pylist()):
                x, y = np.frombuffer(row["x"], np.uint8).reshape(-1, width), np.frombuffer(row["y"])
                for t in range(row["first"], row["last"]):
                    fit, number = trees[t]
                    random = np.random.default_rng([fit.seed, number, row["part"], OF_ROWS])
                    sums = _histogram(x, y, DRAWS[random.integers(0, 1 << 16, len(x), np.uint16)],
                                      *(a[t] for a in shared.value), _subsets(fit, number, level, width), fit.bins)
                    yield pa.RecordBatch.from_pylist([{"tree": t, "part": row["part"], "sums": sums.tobytes()}])

        def splits(table: pa.Table) -> pa.Table:
            t = table["tree"][0].as_py()
            total = sum(np.frombuffer(s.as_buffer()) for s in table.sort_by("part")["sums"])
            return pa.Table.from_pylist([{"tree": t} | {
                k: v.astype(np.float64).tobytes() for k, v in _best_splits(total, _subsets(*trees[t], level, width)).items()}])

        try:
            # With a number of partitions given, early levels with little data are not put into one task.
            return work.mapInArrow(histograms, "tree long, part long, sums binary").repartition(TASKS, "tree").groupBy("tree").applyInArrow(
                splits, "tree long, feature binary, cut binary, gain binary, value binary, left binary, right binary").toArrow()
        finally:
            shared.unpersist()

    try:
        for level in range(depth):
            lo, hi = (1 << level) - 1, (2 << level) - 1
            for row in level_of(level).to_pylist():
                t, found = row["tree"], {k: np.frombuffer(v) for k, v in row.items() if k != "tree"}
                if level == 0:
                    value[t, 0] = found["value"][0]
                else:  # a leaf stays one
                    above = np.repeat(gain[t, lo // 2:lo], 2) > 0
                    found["gain"] = np.where(above, found["gain"], 0)
                split = found["gain"] > 0
                gain[t, lo:hi] = found["gain"]
                feature[t, lo:hi] = np.where(split, found["feature"], 0)
                cut[t, lo:hi] = np.where(split, found["cut"], 255)
                for side, start in (("left", hi), ("right", hi + 1)):
                    value[t, start:2 * hi + 1:2] = np.where(split, found[side], value[t, lo:hi])
            if not gain[:, lo:hi].any():
                for below in range(hi, inner):
                    value[:, 2 * below + 1] = value[:, 2 * below + 2] = value[:, below]
                break
    finally:
        work.unpersist()

    grown, at = [], 0
    for fit in fits:
        of = slice(at, at + fit.trees)
        cuts = edges[fit.without, fit.bins]
        known = np.full((width, 256), np.inf)
        for i, c in enumerate(cuts):
            known[i, :len(c)] = c
        grown.append(Trees(feature[of], known[feature[of], cut[of]], gain[of], value[of]))
        at += fit.trees
    return grown


class RandomForest(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    """Bootstrap forest; each node chooses among a third of the features. A prediction is
    the mean of the trees'."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "splits between the root and a leaf, at most", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of each feature, at most", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=20,
                 maxDepth=5, maxBins=32, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RandomForestModel":
        fit = Fit(self.getOrDefault("numTrees"), self.getOrDefault("maxBins"), self.getSeed())
        rows = binnable(dataset, self.getFeaturesCol(), self.getLabelCol()).persist()
        try:
            trees, = grow(rows, [fit], self.getOrDefault("maxDepth"))
        finally:
            rows.unpersist()
        return RandomForestModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol()).of(
            trees, rows.select(F.size("x")).first()[0])


def binnable(dataset: DataFrame, features: str, label: str, fold: Column | None = None) -> DataFrame:
    """The columns that :func:`grow` reads."""
    return dataset.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"),
                          (F.lit(0) if fold is None else fold).cast("int").alias("fold"))


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        columns = {k: pa.array(list(v), pa.list_(pa.float64())) for k, v in self.instance.trees._asdict().items()}
        trees = pa.table({"tree": pa.array(range(self.instance.getNumTrees), pa.int32()), **columns})
        self.sparkSession.createDataFrame(trees).coalesce(1).write.parquet(f"{path}/trees")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> "RandomForestModel":
        model = super().load(path)
        table = self.sparkSession.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        arrays = {k: matrix(table[k].combine_chunks()) for k in Trees._fields}
        return model.of(Trees(**arrays | {"feature": arrays["feature"].astype(np.int16)}), model.getOrDefault("numFeatures"))


class RandomForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Appends the mean prediction of its trees."""

    numFeatures = Param(Params._dummy(), "numFeatures", "length of the feature vectors", TypeConverters.toInt)
    trees: Trees

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def of(self, trees: Trees, width: int) -> "RandomForestModel":
        self.trees = trees
        return self._set(numFeatures=width)

    @property
    def getNumTrees(self) -> int:
        return len(self.trees.value)

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the decrease of the squared error, averaged over trees."""
        width = self.getOrDefault("numFeatures")
        each = np.array([np.bincount(f, g, width) for f, g in zip(self.trees.feature, self.trees.gain)])
        each = (each / np.maximum(each.sum(axis=1, keepdims=True), np.finfo(float).tiny)).sum(axis=0)
        return DenseVector(each / (each.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.trees)

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            trees = shared.value
            depth = trees.value.shape[1].bit_length() - 1
            return pa.array(trees.sums(matrix(features), [depth])[0] / len(trees.value)) if len(features) else pa.array([], pa.float64())

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(self.getFeaturesCol())))

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)
