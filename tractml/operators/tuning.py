"""Grid search by k-fold cross-validation with every (fold, grid point) fit in flight.

``pyspark.ml.tuning.CrossValidator`` fits the grid points of one fold concurrently but
the folds one after another, so cores idle while the slowest fit of each fold finishes.
Here the fold frames are cached once, all fits of all folds go to one pool of driver
threads, largest first, and the best point (lowest mean metric, ties to the earliest)
is refitted on all rows. Fold frames, models and metrics are the same as
``CrossValidator`` with ``foldCol`` would produce.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.operators.forest import TASKS, Fit, binnable, grow, matrix
from tractml.operators.models import FEATURES


def grid_search_cv(
    estimator: Estimator,
    grid: Sequence[dict[Param, object]],
    dataset: DataFrame,
    fold_col: str,
    n_folds: int,
    evaluator: Evaluator,
    parallelism: int,
    cost: Callable[[dict[Param, object]], float] | None = None,
) -> tuple[list[float], int, Model]:
    """Mean held-out metric per grid point, the best point's index, and the best point
    refitted on all of ``dataset``.

    Rows with ``fold_col == f`` are held out of fold ``f``'s fit and scored by it.
    ``cost`` orders the fits so the largest start first.
    """
    folds = []
    for f in range(n_folds):
        fit_part = dataset.filter(F.col(fold_col) != f).cache()
        held = dataset.filter(F.col(fold_col) == f).cache()
        folds.append((fit_part, held))
    scores = [[0.0] * len(grid) for _ in range(n_folds)]
    tasks = [(f, j) for f in range(n_folds) for j in range(len(grid))]
    if cost is not None:
        tasks.sort(key=lambda t: -cost(grid[t[1]]))

    def run(task: tuple[int, int]) -> None:
        f, j = task
        fit_part, held = folds[f]
        model = estimator.fit(fit_part, grid[j])
        scores[f][j] = evaluator.evaluate(model.transform(held))

    try:
        with ThreadPool(processes=max(1, min(parallelism, len(tasks)))) as pool:
            pool.map(inheritable_thread_target(dataset.sparkSession)(run), tasks)
    finally:
        for fit_part, held in folds:
            fit_part.unpersist()
            held.unpersist()
    means = [sum(scores[f][j] for f in range(n_folds)) / n_folds for j in range(len(grid))]
    if evaluator.isLargerBetter():
        best = max(range(len(grid)), key=lambda j: (means[j], -j))
    else:
        best = min(range(len(grid)), key=lambda j: (means[j], j))
    return means, best, estimator.fit(dataset, grid[best])


def forest_search_cv(grid: Sequence[dict[str, int]], dataset: DataFrame, label: str, fold_col: str,
                     n_folds: int, parallelism: int, seed: int, folder: str) -> list[float]:
    """Mean held-out RMSE of each forest setting (``numTrees``, ``maxDepth``, ``maxBins``).

    The trees of a forest are grown independently and averaged, so settings that differ
    only in the number of trees share them: blocks of trees, each with its own seed, are
    grown once per fold, and a setting averages as many blocks as it has trees for. A split
    doesn't depend on those below it, so settings that differ in depth share trees as well:
    a shallower tree is the top of a deeper one. All settings are scored on every held-out
    row. About ``parallelism`` blocks grow together, which bounds the size of a pass. The
    errors of each pass are written to ``folder``.
    """
    spark = dataset.sparkSession
    block = math.gcd(*(g["numTrees"] for g in grid))
    depths = sorted({g["maxDepth"] for g in grid})
    blocks = {bins: max(g["numTrees"] for g in grid if g["maxBins"] == bins) // block
              for bins in {g["maxBins"] for g in grid}}
    pairs = [(bins, f) for bins in sorted(blocks) for f in range(n_folds)]
    at_once = max(1, parallelism // max(blocks.values()))
    rows = binnable(dataset, FEATURES, label, F.col(fold_col)).persist()
    written = []
    try:
        for lo in range(0, len(pairs), at_once):
            fits = [Fit(block, bins, seed + b, f) for bins, f in pairs[lo:lo + at_once] for b in range(blocks[bins])]
            shared = spark.sparkContext.broadcast(list(zip(fits, grow(rows, fits, depths[-1]))))

            def errors(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    x, y, fold = matrix(batch["x"]), batch["y"].to_numpy(), batch["fold"].to_numpy()
                    for fit, trees in shared.value:
                        held = fold == fit.without
                        if fit.seed == seed:
                            total = np.zeros((len(depths), held.sum()))
                        total += trees.sums(x[held], depths)
                        n = (fit.seed - seed + 1) * block
                        squares = ((total / n - y[held]) ** 2).sum(axis=1)
                        yield pa.RecordBatch.from_pylist([
                            {"trees": n, "depth": d, "bins": fit.bins, "fold": fit.without, "squares": s, "n": int(held.sum())}
                            for d, s in zip(depths, squares.tolist())])

            written.append(f"{folder}/{lo}")
            rows.where(F.col("fold").isin([f.without for f in fits])).repartition(TASKS).mapInArrow(
                errors, "trees long, depth long, bins long, fold long, squares double, n long").groupBy(
                "trees", "depth", "bins", "fold").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse")
                                                      ).write.mode("overwrite").parquet(written[-1])
            shared.unpersist()
    finally:
        rows.unpersist()
    found = {(r.trees, r.depth, r.bins, r.fold): r.rmse for r in spark.read.parquet(*written).collect()}
    return [sum(found[g["numTrees"], g["maxDepth"], g["maxBins"], f] for f in range(n_folds)) / n_folds
            for g in grid]
