"""Bootstrap of sums: all resamples from one scan, the same in any layout of the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.functions.columns import hash_bucket

#: Rows are resampled in at most this many groups by a hash of their key. Few rows are
#: nearly always alone in theirs; of very many rows, groups vary as the rows would.
GROUPS = 1 << 17
RESAMPLES = 2000


def resampled_sums(df: DataFrame, key: str, cols: Sequence[str], resamples: int = RESAMPLES) -> np.ndarray:
    """Sums of ``cols`` in each resample: an array of ``resamples`` rows.

    Each group of rows is drawn a Poisson number of times with mean 1, as drawing with
    replacement does for many rows. The numbers depend on the group alone. Rows are summed
    by group first, and each task returns one row for each resample.
    """
    groups = df.groupBy(hash_bucket(key, "bootstrap:", GROUPS).alias("group")).agg(*(F.sum(c).alias(c) for c in cols))

    def drawn(frames):
        total = np.zeros((resamples, len(cols)))
        for frame in frames:
            values = frame[list(cols)].to_numpy(dtype=float)
            for group, row in zip(frame["group"], values):
                times = np.random.default_rng(int(group)).poisson(1.0, resamples)
                total += times[:, None] * row
        yield pd.DataFrame(total, columns=list(cols)).assign(resample=range(resamples))

    schema = ", ".join([*(f"{c} double" for c in cols), "resample int"])
    found = groups.mapInPandas(drawn, schema).groupBy("resample").agg(*(F.sum(c).alias(c) for c in cols))
    return found.orderBy("resample").select(*cols).toPandas().to_numpy()
