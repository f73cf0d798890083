"""Running totals over an ordered key, within groups, without a single-task window.

A window ``partitionBy(group).orderBy(key)`` puts a whole group in one task; with ten
features and billions of distinct values that task cannot finish. Here rows are range-
partitioned into blocks of bounded size, each block's totals are summed, the (small)
table of block totals gives every block its starting offset, and running sums inside a
block are local. The result equals the single-window computation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block: bounded work per task at any data size.
DEFAULT_BLOCK_ROWS = 2_000_000


def running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    sum_cols: Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Append ``cum_<c>`` (inclusive running sum of ``c`` in ``order_col`` order within
    ``group_col``) for every ``c`` in ``sum_cols``, and ``next_value``: the next
    ``order_col`` value of the group, null for its last row.

    ``order_col`` must be unique within a group (aggregate duplicates first). The row
    count decides the number of blocks; a single block skips the range shuffle.
    """
    n = df.count()
    n_blocks = max(1, math.ceil(n / block_rows))
    if n_blocks == 1:
        blocked = df.withColumn("_blk", F.lit(0))
    else:
        # Range partitioning sorts by (group, key); checkpointing pins each row's block so
        # the totals and the rows below see the same assignment even if a task reruns.
        blocked = (
            df.repartitionByRange(n_blocks, group_col, order_col)
            .withColumn("_blk", F.spark_partition_id())
            .checkpoint(eager=True)
        )

    totals = blocked.groupBy(group_col, "_blk").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols],
        F.min(order_col).alias("_first"),
    )
    w_blocks = Window.partitionBy(group_col).orderBy("_blk")
    offsets = totals.select(
        group_col,
        "_blk",
        *[
            F.coalesce(
                F.sum(f"_t_{c}").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias(f"_o_{c}")
            for c in sum_cols
        ],
        F.lead("_first").over(w_blocks).alias("_next_block_first"),
    )

    w_rows = Window.partitionBy(group_col, "_blk").orderBy(order_col)
    running = blocked.join(offsets, [group_col, "_blk"])
    for c in sum_cols:
        running = running.withColumn(
            f"cum_{c}",
            F.sum(c).over(w_rows.rowsBetween(Window.unboundedPreceding, 0)) + F.col(f"_o_{c}"),
        )
    running = running.withColumn(
        "next_value",
        F.coalesce(F.lead(order_col).over(w_rows), F.col("_next_block_first")),
    )
    drop = ["_blk", "_next_block_first"] + [f"_o_{c}" for c in sum_cols]
    return running.drop(*drop)
