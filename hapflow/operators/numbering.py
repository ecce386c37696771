"""Dense row numbering in a sort order without funnelling rows through one task.

A global ``row_number()`` window moves every row into a single partition.
Instead the order key is cut into blocks (the leading key columns plus the last
key column divided by ``block_size``); rows are ranked inside their block by a
window partitioned on the block, and each block's offset is a running sum over
the per-block counts, a table that is ``block_size`` times smaller than the
input.  The result depends only on the order key, never on how the input is
split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def quantile_blocks(df: DataFrame, key: str, n_blocks: int, block_col: str) -> DataFrame:
    """Add ``block_col``: which of at most ``n_blocks`` ranges with about equally many rows holds ``key``.

    The edges are approximate quantiles, computed once by a pass over the key alone.  Equal
    keys share a block.  Rows with a null key are dropped.
    """
    shares = [i / n_blocks for i in range(1, n_blocks)]
    edges = sorted(set(df.approxQuantile(key, shares, 0.25 / n_blocks)))
    splits = [float("-inf"), *edges, float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol=block_col, handleInvalid="skip").transform(df)


def dense_index(df: DataFrame, order_by: Sequence[str], index_col: str = "index",
                block_size: int = DEFAULT_BLOCK_SIZE, tie_break: Sequence[str] = (),
                group_by: Sequence[str] = (), n_blocks: int | None = None) -> DataFrame:
    """Add ``index_col``: 0, 1, 2, ... in ``order_by`` order (per ``group_by``).

    The last ``order_by`` column must be integral; blocks hold the rows whose
    leading columns agree and whose last column falls in one run of
    ``block_size`` values, so a block never holds more than ``block_size`` rows
    per distinct key.  ``tie_break`` columns order rows with equal keys.
    ``group_by`` restarts the numbering for each group.

    Positions and line numbers lie close together, so runs of values make full
    blocks.  For keys spread over a wide range, such as random ids, every row would
    become a block of its own: set ``n_blocks`` to cut the keys at quantiles instead.
    """
    order_by = list(order_by)
    lead, last = order_by[:-1], order_by[-1]
    group_by = list(group_by)
    block_keys = group_by + lead + ["_blk"]
    if n_blocks:
        # No more blocks than full ones need; quantiles are slow to find and a small table is one block.
        n_blocks = min(n_blocks, df.filter(F.col(last).isNotNull()).count() // block_size + 1)
        blocked = quantile_blocks(df, last, n_blocks, "_blk") if n_blocks > 1 else \
            df.filter(F.col(last).isNotNull()).withColumn("_blk", F.lit(0))
    else:
        blocked = df.withColumn("_blk", F.floor(F.col(last) / F.lit(block_size)))

    ranked = blocked.withColumn(
        "_rn", F.row_number().over(
            Window.partitionBy(*block_keys).orderBy(*order_by, *tie_break)))

    counts = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*lead, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    if group_by:
        before = Window.partitionBy(*group_by).orderBy(*lead, "_blk").rowsBetween(
            Window.unboundedPreceding, -1)
    offsets = counts.select(*block_keys, F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))

    joined = ranked.join(offsets, on=block_keys, how="inner")
    return joined.withColumn(index_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint")) \
                 .drop("_blk", "_rn", "_off")
