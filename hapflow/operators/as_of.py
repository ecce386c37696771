"""The state of a keyed history at given moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_as_of(history: DataFrame, keys: Sequence[str], time_col: str, tie_break: Sequence[str],
               moments: Sequence[str], moment_col: str) -> DataFrame:
    """For every moment and key, the newest row of ``history`` from then or before.

    Rows with equal times are ordered by ``tie_break``, the greatest first and nulls last.  Each row
    belongs to the first moment at or after it.  Only the newest of each key and moment is shuffled,
    and then holds until the key's next one, so a row is never compared with all moments or other rows.
    ``moments`` are timestamps in any order.  Columns: ``moment_col``, the keys, ``time_col`` and ``tie_break``.
    """
    times = F.array_sort(F.array_distinct(F.array(*[F.lit(m).cast("timestamp") for m in moments])))
    first = F.size(F.filter(times, lambda moment: moment < F.col(time_col)))
    newest = (history.filter(F.col(time_col).isNotNull()).withColumn("_first", first)
              .filter(F.col("_first") < F.size(times)).groupBy(*keys, "_first")
              .agg(F.max(F.struct(time_col, *tie_break)).alias("_row")))
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_first"))
    held = F.sequence(F.col("_first"), F.coalesce(following, F.size(times)) - 1)
    return newest.withColumn("_held", held).select(*keys, "_row", F.explode("_held").alias("_moment")).select(
        F.get(times, F.col("_moment")).alias(moment_col), *keys, "_row.*")
