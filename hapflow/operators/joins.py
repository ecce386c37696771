"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a dimension table with narrow rows (sample lists, block
# offsets, per-file counts) is broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

# Limit for per-file header rows in sample names, of some ten to twenty bytes each, as a
# file may have any number of samples.
HEADER_NAME_LIMIT = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       persist: bool = True) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The table is counted first, so the decision is based on its real size;
    with ``persist`` it is cached so the count and the join read it once
    (callers that run repeatedly, such as a streaming batch, pass
    ``persist=False``).  Above the limit it is returned unmarked and Spark
    plans a shuffle join instead.
    """
    if persist:
        df = df.persist()
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_headers(headers: DataFrame, persist: bool = True) -> DataFrame:
    """``headers`` (``file_name, samples``) marked for broadcast when all files together have few names."""
    if persist:
        headers = headers.persist()
    names = headers.agg(F.sum(F.coalesce(F.size("samples"), F.lit(0)) + 1)).first()[0] or 0
    return F.broadcast(headers) if names <= HEADER_NAME_LIMIT else headers


def group_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each group in one partition and the groups spread over all cores.

    For groups that take long although they are small: without a number of partitions, Spark
    would put them together by size and leave most cores idle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
