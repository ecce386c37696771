"""Mixing sources to target weights by temperature.

The share of every source is raised to an exponent between 0 (all sources alike) and 1
(as they come).  Bisection finds the exponent that meets a limit on how often a small
source may be repeated, or a target entropy.  The weights are then realised exactly: each
source's documents are laid out in a random order, measured in tokens, and cut so that
every block of the result holds each source in its target share.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 1 at least, so that every row has a place."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def temperature_weights(tokens: Mapping[str, float], exponent: float) -> dict[str, float]:
    """Shares of the sources after raising them to ``exponent``."""
    total = sum(tokens.values())
    raised = {s: (t / total) ** exponent for s, t in tokens.items()}
    return {s: r / sum(raised.values()) for s, r in raised.items()}


def entropy(weights: Mapping[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repetition(tokens: Mapping[str, float], weights: Mapping[str, float]) -> float:
    """How often the most repeated source is read while the least repeated is read once."""
    rates = [weights[s] / tokens[s] for s in tokens]
    return max(rates) / min(rates)


def find_exponent(tokens: Mapping[str, float], max_repetition: float | None = 2.0,
                  target_entropy: float | None = None) -> float:
    """The exponent that meets the target, by bisection.

    With ``target_entropy`` (in nats) the mix reaches at least that entropy, or is uniform
    when it can't; otherwise it is the flattest mix within ``max_repetition``.
    """
    def too_flat(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) >= target_entropy
        return repetition(tokens, weights) > max_repetition

    low, high = 0.0, 1.0
    if target_entropy is None and not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return low if target_entropy is not None else high


def mix_sources(rows: DataFrame, tokens: Column, source_col: str = "source",
                id_col: str = "doc_id", max_repetition: float | None = 2.0,
                target_entropy: float | None = None, budget_tokens: int | None = None,
                block_tokens: int = 1_000_000, bucket_rows: int = 20_000,
                seed: int = 0) -> DataFrame:
    """``rows`` repeated and dealt into blocks that follow the target weights.

    Adds ``epoch`` (from 0), ``block`` (from 0) and ``place``; reading by block and place gives the
    mix.  Without ``budget_tokens`` the result is the smallest one that holds every row at
    least once; a smaller budget leaves rows out and a larger one repeats them.  A null source
    and an empty one are the same source.  Columns named like the added ones are replaced.
    A source's order is ranked in buckets of about ``bucket_rows`` rows, so a source with a
    third of all rows is spread over many tasks.
    """
    added = ("epoch", "block", "place")
    own = [c for c in rows.columns if c not in added]
    source = F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit(""))
    keyed = rows.select(*[F.col(f"`{c}`") for c in own], source.alias("_source"), tokens.alias("_tokens"),
                        F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("_order"))
    stats = (keyed.groupBy("_source").agg(F.sum("_tokens").alias("t"), F.count(F.lit(1)).alias("n"))
             .limit(MAX_SOURCES + 1).collect())
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    if not stats:
        return keyed.select(*own, F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("block"),
                            F.lit(0).cast("long").alias("place"))
    sizes = {r["_source"]: r["t"] for r in stats}
    weights = temperature_weights(sizes, find_exponent(sizes, max_repetition, target_entropy))
    budget = budget_tokens or max(sizes[s] / weights[s] for s in sizes)
    n_blocks = max(1, round(budget / block_tokens))
    plan = keyed.sparkSession.createDataFrame(
        [(r["_source"], float(r["t"]), max(1.0, budget * weights[r["_source"]] / r["t"])
          if budget_tokens is None else budget * weights[r["_source"]] / r["t"],
          -(-r["n"] // bucket_rows)) for r in stats],
        "_source string, _total double, _epochs double, _buckets long")
    spread = keyed.join(F.broadcast(plan), "_source").withColumn(
        "_bucket", F.floor((F.col("_order") / F.lit(2.0 ** 64) + 0.5) * F.col("_buckets")))
    offsets = spread.groupBy("_source", "_bucket").agg(F.sum("_tokens").alias("_sum")).select(
        "_source", "_bucket", (F.sum("_sum").over(
            Window.partitionBy("_source").orderBy("_bucket")) - F.col("_sum")).alias("_before"))
    running = Window.partitionBy("_source", "_bucket").orderBy("_order", "_tokens").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (spread.withColumn("_start", F.sum("_tokens").over(running) - F.col("_tokens"))
              .join(offsets, ["_source", "_bucket"])
              .withColumn("_at", (F.col("_start") + F.col("_before")) / F.col("_total")))
    copies = placed.withColumn("epoch", F.explode(
        F.sequence(F.lit(0), F.ceil("_epochs").cast("int") - 1)))
    share = (F.col("epoch") + F.col("_at")) / F.col("_epochs")
    return copies.where(share < 1).select(
        *[F.col(f"`{c}`") for c in own], "epoch", F.floor(share * n_blocks).alias("block"),
        F.xxhash64("_order", "epoch").alias("place"))
