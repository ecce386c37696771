"""Painting haplotypes with the cohorts that their stretches most likely come from.

A hidden Markov model gives every called marker of a haplotype one of two cohorts.  Haplotypes
are cut into blocks of markers, so no task holds a whole chromosome: each block is reduced to the
best chance between every first and last cohort, these few figures settle the cohorts at the
blocks' borders, and each block is then traced between its two borders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.operators.haplotypes import haplotype_panel
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.persist import checkpointed

BLOCK = ["chrom", "batch", "block"]
ENDS = "chrom string, batch long, block long, hap_id long, first_pos long, last_pos long, " \
       "c00 double, c01 double, c10 double, c11 double"
BORDERS = "chrom string, batch long, block long, hap_id long, first int, last int"
RUNS = "chrom string, hap_id long, start_index long, start_pos long, end_pos long, source int, n_markers long"


def log_moves(distance: np.ndarray, scale: float) -> np.ndarray:
    """Log chances over a distance, as [before, after, haplotype]; no change is possible over 0 bases."""
    with np.errstate(divide="ignore"):
        change = np.log(-np.expm1(-distance / scale) / 2)
    stay = np.log((1 + np.exp(-distance / scale)) / 2)
    return np.array([[stay, change], [change, stay]])


def best_paths(rows: pd.DataFrame, first: np.ndarray, scale: float) -> tuple[np.ndarray, list]:
    """The best log chance of each haplotype for either last cohort, given the first one.

    ``rows`` are sorted by marker and hold ``h``, the haplotype's place in ``first``.  Also returns, for
    each marker, the slice of its rows and the best cohort before it for either cohort at it.
    """
    h, pos = rows["h"].to_numpy(), rows["pos"].to_numpy()
    chances = rows[["chance_a", "chance_b"]].to_numpy().T
    score = np.where(np.arange(2)[:, None] == first, 0.0, -np.inf)
    before = np.full(len(first), -1)
    cuts = np.flatnonzero(np.diff(rows["snp_index"].to_numpy(), prepend=-1, append=-1))
    trace = []
    for start, end in zip(cuts, cuts[1:]):
        who, here = h[start:end], pos[start]
        moves = log_moves(np.where(before[who] < 0, 0, here - before[who]), scale)
        options = score[:, None, who] + moves
        trace.append((start, end, options.argmax(axis=0)))
        score[:, who] = options.max(axis=0) + chances[:, start:end]
        before[who] = here
    return score, trace


def in_marker_order(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    rows = rows.sort_values(["snp_index", "hap_id"], ignore_index=True)
    haplotypes, rows["h"] = np.unique(rows["hap_id"], return_inverse=True)
    return rows, haplotypes


def paint_haplotypes(observed: DataFrame, scale: float = 50_000.0, block_markers: int = 5_000,
                     batch_haplotypes: int = 500) -> DataFrame:
    """The most likely sequence of two sources along every haplotype, as unbroken runs.

    ``observed`` holds one row per haplotype and called marker: ``hap_id, chrom, pos, snp_index`` (in the
    order of ``pos``) and ``chance_a, chance_b``, the log chance of the haplotype's code in either source.
    Between markers d bases apart the source changes with chance (1 - exp(-d / scale)) / 2.
    Columns: ``chrom, hap_id, start_pos, end_pos, source`` (0 or 1) and ``n_markers``.
    """
    keyed = checkpointed(observed.select(
        "hap_id", "chrom", "pos", "snp_index", "chance_a", "chance_b",
        F.floor(F.col("hap_id") / batch_haplotypes).alias("batch"),
        F.floor(F.col("snp_index") / block_markers).alias("block")))

    def reduce_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows, haplotypes = in_marker_order(rows)
        ends = rows.groupby("hap_id").agg(first_pos=("pos", "first"), last_pos=("pos", "last")).reset_index()
        for first in (0, 1):
            score, _ = best_paths(rows, np.full(len(haplotypes), first), scale)
            ends[f"c{first}0"], ends[f"c{first}1"] = score
        return ends.assign(**{c: rows[c].iloc[0] for c in BLOCK})[
            [*BLOCK, "hap_id", "first_pos", "last_pos", "c00", "c01", "c10", "c11"]]

    def settle_borders(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        within = blocks[["c00", "c01", "c10", "c11"]].to_numpy().reshape(-1, 2, 2)
        gaps = blocks["first_pos"].to_numpy()[1:] - blocks["last_pos"].to_numpy()[:-1]
        moves = log_moves(gaps, scale)
        score, trace = within[0].max(axis=0), [within[0].argmax(axis=0)]
        origin = []
        for b in range(1, len(blocks)):
            options = score[:, None] + moves[:, :, b - 1]
            arrived = options.max(axis=0)[:, None] + within[b]
            origin.append(options.argmax(axis=0))
            trace.append(arrived.argmax(axis=0))
            score = arrived.max(axis=0)
        last, found = int(score.argmax()), []
        for b in range(len(blocks) - 1, -1, -1):
            first = int(trace[b][last])
            found.append((first, last))
            last = int(origin[b - 1][first]) if b else last
        blocks[["first", "last"]] = found[::-1]
        return blocks[[*BLOCK, "hap_id", "first", "last"]]

    def trace_block(rows: pd.DataFrame, borders: pd.DataFrame) -> pd.DataFrame:
        rows, haplotypes = in_marker_order(rows)
        borders = borders.set_index("hap_id").loc[haplotypes]
        _, trace = best_paths(rows, borders["first"].to_numpy(), scale)
        source, now = np.zeros(len(rows), dtype=np.int64), borders["last"].to_numpy().copy()
        for start, end, previous in reversed(trace):
            who = rows["h"].to_numpy()[start:end]
            source[start:end] = now[who]
            now[who] = previous[now[who], np.arange(end - start)]
        rows = rows.assign(source=source).sort_values(["hap_id", "snp_index"])
        run = ((rows["source"] != rows["source"].shift()) | (rows["hap_id"] != rows["hap_id"].shift())).cumsum()
        return rows.groupby(run).agg(
            chrom=("chrom", "first"), hap_id=("hap_id", "first"), start_index=("snp_index", "first"),
            start_pos=("pos", "first"), end_pos=("pos", "last"), source=("source", "first"), n_markers=("pos", "size"))

    borders = keyed.groupBy(*BLOCK).applyInPandas(reduce_block, ENDS).groupBy("chrom", "hap_id").applyInPandas(
        settle_borders, BORDERS)
    runs = keyed.groupBy(*BLOCK).cogroup(borders.groupBy(*BLOCK)).applyInPandas(trace_block, RUNS)
    along = Window.partitionBy("chrom", "hap_id").orderBy("start_index")
    changed = F.coalesce(F.col("source") != F.lag("source").over(along), F.lit(True)).cast("int")
    return runs.withColumn("_new", changed).withColumn("_run", F.sum("_new").over(along)).groupBy(
        "chrom", "hap_id", "_run").agg(
        F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.first("source").alias("source"),
        F.sum("n_markers").alias("n_markers")).drop("_run")


def cohort_ancestry(lines: DataFrame, samples: DataFrame, members: DataFrame, cohort_a: str, cohort_b: str) -> DataFrame:
    """Stretches of the chromosomes of samples outside two cohorts, with the cohort each most likely comes from.

    ``samples`` holds ``sample_index, sample_id``; ``members`` the same with their ``cohort``.  Only markers called
    in both cohorts count.  Columns: ``sample_id, phase, chrom, start_pos, end_pos, cohort, n_markers``.
    """
    pair = members.filter(F.col("cohort").isin(cohort_a, cohort_b)).select("cohort", "sample_index", "sample_id")
    others = samples.join(pair, "sample_index", "left_anti").select(
        F.lit("").alias("cohort"), "sample_index", "sample_id")
    panel = checkpointed(haplotype_panel(lines, pair.unionByName(others)).filter(F.col("code") > 0))

    def count(cohort: str, code: int) -> Column:
        return F.count_if((F.col("cohort") == cohort) & (F.col("code") == code))

    known = panel.filter("cohort <> ''").groupBy("snp_index").agg(
        count(cohort_a, 1).alias("a1"), count(cohort_a, 2).alias("a2"),
        count(cohort_b, 1).alias("b1"), count(cohort_b, 2).alias("b2")).filter("a1 + a2 > 0 AND b1 + b2 > 0")

    def chance(side: str) -> Column:
        n1, n2 = F.col(f"{side}1"), F.col(f"{side}2")
        return F.log((F.when(F.col("code") == 1, n1).otherwise(n2) + 1) / (n1 + n2 + 2)).alias(f"chance_{side}")

    painted = panel.filter("cohort = ''")
    runs = paint_haplotypes(painted.join(broadcast_if_small(known), "snp_index").select(
        "hap_id", "chrom", "pos", "snp_index", chance("a"), chance("b")))
    names = broadcast_if_small(painted.select("hap_id", "sample_id").distinct())
    return runs.join(names, "hap_id").select(
        "sample_id", (F.col("hap_id") % 2).cast("int").alias("phase"), "chrom", "start_pos", "end_pos",
        F.when(F.col("source") == 0, cohort_a).otherwise(cohort_b).alias("cohort"), "n_markers")
