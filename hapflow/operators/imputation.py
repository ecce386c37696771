"""Missing calls filled from the haplotypes that agree around them.

A haplotype with a gap is compared with all others over the markers on both sides of it.  Those that are
called at the gap vote for their code, the more so the less they differ nearby.  Chromosomes are
worked on in blocks that overlap by the compared markers, so the blocks do not show in the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.marker_codes import MARKER, marker_codes
from hapflow.operators.numbering import dense_index

# Code of called alleles other than reference and first alternate; they are neither filled nor votes.
OTHER = 3
# How much a neighbour that either haplotype lacks counts as a difference.
UNKNOWN = 0.2
# Haplotypes with a gap that are compared with all others at once.
GAPS_AT_ONCE = 1_000


def markers_with_gaps(lines: DataFrame, names: list[str]) -> DataFrame:
    """Distinct markers, numbered along each chromosome as ``i``, with the differing code rows of their lines.

    A marker's lines are few once equal ones are one; the first line of the first file comes first.
    """
    first = F.min(F.struct("file_name", "line_no")).alias("first")
    rows = marker_codes(lines, names, other=OTHER).groupBy(*MARKER, "codes").agg(first)
    markers = rows.groupBy(*MARKER).agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("rows"))
    return dense_index(markers.select(*MARKER, F.col("rows.codes").alias("variants")), ["pos"], index_col="i",
                       group_by=["chrom"], tie_break=["ref", "alt"])


def _codes(variants: pd.Series) -> np.ndarray:
    """Codes by marker and haplotype: of each marker's lines the first that has one."""
    out = []
    for lines in variants:
        codes = np.frombuffer(lines[0], dtype=np.uint8)
        for line in lines[1:]:
            codes = np.where(codes == 0, np.frombuffer(line, dtype=np.uint8), codes)
        out.append(codes)
    return np.stack(out)


def fill_gaps(codes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """``codes[rows]`` with every 0 replaced by 1 or 2, unless no haplotype has such a code at the marker."""
    ref, alt = (codes == 1).astype(np.float32), (codes == 2).astype(np.float32)
    known = ref + alt
    filled = codes[rows]
    for out, m in zip(filled, rows):
        gaps, votes = np.flatnonzero(codes[m] == 0), known[m] > 0
        if not votes.any():
            continue
        near = slice(max(0, m - window), m + window + 1)
        weight = (window + 1 - np.abs(np.arange(len(codes))[near] - m)).astype(np.float32)[:, None]
        others = [x[near][:, votes] for x in (ref, alt, known)]
        for at in range(0, len(gaps), GAPS_AT_ONCE):
            part = gaps[at:at + GAPS_AT_ONCE]
            own_ref, own_alt, own_known = ((x[near][:, part] * weight).T for x in (ref, alt, known))
            apart = own_ref @ others[1] + own_alt @ others[0] + UNKNOWN * (weight.sum() - own_known @ others[2])
            apart = 2 / (window + 1) * apart.astype(np.float64)
            trust = np.exp(apart.min(axis=1, keepdims=True) - apart)
            out[part] = np.where(2 * trust[:, codes[m, votes] == 2].sum(axis=1) > trust.sum(axis=1), 2, 1)
    return filled


def _blocks(markers: DataFrame, window: int, block: int):
    """Markers grouped by chromosome and block, with copies of the markers within ``window`` of each block."""
    if window > block:
        raise ValueError("a block must hold at least one window")
    own, place = F.floor(F.col("i") / block), F.col("i") % block
    copies = F.array_compact(F.array(own, F.when(place < window, own - 1), F.when(place >= block - window, own + 1)))
    return markers.withColumn("block", F.explode(copies)).groupBy("chrom", "block")


def complete_calls(markers: DataFrame, window: int = 40, block: int = 500) -> DataFrame:
    """Markers with their ``codes`` and the same codes after filling the gaps, ``filled``; also ``i`` and ``block``."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i", ignore_index=True)
        own = np.flatnonzero(rows["i"] // block == key[1])
        codes = _codes(rows["variants"])
        filled = fill_gaps(codes, own, window)
        return rows.loc[own, [*MARKER, "i", "block"]].assign(
            codes=[c.tobytes() for c in codes[own]], filled=[c.tobytes() for c in filled])

    return _blocks(markers, window, block).applyInPandas(
        run, "chrom string, pos long, ref string, alt string, i long, block long, codes binary, filled binary")


def imputed_calls(completed: DataFrame, names: list[str]) -> DataFrame:
    """One row per filled gap: ``sample_id, phase, chrom, pos, ref, alt, code``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = np.array(names, dtype=object)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at:at + 100]
                before, after = (np.stack([np.frombuffer(c, dtype=np.uint8) for c in part[x]]) for x in ("codes", "filled"))
                row, place = np.nonzero((before == 0) & (after > 0))
                yield part[MARKER].iloc[row].assign(sample_id=samples[place // 2], phase=place % 2, code=after[row, place])[
                    ["sample_id", "phase", *MARKER, "code"]]

    return completed.select(*MARKER, "codes", "filled").mapInPandas(
        run, "sample_id string, phase int, chrom string, pos long, ref string, alt string, code int")


def hidden_call_accuracy(markers: DataFrame, hide: float = 0.02, least_share: float = 0.05, window: int = 40,
                         block: int = 500) -> DataFrame:
    """How many known codes come back right when a share ``hide`` of all calls is hidden: ``n_hidden, n_right, share``.

    Counted at markers whose rarer code makes at least ``least_share`` of codes 1 and 2.  A marker's
    own name decides which of its calls are hidden, so every run hides the same ones.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i", ignore_index=True)
        codes = _codes(rows["variants"])
        seeds = [zlib.crc32("\t".join(map(str, marker)).encode()) for marker in rows[MARKER].itertuples(index=False)]
        hidden = np.repeat(np.stack([np.random.default_rng(s).random(codes.shape[1] // 2) < hide for s in seeds]), 2, axis=1)
        n_ref, n_alt = (codes == 1).sum(axis=1), (codes == 2).sum(axis=1)
        common = np.minimum(n_ref, n_alt) >= least_share * np.maximum(n_ref + n_alt, 1)
        own = np.flatnonzero((rows["i"] // block == key[1]) & common)
        filled = fill_gaps(np.where(hidden, 0, codes).astype(np.uint8), own, window)
        asked = hidden[own] & np.isin(codes[own], (1, 2))
        return pd.DataFrame({"n_hidden": [asked.sum()], "n_right": [(asked & (filled == codes[own])).sum()]})

    return _blocks(markers, window, block).applyInPandas(run, "n_hidden long, n_right long").agg(
        F.sum("n_hidden").alias("n_hidden"), F.sum("n_right").alias("n_right"),
        F.try_divide(F.sum("n_right"), F.sum("n_hidden")).alias("share"))


def completed_haplotypes(completed: DataFrame) -> DataFrame:
    """Haplotype lines per chromosome: ``chrom, hap_id, line``; sample s in order of names has ids 2s and 2s + 1."""
    def turn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.stack([np.frombuffer(c, dtype=np.uint8) for c in rows.sort_values("i")["filled"]], axis=1)
        text = np.full((codes.shape[0], 2 * codes.shape[1]), ord(" "), dtype=np.uint8)
        text[:, ::2] = np.where(codes == OTHER, 0, codes) + ord("0")
        return pd.DataFrame({"chrom": key[0], "hap_id": np.arange(len(text)), "block": key[1],
                             "codes": [t.tobytes().decode() for t in text]})

    parts = completed.select("chrom", "block", "i", "filled").groupBy("chrom", "block").applyInPandas(
        turn, "chrom string, hap_id long, block long, codes string")
    ordered = F.array_sort(F.collect_list(F.struct("block", "codes")))
    return parts.groupBy("chrom", "hap_id").agg(ordered.alias("parts")).select(
        "chrom", "hap_id", F.concat(F.col("hap_id").cast("string"), F.lit(" "),
                                    F.array_join("parts.codes", "")).alias("line"))
