"""Nearly independent markers, and the ancestry of samples that they show."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.marker_codes import MARKER, doses, first_lines
from hapflow.operators.numbering import dense_index
from hapflow.operators.persist import checkpointed


def linked_before(dose: np.ndarray, window: int, limit: Fraction) -> list[list[int]]:
    """For each row, how far back the rows are, up to ``window``, whose squared correlation with it exceeds ``limit``.

    Only columns without a missing dose (-1) in both rows count.  The comparison is in whole numbers.
    """
    near: list[list[int]] = [[] for _ in dose]
    for back in range(1, min(window, len(dose) - 1) + 1):
        x, y = dose[back:], dose[:-back]
        both = (x >= 0) & (y >= 0)
        x, y = x * both, y * both
        n, sx, sy, sxx, syy, sxy = (v.sum(axis=1).astype(object) for v in (both, x, y, x * x, y * y, x * y))
        shared, spread = n * sxy - sx * sy, (n * sxx - sx * sx) * (n * syy - sy * sy)
        for i in np.flatnonzero(limit.denominator * shared * shared > limit.numerator * spread):
            near[i + back].append(back)
    return near


def prune_linked(markers: DataFrame, min_share: str = "0.05", max_r2: str = "0.2", window: int = 50,
                 block: int = 500) -> DataFrame:
    """Markers that are not correlated with an earlier one that stays.

    Candidates are markers whose rarer code makes at least ``min_share`` of the called haplotypes.
    In order of position, one stays if its r2 with every kept marker among the ``window`` candidates before
    it is at most ``max_r2``.  Correlations are computed in blocks that overlap by a window; what stays
    is then decided along each chromosome from the few links found, so the blocks do not show in the result.
    Columns: ``chrom, pos, ref, alt, n_called, alt_freq, codes``.
    """
    share, limit = Fraction(min_share), Fraction(max_r2)
    called = F.col("n_ref") + F.col("n_alt")
    common = first_lines(markers).filter((called > 0) & (F.least("n_ref", "n_alt") * share.denominator
                                                         >= called * share.numerator))
    candidates = checkpointed(dense_index(common, ["pos"], index_col="i", group_by=["chrom"], tie_break=["ref", "alt"]))
    own = F.floor(F.col("i") / block)
    copies = F.when(F.col("i") % block >= block - window, F.array(own, own + 1)).otherwise(F.array(own))
    if window > block:
        raise ValueError("a block must hold at least one window")

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        found = pd.DataFrame({"chrom": key[0], "i": rows["i"], "near": linked_before(doses(rows["codes"]), window, limit)})
        return found[found["i"] // block == key[1]]

    linked = (candidates.select("chrom", "i", "codes", F.explode(copies).alias("block")).groupBy("chrom", "block")
              .applyInPandas(links, "chrom string, i long, near array<int>"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chrom, kept = None, deque()
        for batch in batches:
            stays = []
            for name, i, near in zip(batch["chrom"], batch["i"], batch["near"]):
                if name != chrom:
                    chrom, kept = name, deque(maxlen=window)
                stays.append(not any(i - back in kept for back in near))
                if stays[-1]:
                    kept.append(i)
            yield batch.loc[stays, ["chrom", "i"]]

    chosen = linked.repartition("chrom").sortWithinPartitions("chrom", "i").mapInPandas(choose, "chrom string, i long")
    return candidates.join(chosen, ["chrom", "i"]).select(
        *MARKER, called.alias("n_called"), (F.col("n_alt") / called).alias("alt_freq"), "codes")


def standardised(codes: pd.Series) -> np.ndarray:
    """Doses by marker and sample with mean 0 and the variance expected from the allele frequency.

    A missing dose becomes 0; markers without both alleles are left out.
    """
    dose = doses(codes)
    known = dose >= 0
    n, total = known.sum(axis=1), (dose * known).sum(axis=1)
    varies = (total > 0) & (total < 2 * n)
    dose, known, p = dose[varies], known[varies], (total[varies] / (2 * n[varies]))[:, None]
    return np.where(known, (dose - 2 * p) / np.sqrt(2 * p * (1 - p)), 0)


def relationship_product(markers: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, float, int]:
    """``Z' Z vectors`` for the standardised doses Z, the sum of their squares and the number of markers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vectors.size + 2)
        for batch in batches:
            z = standardised(batch["codes"])
            total += np.append((z.T @ (z @ vectors)).ravel(), [(z * z).sum(), len(z)])
        yield pd.DataFrame({"i": np.arange(len(total)), "value": total})

    sums = markers.select("codes").mapInPandas(run, "i long, value double").groupBy("i").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in sorted(sums.collect(), key=lambda r: r["i"])])
    return (values[:-2].reshape(vectors.shape), values[-2], int(values[-1])) if len(values) else (0 * vectors, 0.0, 0)


def sample_components(markers: DataFrame, n_samples: int, components: int = 4, extra: int = 4,
                      seed: int = 7, precision: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Principal components of the samples and their shares of the variance, by randomised subspaces.

    A few random vectors are multiplied with the relationship of all samples again and again, a pass
    over the markers each time, and all products are kept as a basis.  The matrix of all pairs of samples
    is never formed.  It ends once the components are exact, at the latest when the basis is complete.
    """
    rng = np.random.default_rng(seed)
    basis, images = np.zeros((n_samples, 0)), np.zeros((n_samples, 0))
    block = np.linalg.qr(rng.standard_normal((n_samples, min(components + extra, n_samples))))[0]
    while True:
        image, energy, _ = relationship_product(markers, block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found = basis @ turns[:, :components]
        left = np.linalg.norm(images @ turns[:, :components] - found * values[:components], axis=0)
        gaps = np.append(-np.diff(values[:components + 1]), np.inf)[:components]
        gaps = np.minimum(gaps, np.append(np.inf, gaps[:-1]))[:len(left)]
        for _ in range(2):
            image = image - basis @ (basis.T @ image)
        block, sizes, _ = np.linalg.svd(image, full_matrices=False)
        block = block[:, sizes > 1e-12 * max(energy, 1)][:, :n_samples - basis.shape[1]]
        if not block.shape[1] or np.all(left <= precision * gaps):
            break
    there = values[:components] > 1e-12 * max(energy, 1e-300)
    found = found[:, there]
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    return found * signs, values[:components][there] / energy if energy else values[:0]
