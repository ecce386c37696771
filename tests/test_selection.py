"""Selection scan (EHH, EHHS, iHH, iES, Rsb): a worked example and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hapflow.plans import haplotypes as Hp
from tests.conftest import tables_dir

# Made-up example: five markers, six haplotypes per cohort, one digit per marker.
POSITIONS = [100, 200, 400, 700, 1100]
HAPLOTYPES = {
    "pop1": ["11111", "11111", "11112", "21211", "22211", "22222"],
    "pop2": ["11111", "12121", "21112", "12212", "21221", "22222"],
}


def _panel(spark, haplotypes=HAPLOTYPES, positions=POSITIONS):
    rows = [(cohort, hap_id, "7", positions[i], i, int(code))
            for cohort, haps in haplotypes.items()
            for hap_id, h in enumerate(haps) for i, code in enumerate(h)]
    return spark.createDataFrame(rows, "cohort string, hap_id long, chrom string, pos long, "
                                       "snp_index long, code int")


def _brute_hom(codes_by_hap, lo, hi):
    spans = [tuple(c[lo:hi + 1]) for c in codes_by_hap]
    spans = [s for s in spans if 0 not in s]
    n = len(spans)
    if n < 2:
        return n, None
    sizes = {}
    for s in spans:
        sizes[s] = sizes.get(s, 0) + 1
    return n, sum(k * (k - 1) for k in sizes.values()) / (n * (n - 1))


def _brute_ies(haps, positions, s, limit=0.05):
    _, hom0 = _brute_hom(haps, s, s)
    area, truncated = 0.0, False
    for step in (1, -1):
        last, t = 1.0, s + step
        while 0 <= t < len(positions):
            _, hom = _brute_hom(haps, min(s, t), max(s, t))
            if hom is None:
                break
            area += (last + hom / hom0) / 2 * abs(positions[t] - positions[t - step])
            last = hom / hom0
            if last < limit:
                break
            t += step
        truncated |= not (0 <= t < len(positions)) or hom is None
    return area, truncated


def test_scans_read_the_lines_once(spark):
    plan = Hp.ehhs_decay_profile_job(spark, tables_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "genotypes" not in plan and "FileScan" not in plan


def test_scans_move_columns_and_not_single_codes(spark):
    plan = Hp.ehh_decay_by_allele_job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "codes" in plan and "hap_id" not in plan
