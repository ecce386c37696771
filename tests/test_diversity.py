"""Frequency, heterozygosity and Fws jobs against their reference SQL."""

from __future__ import annotations

import pytest

from hapflow.plans import diversity as D
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    (D.site_allele_frequency_job, D.SITE_ALLELE_FREQUENCY_SQL),
    (D.site_allele_frequency_compat_job, D.SITE_ALLELE_FREQUENCY_COMPAT_SQL),
    (D.population_het_by_maf_bin_job, D.POPULATION_HET_BY_MAF_BIN_SQL),
    (D.population_het_by_maf_bin_compat_job, D.POPULATION_HET_BY_MAF_BIN_COMPAT_SQL),
    (D.het_bin_series_union_job, D.HET_BIN_SERIES_UNION_SQL),
    (D.fws_file_pair_compat_job, D.FWS_FILE_PAIR_COMPAT_SQL),
    (D.read_depth_maf_job, D.READ_DEPTH_MAF_SQL),
    (D.depth_het_by_bin_job, D.DEPTH_HET_BY_BIN_SQL),
    (D.sample_het_by_population_bin_job, D.SAMPLE_HET_BY_POPULATION_BIN_SQL),
    (D.sample_het_bin_pairs_job, D.SAMPLE_HET_BIN_PAIRS_SQL),
    (D.fws_per_sample_job, D.FWS_PER_SAMPLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0


def test_gradient_descent_fws_matches_loop(spark):
    import numpy as np

    folder = tables_dir("sf0.001")
    got = {r.sample_id: r for r in D.fws_fit_gradient_descent_job(spark, folder).collect()}
    pairs = D.sample_het_bin_pairs_job(spark, folder).toPandas()
    assert got
    for sample, g in pairs.groupby("sample_id"):
        x, y = g.h_pop.to_numpy(), g.h_sample.to_numpy()
        w = 0.0
        for i in range(1, 101):
            w -= 1.0 / np.sqrt(i) * float(np.mean((w * x - y) * x))
        assert got[sample].weight == pytest.approx(w, rel=1e-9, abs=1e-12)
        assert got[sample].fws == pytest.approx(1 - w, rel=1e-9, abs=1e-12)


def test_fws_from_a_sample_file_and_a_population_file(spark):
    # Made-up lines: one sample, two population sites, the second repeated with another ALT.
    from hapflow.operators.heterozygosity import fws_by_sample_file

    def lines(name, rows):
        head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"
        values = [head] + [f"c1\t{pos}\t.\tA\t{alt}\t.\t.\tAF={af}\tGT\t0/1" for pos, alt, af in rows]
        return spark.createDataFrame([(i, name, i, v) for i, v in enumerate(values)],
                                     "line_id long, file_name string, line_no long, value string")

    own = lines("S1.vcf", [(1, "C", 0.9), (2, "C", 0.5), (9, "C", 0.5)])
    population = lines("all.vcf", [(1, "C", 0.22), (2, "C", 0.41), (2, "G", 0.43)])
    het = lambda p: 1 - (p * p + (1 - p) ** 2)
    x = [het(0.22), (het(0.41) + het(0.43)) / 2]
    y = [het(0.9), het(0.5)]
    slope = sum(a * b for a, b in zip(x, y)) / sum(a * a for a in x)
    (row,) = fws_by_sample_file(own, population).collect()
    assert (row.sample_id, row.n_sites, row.n_bins) == ("S1", 3, 2)
    assert abs(row.slope - slope) < 1e-9 and abs(row.fws - 1 + slope) < 1e-9
