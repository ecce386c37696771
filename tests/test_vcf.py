"""VCF scanning, validation and reshaping jobs against their reference SQL."""

from __future__ import annotations

import pytest

from hapflow.plans import vcf as J
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_dir

CASES = [
    (J.scan_text_lines_job, J.SCAN_TEXT_LINES_SQL),
    (J.scan_vcf_sites_job, J.SCAN_VCF_SITES_SQL),
    (J.scan_vcf_sample_columns_job, J.SCAN_VCF_SAMPLE_COLUMNS_SQL),
    (J.split_samples_at_index_job, J.SPLIT_SAMPLES_AT_INDEX_SQL),
    (J.validate_vcf_lines_job, J.VALIDATE_VCF_LINES_SQL),
    (J.filter_snp_sites_job, J.FILTER_SNP_SITES_SQL),
    (J.filter_snp_sites_compat_job, J.FILTER_SNP_SITES_COMPAT_SQL),
    (J.normalize_chromosome_names_job, J.NORMALIZE_CHROMOSOME_NAMES_SQL),
    (J.explode_vcf_calls_job, J.EXPLODE_VCF_CALLS_SQL),
    (J.vcf_to_calls_table_job, J.VCF_TO_CALLS_TABLE_SQL),
    (J.count_lines_containing_job, J.COUNT_LINES_CONTAINING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_sites_within_error(spark, scale):
    folder = tables_dir(scale)
    got = {r.contig: r.n_positions_approx
           for r in J.approx_distinct_sites_per_contig_job(spark, folder).collect()}
    _, exact = duckdb_rows(J.DISTINCT_SITES_PER_CONTIG_EXACT_SQL, folder)
    assert set(got) == {c for c, _ in exact}
    for contig, n in exact:
        bound = 0.05 if n >= 1000 else 0.1
        assert abs(got[contig] - n) <= bound * n, (contig, got[contig], n)


def test_approx_maf_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    rows = J.approx_maf_quantiles_per_contig_job(spark, folder).collect()
    _, mafs = duckdb_rows(
        "WITH " + __import__("hapflow.plans.sql_fragments", fromlist=["x"]).DISTINCT_SITES_CTE
        + " SELECT split_part(value, chr(9), 1) AS contig, maf FROM sites WHERE maf IS NOT NULL",
        folder)
    by_contig: dict[str, list[float]] = {}
    for c, m in mafs:
        by_contig.setdefault(c, []).append(m)
    assert {r.contig for r in rows} == set(by_contig)
    for r in rows:
        values = sorted(by_contig[r.contig])
        n = len(values)
        lo = sum(v < r.maf_q for v in values)
        hi = sum(v <= r.maf_q for v in values)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, lo, hi, n)
