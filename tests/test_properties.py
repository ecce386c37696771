"""Plan checks and properties that hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hapflow.operators import heterozygosity as H
from hapflow.plans import cohorts, diversity, genotypes, haplotypes, regression, vcf
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

JOBS = [diversity.population_het_by_maf_bin_job, diversity.fws_per_sample_job,
        vcf.vcf_to_calls_table_job, vcf.validate_vcf_lines_job,
        cohorts.select_cohort_genotypes_job, genotypes.genotypes_to_haplotypes_job,
        haplotypes.vcf_snp_map_job, haplotypes.haplotype_panel_job,
        regression.people_regression_rmse_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vcf_scan_reads_only_needed_columns(spark):
    plan = _plan(diversity.population_het_by_maf_bin_job(spark, tables_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<file_name:string,value:string>" in s for s in scans)
    assert all("StartsWith" in s for s in scans)


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables_dir("odd")
    lines = spark.read.parquet(f"{folder}/vcf_lines.parquet")
    a = H.fws_per_sample(lines).collect()
    b = H.fws_per_sample(lines.repartition(5, "value")).collect()
    key = lambda r: r.sample_id
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x.sample_id == y.sample_id and x.n_bins == y.n_bins
        assert x.fws == pytest.approx(y.fws, rel=1e-12, abs=1e-12)
    n1 = vcf.scan_text_lines_job(spark, folder).orderBy("line_index").collect()
    shuffled = lines.repartition(7).sortWithinPartitions(F.rand(3))
    from hapflow.sources.vcf import number_lines
    n2 = number_lines(shuffled).orderBy("line_index").select(
        "file_name", "line_no", "line_index", "value").collect()
    assert n1 == n2


def _vcf_lines(spark, sample_cells):
    # Made-up VCF lines for the test: two samples, read counts chosen per site.
    header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tclonal\tmixed"
    rows = [(1, "t.vcf", 1, header)]
    for i, (af, clonal, mixed) in enumerate(sample_cells, start=2):
        rows.append((i, "t.vcf", i, "\t".join(
            ["Chr_01_v1", str(100 * i), ".", "A", "G", "50", "PASS", f"AF={af}",
             "GT:GQ:RFW:RRV:AFW:ARV", clonal, mixed])))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_fws_is_one_for_clonal_and_zero_for_population_like(spark):
    sites = []
    for af in [0.1, 0.2, 0.3, 0.4, 0.5]:
        ref = round(100 * (1 - af))
        alt = 100 - ref
        sites.append((af, "0/0:50:60:40:0:0", f"0/1:50:{ref}:0:{alt}:0"))
    out = {r.sample_id: r for r in H.fws_per_sample(_vcf_lines(spark, sites)).collect()}
    assert out["clonal"].fws == pytest.approx(1.0)
    assert out["mixed"].fws == pytest.approx(0.0, abs=1e-9)
