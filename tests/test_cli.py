"""Command-line jobs write the files they promise."""

from __future__ import annotations

import glob
import os

from hapflow import cli
from hapflow.operators.haplotypes import vcf_snp_map
from hapflow.plans import cohorts, haplotypes
from hapflow.sources.vcf import read_vcf_lines
from tests.conftest import tables_dir


def _lines(folder: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_cohort_index_files(spark, scratch):
    d = tables_dir("sf0.001")
    cli.main(["cohort-index-files", "--sample-sheet", f"{d}/sample_sheet.parquet",
              "--cohort-files", f"{d}/cohort_files.parquet", "--out", scratch])
    want = {}
    for r in cohorts.cohort_index_files_job(spark, d).collect():
        want.setdefault(r.cohort, []).append(r.sample_index)
    for cohort, idx in want.items():
        files = glob.glob(os.path.join(scratch, f"cohort={cohort}", "part-*"))
        assert len(files) == 1
        assert _lines(os.path.join(scratch, f"cohort={cohort}")) == [str(i) for i in sorted(idx)]


def test_haplotype_files_round_trip(spark, scratch):
    d = tables_dir("sf0.001")
    cli.main(["vcf-to-haplotype-files", "--vcf-lines", f"{d}/vcf_lines.parquet",
              "--sample-sheet", f"{d}/sample_sheet.parquet",
              "--cohort-files", f"{d}/cohort_files.parquet", "--chrom", "1", "--out", scratch])
    snp_map = _lines(os.path.join(scratch, "snp_map"))
    assert snp_map and all(line.startswith(f"F1_{i} 1 ") and line.endswith(" 0 0")
                           for i, line in enumerate(snp_map))
    panel = haplotypes.haplotype_panel_job(spark, d).filter("chrom = '1'").collect()
    codes = {}
    for r in panel:
        codes.setdefault((r.cohort, r.hap_id), []).append((r.snp_index, r.code))
    for cohort in {c for c, _ in codes}:
        lines = _lines(os.path.join(scratch, "haplotypes", f"cohort={cohort}"))
        hap_ids = sorted(h for c, h in codes if c == cohort)
        assert [int(line.split(" ")[0]) for line in lines] == hap_ids
        for line in lines:
            hap_id, *rest = line.split(" ")
            assert rest[-1] == ""
            got = [int(x) for x in rest[:-1]]
            assert len(got) == len(snp_map)
            assert got == [c for _, c in sorted(codes[(cohort, int(hap_id))])]


def test_validate_and_calls_table(spark, scratch):
    d = tables_dir("odd")
    cli.main(["validate-vcf", "--vcf-lines", f"{d}/vcf_lines.parquet", "--out", scratch])
    sites = spark.read.parquet(f"{scratch}/sites").count()
    bad = spark.read.parquet(f"{scratch}/quarantine")
    data = spark.read.parquet(f"{d}/vcf_lines.parquet").filter("NOT startswith(value, '#')").count()
    assert sites + bad.count() == data and bad.filter("reason IS NULL").count() == 0
    cli.main(["vcf-to-calls-table", "--vcf-lines", f"{d}/vcf_lines.parquet", "--out", scratch])
    assert glob.glob(os.path.join(scratch, "calls", "chrom_short=*"))


def test_exported_files_read_back(spark, scratch):
    from pyspark.sql import functions as F

    from hapflow.operators.haplotypes import read_haplotype_panel
    from hapflow.sources.samples import scan_cohort_index_list

    d = tables_dir("sf0.001")
    cli.main(["vcf-to-haplotype-files", "--vcf-lines", f"{d}/vcf_lines.parquet",
              "--sample-sheet", f"{d}/sample_sheet.parquet",
              "--cohort-files", f"{d}/cohort_files.parquet", "--chrom", "1", "--out", scratch])
    want = haplotypes.haplotype_panel_job(spark, d).filter("chrom = '1'")
    for cohort in [r.cohort for r in want.select("cohort").distinct().collect()]:
        got = read_haplotype_panel(spark, f"{scratch}/haplotypes/cohort={cohort}",
                                   f"{scratch}/snp_map", cohort, "1")
        expect = want.filter(F.col("cohort") == cohort).select(
            "cohort", "hap_id", "chrom", "pos", "code")
        got = got.select("cohort", "hap_id", "chrom", "pos", "code")
        assert got.count() == expect.count() > 0
        assert got.exceptAll(expect).count() == 0

    idx_dir = os.path.join(scratch, "idx")
    cli.main(["cohort-index-files", "--sample-sheet", f"{d}/sample_sheet.parquet",
              "--cohort-files", f"{d}/cohort_files.parquet", "--out", idx_dir])
    lines = spark.read.text(idx_dir)
    back = scan_cohort_index_list(lines)
    expect = cohorts.cohort_index_files_job(spark, d).select("cohort", "sample_index")
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_count_load_and_regression_jobs(spark, scratch, capsys):
    import json

    d = tables_dir("odd")
    cli.main(["count-genotype-records", "--genotypes", f"{d}/genotypes.parquet", "--out", scratch])
    cli.main(["load-genotypes", "--genotypes", f"{d}/genotypes.parquet", "--out", scratch])
    cli.main(["count-lines-containing", "--input", f"{d}/vcf_lines.parquet", "--out", scratch])
    cli.main(["people-regression", "--people", f"{d}/people.parquet", "--out", scratch])
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()
               if line.startswith("{")]
    total = spark.read.parquet(f"{d}/genotypes.parquet").count()
    assert reports[0] == {"n": total}
    assert reports[1]["valid"] + reports[1]["invalid"] == total and reports[1]["invalid"] > 0
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.filter("reason IS NULL").count() == 0
    assert set(reports[2]) == {"a", "b"}
    people = spark.read.parquet(f"{d}/people.parquet").count()
    assert reports[3]["n_train"] + reports[3]["n_test"] == people and reports[3]["rmse"] > 0


def test_streaming_bins_job_writes_versions(spark, scratch):
    d = tables_dir("sf0.001")
    cli.main(["stream-het-bins", "--source", f"{d}/vcf_lines.parquet", "--out", scratch])
    versions = glob.glob(os.path.join(scratch, "bins", "v=*"))
    assert versions
    got = spark.read.parquet(sorted(versions)[-1]).orderBy("bin").collect()
    want = diversity_bins(spark, d)
    assert [(r.bin, r.n_sites) for r in got] == [(r.bin, r.n_sites) for r in want]


def diversity_bins(spark, d):
    from hapflow.plans import diversity

    return diversity.population_het_by_maf_bin_job(spark, d).orderBy("bin").collect()


def test_candidate_genes_and_population_structure(spark, scratch):
    d = tables_dir("odd")
    cli.main(["candidate-genes", "--vcf-lines", f"{d}/vcf_lines.parquet", "--sample-sheet", f"{d}/sample_sheet.parquet",
              "--cohort-files", f"{d}/cohort_files.parquet", "--annotations", f"{d}/site_annotations.parquet",
              "--cohorts", "moruli", "kessa", "--out", scratch])
    scores = [r.top_score for r in spark.read.parquet(f"{scratch}/genes").collect()]
    assert scores and scores == sorted(scores, reverse=True)
    cli.main(["population-structure", "--vcf-lines", f"{d}/vcf_lines.parquet", "--out", scratch])
    assert spark.read.parquet(f"{scratch}/components").select("component").distinct().count() == 4


def test_merged_vcfs_are_read_like_any_other(spark, scratch):
    # Made-up files: two of one sample, one without a sample and a line without a position.
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
    files = {"a.vcf": [head + "\ts2", "c1\t9\t.\tA\tC\t.\t.\tAF=0\tGT:DP\t0/1:7", "c1\tx\t.\tA\tC\t.\t.\t.\tGT\t0/1"],
             "b.vcf": [head + "\ts2", "c1\t9\t.\tA\tC\t.\t.\tAF=1\tGT\t1/1", "c2\t5\t.\tG\tT\t.\t.\t.\tGT"],
             "c.vcf": [head + "\ts1\t", "c1\t9\t.\tA\tC\t.\t.\t.\tGT\t1|10", "c1\t3\t.\tA\tC\t.\t.\t.\tGT\t0"],
             "d.vcf": [head, "c1\t9\t.\tA\tC\t.\t.\t.\tGT\t0/0"]}
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    cli.main(["merge-vcfs", "--sample-vcf", f"{scratch}/in", "--out", f"{scratch}/out"])
    fixed = ".\t.\t"
    assert _lines(f"{scratch}/out/vcf/chrom=c1") == [
        "##fileformat=VCFv4.2", head + "\ts1\ts2",
        f"c1\t3\t.\tA\tC\t{fixed}AF=0.0\tGT\t0\t./.", f"c1\t9\t.\tA\tC\t{fixed}AF=0.75\tGT:DP\t1|10\t0/1:7"]
    assert _lines(f"{scratch}/out/vcf/chrom=c2")[2:] == [f"c2\t5\t.\tG\tT\t{fixed}AF=.\tGT\t./.\t./."]
    left_out = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((r.file_name[-5:], r.line_no, r.reason) for r in left_out) == [
        ("a.vcf", 3, "bad_pos"), ("d.vcf", 2, "no_sample")]
    merged = read_vcf_lines(spark, [f"{scratch}/out/vcf/chrom=c1", f"{scratch}/out/vcf/chrom=c2"])
    assert [(r.chrom, r.pos) for r in vcf_snp_map(merged).orderBy("snp_index").collect()] == [("c1", 3), ("c1", 9), ("c2", 5)]
