"""Raw VCF text files read into numbered lines, whatever the file splits."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hapflow.plans import diversity as D
from hapflow.sources.vcf import read_vcf_lines
from tests.conftest import tables_dir


def _write_text_files(folder: str, scratch: str) -> list[str]:
    table = pq.read_table(os.path.join(folder, "vcf_lines.parquet")).to_pandas()
    paths = []
    for name, rows in table.groupby("file_name"):
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            for value in rows.sort_values("line_no").value:
                fh.write(value + "\n")
        paths.append(path)
    return paths


def test_text_lines_keep_file_order_across_splits(spark, scratch):
    folder = tables_dir("sf0.01")
    paths = _write_text_files(folder, scratch)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        lines = read_vcf_lines(spark, paths)
        assert lines.rdd.getNumPartitions() > 2
        got = lines.select(F.element_at(F.split("file_name", "/"), -1).alias("file_name"), "line_no", "value")
        want = spark.read.parquet(os.path.join(folder, "vcf_lines.parquet")).select(
            "file_name", "line_no", "value")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
        assert lines.select("line_id").distinct().count() == want.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_jobs_agree_on_text_and_table_input(spark, scratch):
    from hapflow.operators.heterozygosity import population_het_by_maf_bin

    folder = tables_dir("sf0.001")
    paths = _write_text_files(folder, scratch)
    from_text = population_het_by_maf_bin(read_vcf_lines(spark, paths))
    from_table = D.population_het_by_maf_bin_job(spark, folder)
    # Sums of floats depend on the order of the rows in their last digits.
    rows = [sorted((r.bin, r.n_sites, round(r.mean_het, 12)) for r in df.collect())
            for df in (from_text, from_table)]
    assert rows[0] == rows[1]


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch):
    # Made-up single-line files: same name and position, different samples.
    from hapflow.sources.vcf import scan_vcf_sample_columns

    for folder, sample in (("x", "alice"), ("y", "bob")):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "calls.vcf"), "w") as fh:
            fh.write(f"#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t{sample}\n")
            fh.write("Pfk3_07_v2\t10\t.\tA\tC\t.\t.\tAF=0.5\tGT\t0/1\n")
    lines = read_vcf_lines(spark, [f"{scratch}/x/calls.vcf", f"{scratch}/y/calls.vcf"])
    assert {r.sample_id for r in scan_vcf_sample_columns(lines).collect()} == {"alice", "bob"}
