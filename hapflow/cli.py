"""Command-line entry points: ``python -m hapflow.cli <job> --option value ...``.

Every job takes its input paths, parameters and an output folder.  Inputs
are Parquet tables; VCF lines may also be raw VCF text files (numbered in file
order on read).  Run ``python -m hapflow.cli --help`` for the list of jobs.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.operators import calls as C
from hapflow.operators import genes as G
from hapflow.operators import haplotypes as Hp
from hapflow.operators import heterozygosity as H
from hapflow.operators import records as R
from hapflow.operators import regression as M
from hapflow.operators.conform import conform_table
from hapflow.operators.haplotypes import read_haplotype_panel
from hapflow.operators.homozygosity import rsb, scan_ies
from hapflow.operators.persist import checkpointed
from hapflow.plans.comparison import write_clone_groups
from hapflow.plans.imputation import write_completed_haplotypes
from hapflow.plans.merging import write_merged_vcfs
from hapflow.plans.population import population_structure as components
from hapflow.plans.selection import scan_through_files
from hapflow.session import build_session
from hapflow.sources import samples as Sm
from hapflow.sources.genotypes import load_genotypes_validated, read_genotypes
from hapflow.sources.sinks import (write_keyed_table, write_ordered_text,
                                   write_partitioned_table, write_text_per_group)
from hapflow.sources.vcf import read_vcf_lines, scan_vcf_sites, validate_vcf_lines
from hapflow.streaming import jobs as S


def _members(spark: SparkSession, sheet: str, cohort_files: str) -> DataFrame:
    samples = Sm.scan_sample_metadata(spark.read.parquet(sheet))
    return Sm.resolve_cohort_indices(samples, Sm.scan_cohort_csv(spark.read.parquet(cohort_files)))


def _report(**counts) -> None:
    print(json.dumps(counts))


def population_het_bins(spark, a):
    """Mean population heterozygosity per MAF bin -> <out>/bins (Parquet)."""
    bins = H.population_het_by_maf_bin(read_vcf_lines(spark, a.vcf_lines))
    write_keyed_table(bins, ["bin"], f"{a.out}/bins")


def fws(spark, a):
    """Fws per sample -> <out>/fws (Parquet)."""
    table = H.fws_per_sample(read_vcf_lines(spark, a.vcf_lines))
    write_keyed_table(table, ["sample_id"], f"{a.out}/fws")


def fws_by_sample_file(spark, a):
    """Fws of samples with VCFs of their own against a population VCF -> <out>/fws."""
    table = H.fws_by_sample_file(read_vcf_lines(spark, a.sample_vcf), read_vcf_lines(spark, a.vcf_lines))
    write_keyed_table(table, ["sample_id"], f"{a.out}/fws")


def selection_scan(spark, a):
    """Rsb between two named cohorts, from exported haplotype files -> <out>/rsb."""
    first, second = a.cohorts
    panel = read_haplotype_panel(spark, a.haplotypes[0], a.snp_map, first, a.chrom).unionByName(
        read_haplotype_panel(spark, a.haplotypes[1], a.snp_map, second, a.chrom))
    table = rsb(scan_ies(checkpointed(panel)), first, second)
    write_keyed_table(table, ["snp_index"], f"{a.out}/rsb")


def candidate_genes(spark, a):
    """Scan two named cohorts through haplotype files; genes with the strongest signals first -> <out>/genes."""
    first, second = a.cohorts
    scan = checkpointed(scan_through_files(read_vcf_lines(spark, a.vcf_lines),
                                           _members(spark, a.sample_sheet, a.cohort_files), first, second, a.out))
    write_keyed_table(scan, ["chrom", "snp_index"], f"{a.out}/rsb")
    genes = G.candidate_genes(scan, G.gene_ranges(spark.read.parquet(a.annotations)))
    genes.orderBy(F.desc("top_score"), "chrom", "cds_start").write.mode("overwrite").parquet(f"{a.out}/genes")


def population_structure(spark, a):
    """Principal components of the samples -> <out>/components (Parquet)."""
    components(read_vcf_lines(spark, a.vcf_lines)).write.mode("overwrite").parquet(f"{a.out}/components")


def clone_groups(spark, a):
    """Samples of the same clone -> <out>/groups (Parquet); one of each group -> <out>/chosen (id list)."""
    groups = write_clone_groups(read_vcf_lines(spark, a.vcf_lines), f"{a.out}/chosen")
    groups.write.mode("overwrite").parquet(f"{a.out}/groups")


def impute_calls(spark, a):
    """Missing calls filled -> <out>/imputed (Parquet), <out>/haplotypes, <out>/snp_maps and <out>/accuracy."""
    imputed = write_completed_haplotypes(read_vcf_lines(spark, a.vcf_lines), a.out)
    write_keyed_table(imputed, ["chrom", "pos", "sample_id"], f"{a.out}/imputed")


def merge_vcfs(spark, a):
    """Single-sample VCFs merged into one VCF per chromosome -> <out>/vcf; lines left out -> <out>/quarantine."""
    _report(sites=write_merged_vcfs(read_vcf_lines(spark, a.sample_vcf), a.out).count())


def fws_file_pair(spark, a):
    """Fws with one VCF as sample and population file -> <out>/fws_file_pair."""
    table = H.fws_file_pair_compat(read_vcf_lines(spark, a.vcf_lines))
    table.write.mode("overwrite").parquet(f"{a.out}/fws_file_pair")


def cohort_index_files(spark, a):
    """One text file of ascending sample indices per cohort -> <out>/cohort=<c>/."""
    members = _members(spark, a.sample_sheet, a.cohort_files)
    text = members.select("cohort", "sample_index",
                          F.col("sample_index").cast("string").alias("text"))
    write_text_per_group(text, "text", ["cohort"], ["sample_index"], a.out)


def vcf_to_haplotype_files(spark, a):
    """Haplotype file per cohort and the marker map of one chromosome."""
    members = _members(spark, a.sample_sheet, a.cohort_files)
    haps, snp_map = Hp.vcf_to_haplotypes(read_vcf_lines(spark, a.vcf_lines), members, a.chrom)
    write_text_per_group(haps, "line", ["cohort"], ["hap_id"], f"{a.out}/haplotypes")
    write_ordered_text(snp_map, "line", ["marker_index"], f"{a.out}/snp_map")


def snp_map(spark, a):
    """Marker map of distinct SNP sites as ordered text -> <out>/snp_map."""
    write_ordered_text(Hp.vcf_snp_map(read_vcf_lines(spark, a.vcf_lines)), "line",
                       ["snp_index"], f"{a.out}/snp_map")


def genotype_snp_map(spark, a):
    """Marker map of genotype-record positions as ordered text -> <out>/snp_map."""
    encoded = R.encode_records(read_genotypes(spark, a.genotypes))
    write_ordered_text(R.genotype_snp_map(encoded), "line", ["snp_index"], f"{a.out}/snp_map")


def genotypes_to_haplotypes(spark, a):
    """Haplotype file per cohort and contig from genotype records."""
    encoded = R.encode_records(read_genotypes(spark, a.genotypes))
    members = Sm.scan_cohort_id_lists(spark.read.parquet(a.cohort_files))
    haps = R.genotypes_to_haplotypes(encoded, members).withColumn(
        "line", R.haplotype_line("hap_id", "codes"))
    write_text_per_group(haps, "line", ["cohort", "contig"], ["hap_id"], f"{a.out}/haplotypes")


def count_genotype_records(spark, a):
    """Number of genotype records as loaded -> printed and <out>/count."""
    df = spark.read.parquet(a.genotypes).agg(F.count(F.lit(1)).alias("n"))
    df.write.mode("overwrite").parquet(f"{a.out}/count")
    _report(n=spark.read.parquet(f"{a.out}/count").first()["n"])


def count_lines_containing(spark, a):
    """Lines containing each needle -> printed and <out>/counts."""
    df = C.count_lines_containing(read_vcf_lines(spark, a.input), a.needles)
    df.write.mode("overwrite").parquet(f"{a.out}/counts")
    _report(**{r.needle: r.n for r in spark.read.parquet(f"{a.out}/counts").collect()})


def people_regression(spark, a):
    """Features, ramp labels, split, fit and test RMSE -> printed and <out>/rmse."""
    df = M.regression_rmse(spark.read.parquet(a.people), seed=a.seed)
    df.write.mode("overwrite").parquet(f"{a.out}/rmse")
    r = spark.read.parquet(f"{a.out}/rmse").first()
    _report(n_train=r.n_train, n_test=r.n_test, rmse=r.rmse)


def vcf_to_calls_table(spark, a):
    """Long calls table partitioned by short chromosome name -> <out>/calls."""
    calls = C.vcf_to_calls_table(read_vcf_lines(spark, a.vcf_lines))
    write_partitioned_table(calls, ["chrom_short"], f"{a.out}/calls")


def validate_vcf(spark, a):
    """Valid lines as a site table and invalid ones with reasons in a quarantine."""
    lines = read_vcf_lines(spark, a.vcf_lines)
    checked = validate_vcf_lines(lines).persist()
    valid = checked.filter("valid").select("line_id", "file_name", "line_no", "value")
    write_keyed_table(scan_vcf_sites(valid), ["line_id"], f"{a.out}/sites")
    checked.filter("NOT valid").select("line_id", "file_name", "line_no", "reason", "value") \
        .write.mode("overwrite").parquet(f"{a.out}/quarantine")
    counts = checked.groupBy("valid").count().collect()
    _report(**{("valid" if r.valid else "invalid"): r["count"] for r in counts})


def load_genotypes(spark, a):
    """Schema-checked load: valid flat rows, quarantine and counts."""
    valid, quarantine = load_genotypes_validated(read_genotypes(spark, a.genotypes))
    valid.write.mode("overwrite").parquet(f"{a.out}/calls")
    quarantine.write.mode("overwrite").parquet(f"{a.out}/quarantine")
    _report(valid=spark.read.parquet(f"{a.out}/calls").count(),
            invalid=spark.read.parquet(f"{a.out}/quarantine").count())


def conform(spark, a):
    """Annotation rows conformed for a wide-column store, keyed by id."""
    df = conform_table(spark.read.parquet(a.annotations), a.key, nested=a.nested)
    write_keyed_table(df, ["id"], f"{a.out}/conformed")


def stream_het_bins(spark, a):
    """Streaming population bins; the latest bin table is under <out>/bins."""
    S.stream_population_het_by_maf_bin(spark, a.source, a.out, a.max_files)


def stream_calls(spark, a):
    """Streaming calls table under <out>/calls."""
    S.stream_vcf_to_calls_table(spark, a.source, a.out, a.max_files)


def stream_upsert_calls(spark, a):
    """Streaming deduplicated genotype calls under <out>/calls."""
    S.stream_genotype_upsert_calls(spark, a.source, a.out, a.max_files)


def annotations_store(spark, a):
    """Streaming annotation upsert store under <out>/store."""
    S.annotations_upsert_store(spark, a.source, a.out, a.max_files)


JOBS = {
    "population-het-bins": (population_het_bins, ["vcf_lines"]),
    "fws": (fws, ["vcf_lines"]),
    "fws-by-sample-file": (fws_by_sample_file, ["sample_vcf", "vcf_lines"]),
    "selection-scan": (selection_scan, ["haplotypes", "snp_map", "cohorts", "chrom"]),
    "candidate-genes": (candidate_genes, ["vcf_lines", "sample_sheet", "cohort_files", "annotations", "cohorts"]),
    "population-structure": (population_structure, ["vcf_lines"]),
    "clone-groups": (clone_groups, ["vcf_lines"]),
    "impute-calls": (impute_calls, ["vcf_lines"]),
    "merge-vcfs": (merge_vcfs, ["sample_vcf"]),
    "fws-file-pair": (fws_file_pair, ["vcf_lines"]),
    "cohort-index-files": (cohort_index_files, ["sample_sheet", "cohort_files"]),
    "vcf-to-haplotype-files": (vcf_to_haplotype_files,
                               ["vcf_lines", "sample_sheet", "cohort_files", "chrom"]),
    "snp-map": (snp_map, ["vcf_lines"]),
    "genotype-snp-map": (genotype_snp_map, ["genotypes"]),
    "genotypes-to-haplotypes": (genotypes_to_haplotypes, ["genotypes", "cohort_files"]),
    "count-genotype-records": (count_genotype_records, ["genotypes"]),
    "count-lines-containing": (count_lines_containing, ["input", "needles"]),
    "people-regression": (people_regression, ["people", "seed"]),
    "vcf-to-calls-table": (vcf_to_calls_table, ["vcf_lines"]),
    "validate-vcf": (validate_vcf, ["vcf_lines"]),
    "load-genotypes": (load_genotypes, ["genotypes"]),
    "conform": (conform, ["annotations", "key", "nested"]),
    "stream-het-bins": (stream_het_bins, ["source", "max_files"]),
    "stream-calls": (stream_calls, ["source", "max_files"]),
    "stream-upsert-calls": (stream_upsert_calls, ["source", "max_files"]),
    "annotations-store": (annotations_store, ["source", "max_files"]),
}

_OPTIONS = {
    "sample_vcf": dict(required=True, nargs="+", help="VCF lines table, files or folder of single samples"),
    "haplotypes": dict(required=True, nargs=2, help="haplotype files of the two cohorts"),
    "snp_map": dict(required=True, help="marker map of the haplotype files"),
    "cohorts": dict(required=True, nargs=2, help="names of the two cohorts"),
    "vcf_lines": dict(required=True, nargs="+", help="VCF lines table (Parquet) or VCF files"),
    "sample_sheet": dict(required=True, help="sample sheet lines table (Parquet)"),
    "cohort_files": dict(required=True, help="cohort list lines table (Parquet)"),
    "chrom": dict(required=True, help="short chromosome name, e.g. 7"),
    "genotypes": dict(required=True, help="genotype records (Parquet)"),
    "input": dict(required=True, nargs="+", help="text lines table (Parquet) or text files"),
    "needles": dict(nargs="+", default=["a", "b"], help="substrings to count"),
    "people": dict(required=True, help="people table (Parquet)"),
    "seed": dict(type=int, default=42, help="seed of the train/test split"),
    "annotations": dict(required=True, help="annotation records (Parquet)"),
    "key": dict(nargs="+", default=["key"], help="key columns making the id"),
    "nested": dict(action="store_true", help="keep struct columns, conformed"),
    "source": dict(required=True, help="folder (or file) of arriving Parquet files"),
    "max_files": dict(type=int, default=None, help="files per micro-batch"),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hapflow.cli", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, opts) in JOBS.items():
        p = sub.add_parser(name, help=fn.__doc__)
        for o in opts:
            p.add_argument("--" + o.replace("_", "-"), dest=o, **_OPTIONS[o])
        p.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = build_session(f"hapflow {args.job}", master=args.master)
    JOBS[args.job][0](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
