"""Comparisons between cohorts, between samples, and between two stores of the same calls."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.calls import name_cells
from hapflow.operators.haplotypes import member_cells, snp_sites
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.lines import DIGEST
from hapflow.operators.records import dedup_calls
from hapflow.sources.vcf import data_lines, scan_vcf_sample_columns

# Samples compared at once; a task holds one square of this side.
SAMPLE_BLOCK = 1_000


def gene_fst(lines: DataFrame, members: DataFrame, annotations: DataFrame,
             cohort1: str, cohort2: str) -> DataFrame:
    """FST between two cohorts per annotated gene (Hudson's estimator, ratio of sums).

    A marker counts with two called haplotypes or more in either cohort, once for every gene
    that annotates its CHROM:POS:REF:ALT.  FST may be negative, and is null where no marker
    of the gene varies.  Columns: ``gene_id, n_markers, fst``.
    """
    marker = ["file_name", DIGEST, "site_key"]
    cells = snp_sites(lines, with_cells=True, with_key=True).select(
        *marker, F.posexplode("cells").alias("sample_index", "cell"))
    chosen = broadcast_if_small(members.filter(F.col("cohort").isin(cohort1, cohort2))
                                .select("cohort", "sample_index"))
    coded = cells.join(chosen, "sample_index").withColumn("c", V.cell_codes(F.col("cell")))

    def haplotypes(cohort: str, code: int) -> Column:
        both = (F.col("c.code1") == code).cast("int") + (F.col("c.code2") == code).cast("int")
        return F.sum(F.when(F.col("cohort") == cohort, both).otherwise(0))

    counts = coded.groupBy(*marker).agg(
        haplotypes(cohort1, 1).alias("ref1"), haplotypes(cohort1, 2).alias("alt1"),
        haplotypes(cohort2, 1).alias("ref2"), haplotypes(cohort2, 2).alias("alt2"))
    n1, n2 = F.col("ref1") + F.col("alt1"), F.col("ref2") + F.col("alt2")
    p = counts.filter((n1 >= 2) & (n2 >= 2)).select(
        "site_key", n1.alias("n1"), n2.alias("n2"), (F.col("alt1") / n1).alias("p1"), (F.col("alt2") / n2).alias("p2"))
    p1, p2 = F.col("p1"), F.col("p2")
    within = p1 * (1 - p1) / (F.col("n1") - 1) + p2 * (1 - p2) / (F.col("n2") - 1)
    parts = p.select("site_key", ((p1 - p2) * (p1 - p2) - within).alias("num"),
                     (p1 * (1 - p2) + p2 * (1 - p1)).alias("den"))
    genes = annotations.select(F.col("key").alias("site_key"), F.col("gene.gene_id").alias("gene_id")) \
        .filter(F.col("gene_id").isNotNull()).distinct()
    return parts.join(genes, "site_key").groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_markers"), F.try_divide(F.sum("num"), F.sum("den")).alias("fst"))


def population_fst(lines: DataFrame, samples: DataFrame, block_bases: int = 100_000) -> DataFrame:
    """Genome-wide FST between every two populations, with its standard error by a block jackknife.

    ``samples`` holds ``sample_index, population``; null and empty populations are ignored.  Hudson's
    estimator as a ratio of sums over markers with two called haplotypes or more in both populations.  Each
    marker is counted once; blocks of ``block_bases`` are then left out by subtracting their sums.
    Columns: ``population_a, population_b, n_markers, n_blocks, fst, std_error``.
    """
    chosen = broadcast_if_small(samples.filter(F.col("population") != "").select("sample_index", "population"))
    marker = ["file_name", DIGEST, "chrom", "pos"]
    coded = member_cells(snp_sites(lines, with_cells=True), chosen, *marker).join(chosen, "sample_index").withColumn(
        "c", V.cell_codes(F.col("cell")))

    def haplotypes(code: int) -> Column:
        return F.sum((F.col("c.code1") == code).cast("int") + (F.col("c.code2") == code).cast("int"))

    counts = coded.groupBy(*marker, "population").agg(haplotypes(1).alias("ref"), haplotypes(2).alias("alt"))
    n = F.col("ref") + F.col("alt")
    by_marker = counts.filter(n >= 2).groupBy(*marker).agg(F.sort_array(F.collect_list(F.struct(
        "population", n.alias("n"), (F.col("alt") / n).alias("p")))).alias("all"))
    pairs = by_marker.select("chrom", F.floor(F.col("pos") / block_bases).alias("block"), "all",
                             F.posexplode("all").alias("i", "a")).select(
        "chrom", "block", "a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("b"))
    p1, p2 = F.col("a.p"), F.col("b.p")
    within = p1 * (1 - p1) / (F.col("a.n") - 1) + p2 * (1 - p2) / (F.col("b.n") - 1)
    pair = [F.col("a.population").alias("population_a"), F.col("b.population").alias("population_b")]
    blocks = pairs.groupBy(*pair, "chrom", "block").agg(
        F.count(F.lit(1)).alias("m"), F.sum((p1 - p2) * (p1 - p2) - within).alias("num"),
        F.sum(p1 * (1 - p2) + p2 * (1 - p1)).alias("den"))
    names = ["population_a", "population_b"]
    whole = Window.partitionBy(*names)
    left_out = blocks.select(
        *names, "m", "num", "den", F.try_divide(F.sum("num").over(whole) - F.col("num"),
                                                F.sum("den").over(whole) - F.col("den")).alias("f"))
    b = F.count(F.lit(1))
    return left_out.groupBy(*names).agg(
        F.sum("m").alias("n_markers"), b.alias("n_blocks"), F.try_divide(F.sum("num"), F.sum("den")).alias("fst"),
        F.when((b >= 2) & (F.count("f") == b), F.sqrt((b - 1) * F.var_pop("f"))).alias("std_error"))


def compare_call_stores(lines: DataFrame, encoded: DataFrame) -> DataFrame:
    """Every call of the VCF lines and of the coded genotype records, side by side.

    Calls meet on sample, contig and position, each side with its largest code pair.  Both sides
    go through one aggregation by key, so every call is shuffled once, no join can be skewed and no task
    holds the calls of all lines that it reads.  ``status`` is 'same' (the same two codes in either order),
    'different', 'vcf_only' or 'records_only'.  Columns: ``sample_id, contig, pos, vcf_code1,
    vcf_code2, record_code1, record_code2, status``.
    """
    f = F.col("fields")
    sites = data_lines(lines).select(
        "file_name", V.field(f, 0).alias("contig"), V.as_long(V.field(f, 1)).alias("pos"),
        V.sample_cells(f).alias("cells")).filter(F.col("contig").isNotNull() & F.col("pos").isNotNull())
    key = ["sample_id", "contig", "pos"]
    both = ["vcf_code1", "vcf_code2", "record_code1", "record_code2"]
    codes = V.cell_codes(F.col("cell"))
    from_vcf = name_cells(sites, lines).select(*key, codes["code1"].alias(both[0]), codes["code2"].alias(both[1]))
    from_records = encoded.select(*key, F.col("code1").alias(both[2]), F.col("code2").alias(both[3]))
    calls = dedup_calls(from_vcf.unionByName(from_records, allowMissingColumns=True), key, both)
    v1, v2, r1, r2 = map(F.col, both)
    status = (F.when(r1.isNull(), "vcf_only").when(v1.isNull(), "records_only")
              .when(((v1 == r1) & (v2 == r2)) | ((v1 == r2) & (v2 == r1)), "same").otherwise("different"))
    return calls.select(*key, *both, status.alias("status"))


def summarize_call_stores(compared: DataFrame) -> DataFrame:
    """Calls per sample, contig and status of :func:`compare_call_stores`."""
    return compared.groupBy("sample_id", "contig").agg(*[
        F.count_if(F.col("status") == s).alias(f"n_{s}")
        for s in ("same", "different", "vcf_only", "records_only")])


def _dose(genotype: str) -> int:
    """Alternate alleles among the first two of a genotype, or -1 if one is not called."""
    alleles = genotype.replace("|", "/").split("/")[:2]
    return alleles.count("1") if len(alleles) == 2 and set(alleles) <= {"0", "1"} else -1


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per file and pair of sample columns: markers called in both, and the summed difference.

    Each column is also paired with itself, which counts the markers it is called at.

    The difference of two doses is the number of thresholds (1 and 2) that lie between them,
    which turns the sums over all markers into products of 0/1 matrices.
    """
    for batch in batches:
        for file_name, lines in batch.groupby("file_name"):
            rows = lines["genotypes"].str.split("\t").tolist()
            width = np.array([len(r) for r in rows])
            codes, texts = pd.factorize(np.array([g for r in rows for g in r], dtype=object))
            dose = np.full((len(rows), width.max()), -1, dtype=np.int8)
            dose[np.arange(width.max()) < width[:, None]] = np.array([_dose(t) for t in texts], dtype=np.int8)[codes]
            for a in range(0, dose.shape[1], SAMPLE_BLOCK):
                for b in range(a, dose.shape[1], SAMPLE_BLOCK):
                    yield _compare_block(dose[:, a:a + SAMPLE_BLOCK], dose[:, b:b + SAMPLE_BLOCK], a, b).assign(
                        file_name=file_name)[["file_name", "a", "b", "n", "apart"]]


def _compare_block(left: np.ndarray, right: np.ndarray, a: int, b: int) -> pd.DataFrame:
    """Pairs of columns, the left one numbered from ``a`` and the right one from ``b``."""
    def at_least(doses: np.ndarray, least: int) -> np.ndarray:
        return (doses >= least).astype(np.float32)

    known_l, known_r = at_least(left, 0), at_least(right, 0)
    n, apart = known_l.T @ known_r, 0
    for least in (1, 2):
        high_l, high_r = at_least(left, least), at_least(right, least)
        apart = apart + high_l.T @ known_r + known_l.T @ high_r - 2 * high_l.T @ high_r
    i, j = np.nonzero(n)
    i, j = i[i + a <= j + b], j[i + a <= j + b]
    return pd.DataFrame({"a": i + a, "b": j + b, "n": n[i, j].astype(np.int64), "apart": apart[i, j].astype(np.int64)})


def sample_pair_sums(lines: DataFrame) -> DataFrame:
    """SNP markers called in both of two samples (``n``), and their summed difference in alternate alleles (``apart``).

    Samples are known by name, also across files, and each is paired with itself too.  Tasks compare
    whole blocks of samples over their own lines, so only sums per pair are shuffled.  Columns:
    ``sample_a, sample_b`` (in binary order), ``n, apart``.
    """
    sums = (snp_sites(lines, with_cells=True).select("file_name", F.array_join("cells", "\t").alias("genotypes"))
            .mapInPandas(_pair_sums, "file_name string, a long, b long, n long, apart long")
            .groupBy("file_name", "a", "b").agg(F.sum("n").alias("n"), F.sum("apart").alias("apart")))
    names = scan_vcf_sample_columns(lines)
    for side in ("a", "b"):
        sums = sums.join(names.select("file_name", F.col("sample_index").alias(side),
                                      F.col("sample_id").alias(f"name_{side}")), ["file_name", side])
    return (sums.filter("a = b OR name_a <> name_b")
            .groupBy(F.least("name_a", "name_b").alias("sample_a"), F.greatest("name_a", "name_b").alias("sample_b"))
            .agg(F.sum("n").alias("n"), F.sum("apart").alias("apart")))


def sample_pair_similarity(lines: DataFrame) -> DataFrame:
    """Mean genotype similarity of every two samples over the SNP markers called in both.

    Similarity at a marker is 1 - |difference in alternate alleles| / 2.  Columns: ``sample_a,
    sample_b, n_markers, similarity``.
    """
    return sample_pair_sums(lines).filter("sample_a <> sample_b").select(
        "sample_a", "sample_b", F.col("n").alias("n_markers"), (1 - F.col("apart") / (2 * F.col("n"))).alias("similarity"))
