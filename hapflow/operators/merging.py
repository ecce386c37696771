"""Single-sample VCF files merged into one multi-sample VCF."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.joins import broadcast_if_small
from hapflow.sources.vcf import data_lines, vcf_header_samples

SITE = ["chrom", "pos", "ref", "alt"]
NOT_CALLED = "./."
FIXED_FIELDS = ["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT"]


def file_samples(lines: DataFrame) -> DataFrame:
    """The sample that each single-sample file names first; files without one give no row."""
    return vcf_header_samples(lines).select("file_name", F.get("samples", 0).alias("sample_id")).dropna()


def merged_names(lines: DataFrame) -> list[str]:
    """Names of all samples in binary order, some ten bytes per sample."""
    return sorted((r.sample_id for r in file_samples(lines).select("sample_id").distinct().collect()), key=str.encode)


def _with_samples(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    return data_lines(lines).join(broadcast_if_small(file_samples(lines)), "file_name", "left").withColumn(
        "pos", V.as_long(V.field(f, 1)))


def unmergeable_lines(lines: DataFrame) -> DataFrame:
    """Data lines that no merged site can hold: ``line_id, file_name, line_no, reason, value``."""
    reason = F.when(F.col("sample_id").isNull(), "no_sample").when(F.col("pos").isNull(), "bad_pos")
    return _with_samples(lines).select("line_id", "file_name", "line_no", reason.alias("reason"), "value").filter(
        "reason IS NOT NULL")


def _dense_cells(entries: Column, n_samples: int) -> Column:
    """One cell per sample from (sample_index, cell) entries in that order, filling the gaps between them."""
    def filled(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(entries, i - 1)["sample_index"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(NOT_CALLED), entry["sample_index"] - before - 1), F.array(entry["cell"]))

    last = F.get(entries, F.size(entries) - 1)["sample_index"]
    return F.concat(F.flatten(F.transform(entries, filled)), F.array_repeat(F.lit(NOT_CALLED), n_samples - 1 - last))


def merge_sample_vcfs(lines: DataFrame, names: list[str]) -> DataFrame:
    """One row per site of any file, with a cell for each of ``names`` (from :func:`merged_names`).

    Of several lines that a sample has at a site, the first of the first file counts.  All work on a
    site happens where its lines meet, so the cells are shuffled once.  Columns: ``chrom, pos, ref,
    alt, cells, n_alleles, alt_freq`` and ``format``, the longest FORMAT of the merged lines.
    """
    f = F.col("fields")
    order = lines.sparkSession.createDataFrame(list(enumerate(names)), "sample_index int, sample_id string")
    calls = _with_samples(lines).filter(F.col("pos").isNotNull()).join(F.broadcast(order), "sample_id").select(
        V.field(f, 0).alias("chrom"), "pos", V.field(f, 3).alias("ref"), V.field(f, 4).alias("alt"), "sample_index",
        F.struct("file_name", "line_no", F.coalesce(V.field(f, 9), F.lit(NOT_CALLED)).alias("cell"),
                 V.field(f, 8).alias("format")).alias("line"))
    first = calls.repartition(*SITE).groupBy(*SITE, "sample_index").agg(F.min("line").alias("line"))
    genotype = V.cell_gt(F.col("line.cell"))
    sites = first.groupBy(*SITE).agg(
        F.sort_array(F.collect_list(F.struct("sample_index", "line.cell"))).alias("entries"),
        F.sum(F.regexp_count(genotype, F.lit(r"(?<![^/|])[0-9]+(?![^/|])"))).alias("n_alleles"),
        F.sum(F.regexp_count(genotype, F.lit(r"(?<![^/|])0+(?![^/|])"))).alias("n_ref"),
        F.max(F.struct(F.length("line.format"), "line.format")).alias("longest"))
    return sites.select(*SITE, _dense_cells(F.col("entries"), len(names)).alias("cells"), "n_alleles",
                        F.try_divide(F.col("n_alleles") - F.col("n_ref"), "n_alleles").alias("alt_freq"),
                        F.col("longest.format").alias("format"))


def vcf_text(merged: DataFrame, names: list[str]) -> DataFrame:
    """Lines of one VCF per chromosome: ``chrom, pos, ref, alt, value``; header lines have no ``pos`` and sort first."""
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("."))

    nothing = F.lit(".")
    body = merged.select(*SITE, F.concat_ws(
        "\t", text("chrom"), text("pos"), nothing, text("ref"), text("alt"), nothing, nothing,
        F.concat(F.lit("AF="), text("alt_freq")), F.coalesce("format", F.lit("GT")), "cells").alias("value"))
    header = F.array(F.lit("##fileformat=VCFv4.2"), F.lit("\t".join(FIXED_FIELDS + names)))
    top = merged.select("chrom").distinct().select("chrom", F.posexplode(header).alias("n", "value")).select(
        "chrom", F.lit(None).cast("long").alias("pos"), F.col("n").cast("string").alias("ref"),
        F.lit(None).cast("string").alias("alt"), "value")
    return top.unionByName(body)
