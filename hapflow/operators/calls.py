"""Sites and calls from VCF lines: SNP filtering, chromosome names, the long
calls table, and per-contig summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.joins import broadcast_headers
from hapflow.operators.lines import DIGEST, first_copies, with_digest
from hapflow.sources.vcf import data_lines, vcf_header_samples


def filter_snp_sites(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Single-nucleotide sites: ``line_id, chrom, pos, ref, alt`` (repeats kept).

    ``compat=True`` applies the older, inverted filter to lines without '#'.
    """
    d = data_lines(lines, compat=compat)
    f = F.col("fields")
    ref, alt = V.field(f, 3), V.field(f, 4)
    keep = V.is_snp_site_compat(ref, alt) if compat else V.is_snp_site(ref, alt)
    return d.filter(keep).select(
        "line_id", V.field(f, 0).alias("chrom"), V.as_long(V.field(f, 1)).alias("pos"),
        ref.alias("ref"), alt.alias("alt"))


def contig_names(lines: DataFrame, genotypes: DataFrame | None = None) -> DataFrame:
    """Distinct contig names of VCF data lines and genotype records, with
    their short and older names: ``contig, short_name, compat_name``."""
    names = data_lines(lines).select(V.field(F.col("fields"), 0).alias("contig"))
    if genotypes is not None:
        names = names.unionByName(genotypes.select(
            F.col("variant.contig.contigName").alias("contig")))
    names = names.filter(F.col("contig").isNotNull()).distinct()
    return names.select("contig", V.short_chrom_name("contig").alias("short_name"),
                        V.compat_chrom_name("contig").alias("compat_name"))


def explode_calls(lines: DataFrame) -> DataFrame:
    """One row per data line (repeats kept) and sample cell.

    Columns: ``line_id, sample_index, cell, a1, a2, code1, code2, phased``.
    """
    d = data_lines(lines)
    cells = d.select("line_id", F.posexplode(V.sample_cells(F.col("fields")))
                     .alias("sample_index", "cell"))
    gt = V.cell_gt(F.col("cell"))
    a1, a2 = V.gt_alleles(gt)
    return cells.select(
        "line_id", F.col("sample_index").cast("bigint").alias("sample_index"), "cell",
        a1.alias("a1"), a2.alias("a2"), V.allele_code(a1).alias("code1"),
        V.allele_code(a2).alias("code2"), gt.contains("|").alias("phased"))


CALLS_TABLE_COLUMNS = ["chrom", "chrom_short", "pos", "ref", "alt", "sample_id", "gt",
                       "code1", "code2", "depth"]


def distinct_site_cells(lines: DataFrame) -> DataFrame:
    """Distinct data lines of each file with their fixed fields and cells.

    Columns: ``file_name, chrom, pos, ref, alt, cells``.  The INFO field, often
    the largest part of a line, is dropped before the repeats are removed.
    """
    d = with_digest(data_lines(lines))
    f = F.col("fields")
    return first_copies(d.select(
        "file_name", DIGEST, V.field(f, 0).alias("chrom"),
        V.as_long(V.field(f, 1)).alias("pos"), V.field(f, 3).alias("ref"),
        V.field(f, 4).alias("alt"), V.sample_cells(f).alias("cells")))


def name_cells(sites: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode the ``cells`` of ``sites`` into ``sample_index, sample_id, cell``.

    Sample names come from each file's first '#CHROM' line: one row per file,
    broadcast once its size is known.  Cells without a named column are
    dropped.
    """
    headers = broadcast_headers(vcf_header_samples(lines))
    named = sites.join(headers, "file_name")
    cells = named.select("*", F.posexplode("cells").alias("sample_index", "cell")) \
                 .drop("cells")
    cells = cells.withColumn("sample_id", F.get(F.col("samples"), F.col("sample_index"))) \
                 .drop("samples")
    return cells.filter(F.col("sample_id").isNotNull()) \
                .withColumn("sample_index", F.col("sample_index").cast("bigint"))


def vcf_to_calls_table(lines: DataFrame) -> DataFrame:
    """The long calls table: one row per distinct data line and named cell."""
    cells = name_cells(distinct_site_cells(lines), lines)
    gt = V.cell_gt(F.col("cell"))
    a1, a2 = V.gt_alleles(gt)
    depth = V.cell_read_counts(F.col("cell"))["depth"]
    return cells.select(
        "chrom", V.short_chrom_name("chrom").alias("chrom_short"), "pos", "ref", "alt",
        "sample_id", gt.alias("gt"), V.allele_code(a1).alias("code1"),
        V.allele_code(a2).alias("code2"), depth.alias("depth"))


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """Lines containing each needle (case-sensitive): ``needle, n``.

    All needles are counted in one pass over the lines.
    """
    counts = lines.agg(*[F.count_if(F.col("value").contains(n)).alias(f"n{i}")
                         for i, n in enumerate(needles)])
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n"))
                      for i, n in enumerate(needles)])
    return counts.select(F.explode(pairs).alias("p")).select("p.needle", "p.n")


def approx_distinct_sites_per_contig(lines: DataFrame, genotypes: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """Approximate distinct positions per contig over VCF lines and genotypes.

    HyperLogLog++ sketches are built per partition and merged, so only one
    sketch per contig and task is shuffled.  Columns: ``contig,
    n_positions_approx``.
    """
    f = F.col("fields")
    vcf = data_lines(lines).select(V.field(f, 0).alias("contig"),
                                   V.as_long(V.field(f, 1)).alias("pos"))
    geno = genotypes.select(F.col("variant.contig.contigName").alias("contig"),
                            (F.col("variant.start") + 1).alias("pos"))
    both = vcf.unionByName(geno).filter(F.col("contig").isNotNull() & F.col("pos").isNotNull())
    return both.groupBy("contig").agg(
        F.approx_count_distinct("pos", rsd=rsd).cast("bigint").alias("n_positions_approx"))


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_maf_quantiles_per_contig(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the population MAF of distinct lines per contig.

    Columns: ``contig, q, maf_q``; rank error is at most ``1 / accuracy``.
    """
    d = with_digest(data_lines(lines))
    f = F.col("fields")
    maf = V.fold_maf(V.info_af(V.field(f, 7)))
    sites = first_copies(d.select("file_name", DIGEST, V.field(f, 0).alias("contig"),
                                  maf.alias("maf")))
    sites = sites.filter(F.col("maf").isNotNull())
    qs = sites.groupBy("contig").agg(
        F.percentile_approx("maf", DECILES, accuracy).alias("v"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("v"))
    return qs.select("contig", F.explode(zipped).alias("z")).select(
        "contig", F.col("z.q").alias("q"), F.col("z.v").alias("maf_q"))
