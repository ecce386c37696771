"""Diversity along the genome and over the years, and where calls are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.haplotypes import member_cells, snp_sites
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.lines import DIGEST, first_copies, with_digest
from hapflow.sources.vcf import data_lines


def tajima_d(pi: Column, segregating: Column, n: Column) -> Column:
    """Tajima's D (1989) of n sequences; null without segregating sites or below four sequences."""
    def harmonic(power: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(2)).cast("int") - 1), F.lit(0.0),
                           lambda total, i: total + F.lit(1.0) / F.pow(i.cast("double"), F.lit(power)))

    a1, a2 = harmonic(1), harmonic(2)
    c1 = (n + 1) / (3 * (n - 1)) - 1 / a1
    c2 = 2 * (n * n + n + 3) / (9 * n * (n - 1)) - (n + 2) / (a1 * n) + a2 / (a1 * a1)
    e1, e2 = c1 / a1, c2 / (a1 * a1 + a2)
    s = segregating
    return F.when((s > 0) & (n >= 4), (pi - s / a1) / F.sqrt(e1 * s + e2 * s * (s - 1)))


def diversity_windows(panel: DataFrame, step: int = 10_000, steps: int = 5) -> DataFrame:
    """Nucleotide diversity and Tajima's D per cohort in overlapping windows of ``steps`` times ``step`` bases.

    ``panel`` holds ``cohort, hap_id, chrom, pos, snp_index, code``.  Every marker is counted once, in
    its step; windows start at each step from 0 and add up the sums of their steps.  A window holds the
    positions above its start up to its end.  Markers with fewer than two called haplotypes do not
    count.  Columns: ``cohort, chrom, window_start, n_segregating, pi, tajima_d``.
    """
    counts = panel.groupBy("cohort", "chrom", "pos", "snp_index").agg(
        F.count_if(F.col("code") == 1).alias("c1"), F.count_if(F.col("code") == 2).alias("c2"))
    c1, c2 = F.col("c1"), F.col("c2")
    m = c1 + c2
    sums = counts.filter(m >= 2).groupBy("cohort", "chrom", F.floor((F.col("pos") - 1) / step).alias("step")).agg(
        F.sum(2 * c1 * c2 / (m * (m - 1))).alias("pi"), F.count_if((c1 > 0) & (c2 > 0)).alias("s"))
    first = F.greatest(F.col("step") - (steps - 1), F.lit(0))
    windows = sums.filter("step >= 0").select(
        "cohort", "chrom", "pi", "s", F.explode(F.sequence(first, F.col("step"))).alias("window")).groupBy(
        "cohort", "chrom", "window").agg(F.sum("s").alias("n_segregating"), F.sum("pi").alias("pi"))
    sizes = panel.groupBy("cohort").agg(F.count_distinct("hap_id").alias("n"))
    return windows.join(broadcast_if_small(sizes), "cohort").select(
        "cohort", "chrom", (F.col("window") * step).alias("window_start"), "n_segregating", "pi",
        tajima_d(F.col("pi"), F.col("n_segregating"), F.col("n")).alias("tajima_d"))


def missing_calls(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Calls and missing calls by population, contig and filter, with all subtotals.

    ``samples`` holds ``sample_index, population``.  Repeated lines of a file count once; a call is missing if
    neither of its alleles is a whole number.  A column that a subtotal runs over is null and its
    ``all_`` flag is set, which tells it from a value that is null in the data.
    """
    f = F.col("fields")
    sites = first_copies(with_digest(data_lines(lines)).select(
        "file_name", DIGEST, V.field(f, 0).alias("contig"), V.field(f, 6).alias("filter"), V.sample_cells(f).alias("cells")))
    cells = sites.select("contig", "filter", F.posexplode("cells").alias("sample_index", "cell"))
    called = [F.coalesce(allele.rlike("^[0-9]+$"), F.lit(False)) for allele in V.gt_alleles(V.cell_gt(F.col("cell")))]
    counts = cells.groupBy("contig", "filter", "sample_index").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~(called[0] | called[1])).alias("missing"))
    named = counts.join(broadcast_if_small(samples.select("sample_index", "population")), "sample_index", "left")
    flags = {"all_populations": "population", "all_contigs": "contig", "all_filters": "filter"}
    report = named.cube(*flags.values()).agg(
        *[(F.grouping(c) == 1).alias(flag) for flag, c in flags.items()],
        F.sum("n").alias("n_calls"), F.sum("missing").alias("n_missing"))
    return report.withColumn("missing_share", F.col("n_missing") / F.col("n_calls"))


def variant_spread(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Yearly change of each marker's alternate allele frequency within a population.

    ``samples`` holds ``sample_index, population, year``; samples without a population or year do not count.
    The change is the slope of a least-squares line through the called alleles (0 or 1) over their
    years, from sums that every task adds up for itself.  Markers seen in one year only are left out.
    Columns: ``population, chrom, pos, ref, alt, n_alleles, alt_freq, yearly_change``.
    """
    dated = samples.filter((F.col("population") != "") & F.col("year").isNotNull())
    chosen = broadcast_if_small(dated.select("sample_index", "population", "year"))
    marker = ["chrom", "pos", "ref", "alt"]
    calls = member_cells(snp_sites(lines, with_cells=True), chosen, *marker).join(chosen, "sample_index").withColumn(
        "c", V.cell_codes(F.col("cell")))

    def alleles(counts) -> Column:
        return counts(F.col("c.code1")).cast("int") + counts(F.col("c.code2")).cast("int")

    # Whole numbers in doubles are exact here, and counting years from 2000 keeps them small.
    n, alt, x = F.col("n"), F.col("n_alt"), (F.col("year") - F.lit(2000.0))
    sums = calls.select("population", *marker, "year", alleles(lambda c: c > 0).alias("n"),
                        alleles(lambda c: c == 2).alias("n_alt")).filter(n > 0).groupBy("population", *marker).agg(
        F.sum("n").alias("n"), F.sum("n_alt").alias("n_alt"), F.sum(n * x).alias("x"), F.sum(n * x * x).alias("xx"),
        F.sum(alt * x).alias("xy"), (F.min("year") < F.max("year")).alias("years_differ"))
    slope = (n * F.col("xy") - F.col("x") * alt) / (n * F.col("xx") - F.col("x") * F.col("x"))
    return sums.filter("years_differ").select(
        "population", *marker, n.alias("n_alleles"), (alt / n).alias("alt_freq"), slope.alias("yearly_change"))
