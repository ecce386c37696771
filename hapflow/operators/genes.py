"""Markers inside or near genes, by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.functions import vcf as V

# Bases per bin of the interval join, about the length of a gene with its surroundings.
BIN_WIDTH = 50_000

GENE = ["chrom", "gene_id", "cds_start", "cds_end"]

# Markers are summed up over stretches of 1, 4, 16, ... and 4 ** TOP bases.
TOP = 7


def gene_ranges(annotations: DataFrame) -> DataFrame:
    """Distinct coding ranges of the annotated genes: ``chrom, gene_id, cds_start, cds_end``.

    The chromosome is the short name of the text before the first ':' of the annotation's key.
    Rows without a gene, a range or a chromosome are left out.
    """
    chrom = V.short_chrom_name(F.substring_index("key", ":", 1))
    return annotations.select(chrom.alias("chrom"), "gene.gene_id", "gene.cds_start", "gene.cds_end").dropna().distinct()


def join_ranges(points: DataFrame, ranges: DataFrame, start: str, end: str, margin: int = 0,
                bin_width: int = BIN_WIDTH) -> DataFrame:
    """Every point with every range of its chromosome that holds it, ``margin`` bases included.

    A range is copied to all bins it touches and a point lies in one, so they meet on equal bins;
    overlapping and nested ranges each get their points, and none twice.  Needs ``chrom`` on both
    sides and ``pos`` in ``points``.
    """
    low, high = F.col(start) - margin, F.col(end) + margin

    def bin_of(position):
        return F.floor(position / bin_width)

    binned = ranges.filter(low <= high).withColumn("_bin", F.explode(F.sequence(bin_of(low), bin_of(high))))
    return points.withColumn("_bin", bin_of(F.col("pos"))).join(binned, ["chrom", "_bin"]) \
        .filter(F.col("pos").between(low, high)).drop("_bin")


def stretches(start: Column, end: Column) -> Column:
    """The fewest stretches that fill up the bases from ``start`` to ``end``, as structs of ``level`` and ``stretch``.

    Stretch n of a level holds the bases from ``n * 4 ** level`` on.  One is taken if it lies inside and the longer
    one around it doesn't, so even a long range has only some stretches of each level.
    """
    def inside(level: int) -> tuple[Column, Column]:
        return F.ceil(start / 4 ** level), F.floor((end + 1) / 4 ** level)

    def places(level: int, low: Column, high: Column) -> Column:
        numbers = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("stretch")))

    found = []
    for level in range(TOP):
        (low, high), (longer, last) = inside(level), inside(level + 1)
        around = longer < last
        found += [places(level, low, F.when(around, longer * 4).otherwise(high)),
                  places(level, F.when(around, last * 4).otherwise(high), high)]
    return F.concat(*found, places(TOP, *inside(TOP)))


def candidate_genes(scan: DataFrame, ranges: DataFrame, margin: int = 20_000) -> DataFrame:
    """Genes with a scanned marker inside or within ``margin`` bases, and their strongest signal.

    ``scan`` holds ``chrom, pos, rsb, neg_log10_p``; markers without an ``rsb`` do not count.  Markers are summed
    up by stretches of bases and genes put together from these, so no gene meets every marker near it.
    Columns: ``chrom, gene_id, cds_start, cds_end, n_markers, top_pos, top_rsb, top_score``.
    """
    levels = F.array(*(F.struct(F.lit(level).alias("level"), F.floor(F.col("pos") / 4 ** level).alias("stretch"))
                       for level in range(TOP + 1)))
    place = ["chrom", "level", "stretch"]
    sums = scan.filter("rsb is not null").select(
        "chrom", F.struct("neg_log10_p", "rsb", "pos").alias("marker"), F.explode(levels).alias("s")).select(
        "chrom", "s.*", "marker").groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.max("marker").alias("top"))
    parts = ranges.select(*GENE, F.explode(stretches(F.col("cds_start") - margin, F.col("cds_end") + margin)).alias("s"))
    found = parts.select(*GENE, "s.*").join(sums, place).groupBy(*GENE).agg(
        F.sum("n").alias("n_markers"), F.max("top").alias("top"))
    return found.select(*GENE, "n_markers", F.col("top.pos").alias("top_pos"), F.col("top.rsb").alias("top_rsb"),
                        F.col("top.neg_log10_p").alias("top_score"))
