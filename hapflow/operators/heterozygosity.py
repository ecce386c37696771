"""Allele frequency, heterozygosity by frequency bin, and within-sample diversity.

Population side: each VCF data line gives an allele frequency from INFO, its
folded minor allele frequency (MAF), a MAF bin and the expected
heterozygosity of the site.  Sample side: each sample cell gives read counts of
the two alleles and from them a within-sample heterozygosity.  Fws compares the
two across bins: ``1 - slope`` of a regression through the origin of sample on
population heterozygosity (Manske et al. 2012; Auburn et al. 2012).

Per-sample statistics are aggregated per ``(file, sample column, bin)`` before
sample names are attached, so the one-row-per-cell table never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.lines import DIGEST, first_copies, with_digest
from hapflow.operators.persist import checkpointed
from hapflow.sources.vcf import data_lines, scan_vcf_sample_columns


def _info(d: DataFrame) -> Column:
    """INFO, tab field 7 of a parsed data line."""
    return V.field(F.col("fields"), 7)


def site_allele_frequency(lines: DataFrame) -> DataFrame:
    """Per data line (repeats kept): ``line_id, af, maf, bin, het``."""
    d = data_lines(lines)
    af = V.info_af(_info(d))
    return d.select("line_id", af.alias("af")).select(
        "line_id", "af",
        V.fold_maf(F.col("af")).alias("maf")).select(
        "line_id", "af", "maf",
        V.frequency_bin(F.col("maf")).alias("bin"),
        V.expected_het(F.col("maf")).alias("het"))


def site_allele_frequency_compat(lines: DataFrame) -> DataFrame:
    """Per line without '#' (repeats kept): ``line_id, af, maf, bin, maf_bin``.

    ``af`` follows the first 'AF=' anywhere in INFO; ``bin`` bins the unfolded
    ``af`` and ``maf_bin`` the folded one.
    """
    d = data_lines(lines, compat=True)
    return d.select("line_id", V.info_af_compat(_info(d)).alias("af")).select(
        "line_id", "af", V.fold_maf(F.col("af")).alias("maf")).select(
        "line_id", "af", "maf",
        V.frequency_bin(F.col("af")).alias("bin"),
        V.frequency_bin(F.col("maf")).alias("maf_bin"))


def _distinct_sites(lines: DataFrame) -> DataFrame:
    """Distinct data lines with ``bin`` and ``het``.

    Lines whose allele frequency cannot be read (null bin) are left out.
    """
    d = with_digest(data_lines(lines))
    af = V.info_af(_info(d))
    maf = V.fold_maf(af)
    sites = d.select("file_name", DIGEST,
                     V.frequency_bin(maf).alias("bin"), V.expected_het(maf).alias("het"))
    sites = sites.filter(F.col("bin").isNotNull())
    return first_copies(sites.select("file_name", DIGEST, "bin", "het"))


def population_het_by_maf_bin(lines: DataFrame) -> DataFrame:
    """Mean expected heterozygosity per MAF bin over distinct data lines.

    Columns: ``bin, n_sites, mean_het``.
    """
    return _het_by_bin(_distinct_sites(lines))


def _het_by_bin(sites: DataFrame, bin_col: str = "bin", het_col: str = "het") -> DataFrame:
    return sites.groupBy(F.col(bin_col).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_sites"), F.avg(het_col).alias("mean_het"))


def population_het_by_maf_bin_compat(lines: DataFrame) -> DataFrame:
    """Population bins the older way: '#' anywhere drops a line, repeats count,
    the first 'AF=' wins.  Columns: ``bin, n_sites, mean_het``."""
    s = site_allele_frequency_compat(lines).filter(F.col("af").isNotNull())
    s = s.withColumn("het", V.expected_het(F.col("maf")))
    return _het_by_bin(s, bin_col="maf_bin")


def het_bin_series_union(lines: DataFrame) -> DataFrame:
    """The sample (unfolded) and population (folded) series stacked as a bag.

    Both are computed the older way from the same lines, in one pass.
    Columns: ``series, bin, n_sites, mean_het``.
    """
    s = site_allele_frequency_compat(lines).filter(F.col("af").isNotNull())
    both = s.select(F.explode(F.array(
        F.struct(F.lit("sample").alias("series"), F.col("bin").alias("bin"),
                 V.expected_het(F.col("af")).alias("het")),
        F.struct(F.lit("population").alias("series"), F.col("maf_bin").alias("bin"),
                 V.expected_het(F.col("maf")).alias("het")),
    )).alias("p")).select("p.*")
    return both.groupBy("series", "bin").agg(
        F.count(F.lit(1)).alias("n_sites"), F.avg("het").alias("mean_het"))


def fws_file_pair_compat(lines: DataFrame) -> DataFrame:
    """Fws the older way: one file read as both sample and population series.

    Columns: ``n_bins_any, n_points, slope, fws``.
    """
    series = het_bin_series_union(lines)
    by_bin = series.groupBy("bin").agg(
        F.max(F.when(F.col("series") == "sample", F.col("mean_het"))).alias("y"),
        F.max(F.when(F.col("series") == "population", F.col("mean_het"))).alias("x"))
    point = F.col("x").isNotNull() & F.col("y").isNotNull()
    out = by_bin.agg(
        F.count(F.lit(1)).alias("n_bins_any"),
        F.count_if(point).alias("n_points"),
        F.sum(F.when(point, F.col("x") * F.col("y"))).alias("sxy"),
        F.sum(F.when(point, F.col("x") * F.col("x"))).alias("sxx"))
    slope = F.when(F.col("n_points") > 0, F.try_divide(F.col("sxy"), F.col("sxx")))
    return out.select("n_bins_any", "n_points", slope.alias("slope"),
                      (F.lit(1.0) - slope).alias("fws"))


# --- per-sample statistics ----------------------------------------------------

def _explode_cell_counts(sites: DataFrame, *keep: str) -> DataFrame:
    """One row per cell of ``sites``: ``*keep, sample_index, count_a, count_b``.

    Cells are exploded first and parsed with plain column expressions, which
    run in generated code; a count is null when one of its fields is not an
    integer.
    """
    cells = sites.select(*keep, F.posexplode("cells").alias("sample_index", "cell"))
    parts = cells.select(*keep, F.col("sample_index").cast("bigint").alias("sample_index"),
                         F.split("cell", ":").alias("p"))
    p = F.col("p")
    return parts.select(
        *keep, "sample_index",
        (F.get(p, 2).try_cast("bigint") + F.get(p, 3).try_cast("bigint")).alias("count_a"),
        (F.get(p, 4).try_cast("bigint") + F.get(p, 5).try_cast("bigint")).alias("count_b"))


def _name_and_merge(per_file: DataFrame, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Attach sample names to per-file sums and merge the files of each sample."""
    names = scan_vcf_sample_columns(lines)
    named = per_file.join(names, ["file_name", "sample_index"])
    return named.groupBy("sample_id", *keys).agg(
        F.sum("_n").alias("n_cells"), F.sum("_s").alias("_s")
    ).withColumn("mean_het", F.col("_s") / F.col("n_cells")).drop("_s")


def sample_het_by_population_bin(lines: DataFrame) -> DataFrame:
    """Per sample and population MAF bin: ``sample_id, bin, n_cells, mean_het``.

    Distinct data lines with a bin; cells with zero or unreadable depth are
    left out.  Sample names come from each file's '#CHROM' line.
    """
    sums = _site_and_cell_sums(lines)
    per_file = sums.filter(F.col("sample_index").isNotNull() & (F.col("_n") > 0))
    return _name_and_merge(per_file, lines, ["bin"]).select(
        "sample_id", "bin", "n_cells", "mean_het")


def _sites_with_hets(lines: DataFrame) -> DataFrame:
    """Distinct data lines with a bin: ``file_name, bin, het, cells``."""
    d = with_digest(data_lines(lines))
    maf = V.fold_maf(V.info_af(_info(d)))
    sites = d.select("file_name", DIGEST, V.frequency_bin(maf).alias("bin"),
                     V.expected_het(maf).alias("het"),
                     V.sample_cells(F.col("fields")).alias("cells"))
    return first_copies(sites.filter(F.col("bin").isNotNull()))


def _site_and_cell_sums(lines: DataFrame) -> DataFrame:
    """One pass over distinct sites: sums per ``(file, sample column, bin)``.

    Each row holds the cell count and heterozygosity sum of one sample column
    in one bin, plus the site count and site heterozygosity sum (each site is
    counted in its first column, or alone when it has no cells).  The table is
    small, so it is checkpointed and both the population and the sample side
    aggregate from it without reading the lines twice.
    """
    sites = _sites_with_hets(lines)
    cells = sites.select("file_name", "bin", "het",
                         F.posexplode_outer("cells").alias("sample_index", "cell"))
    p = F.split("cell", ":")
    parsed = cells.select(
        "file_name", "bin", "het", F.col("sample_index").cast("bigint").alias("sample_index"),
        (F.get(p, 2).try_cast("bigint") + F.get(p, 3).try_cast("bigint")).alias("count_a"),
        (F.get(p, 4).try_cast("bigint") + F.get(p, 5).try_cast("bigint")).alias("count_b"))
    a, b = F.col("count_a"), F.col("count_b")
    h = V.depth_het(a, b, a + b)
    first = F.col("sample_index").isNull() | (F.col("sample_index") == 0)
    sums = parsed.groupBy("file_name", "sample_index", "bin").agg(
        F.count(h).alias("_n"), F.sum(h).alias("_s"),
        F.count_if(first).alias("_sites"), F.sum(F.when(first, F.col("het"))).alias("_site_het"))
    return checkpointed(sums)


def sample_het_bin_pairs(lines: DataFrame) -> DataFrame:
    """Regression points of Fws: ``sample_id, bin, h_sample, h_pop``.

    Only bins present on both sides give a row.
    """
    sums = _site_and_cell_sums(lines)
    pop = sums.groupBy("bin").agg(F.sum("_sites").alias("n"), F.sum("_site_het").alias("s")) \
        .filter(F.col("n") > 0).select("bin", (F.col("s") / F.col("n")).alias("h_pop"))
    per_file = sums.filter(F.col("sample_index").isNotNull() & (F.col("_n") > 0))
    samples = _name_and_merge(per_file, lines, ["bin"])
    return samples.join(pop, "bin").select(
        "sample_id", "bin", F.col("mean_het").alias("h_sample"), "h_pop")


def fws_per_sample(lines: DataFrame) -> DataFrame:
    """Fws of every sample: ``sample_id, n_bins, slope, fws``.

    ``slope = sum(x*y) / sum(x*x)`` over the bins where both the population
    (x) and the sample (y) have a mean; ``fws = 1 - slope``.
    """
    pairs = sample_het_bin_pairs(lines)
    agg = pairs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_bins"),
        F.sum(F.col("h_pop") * F.col("h_sample")).alias("sxy"),
        F.sum(F.col("h_pop") * F.col("h_pop")).alias("sxx"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return agg.select("sample_id", "n_bins", slope.alias("slope"),
                      (F.lit(1.0) - slope).alias("fws"))


def fws_by_sample_file(sample_lines: DataFrame, population_lines: DataFrame) -> DataFrame:
    """Fws from each sample's own VCF against the population's.

    A sample line counts in the frequency bins of the population's lines at its CHROM and POS;
    its own allele frequency, unfolded, gives its heterozygosity.  The sample is the first
    one named in its file's '#CHROM' line.  Population lines are reduced to their number per
    position and bin before the join, so repeated positions multiply nothing.
    Columns: ``sample_id, n_sites, n_bins, slope, fws``.
    """
    def place(fields: Column) -> list[Column]:
        return [V.field(fields, 0).alias("chrom"), V.as_long(V.field(fields, 1)).alias("pos")]

    population = with_digest(data_lines(population_lines))
    maf = V.fold_maf(V.info_af(_info(population)))
    population = first_copies(population.select(
        "file_name", DIGEST, *place(F.col("fields")), V.frequency_bin(maf).alias("bin"),
        V.expected_het(maf).alias("het")).filter(F.col("bin").isNotNull()))
    per_place = checkpointed(population.groupBy("chrom", "pos", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("het").alias("het")))
    h_pop = per_place.groupBy("bin").agg((F.sum("het") / F.sum("n")).alias("h_pop"))
    own = with_digest(data_lines(sample_lines))
    own = first_copies(own.select(
        "file_name", DIGEST, *place(F.col("fields")),
        V.expected_het(V.info_af(_info(own))).alias("own_het")).filter(F.col("own_het").isNotNull()))
    names = scan_vcf_sample_columns(sample_lines).filter(F.col("sample_index") == 0)
    bins = (own.join(per_place.drop("het"), ["chrom", "pos"])
            .groupBy("file_name", "bin").agg(F.sum("n").alias("n"), F.sum(F.col("own_het") * F.col("n")).alias("s"))
            .join(names, "file_name").groupBy("sample_id", "bin")
            .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("h_sample")))
    x, y = F.col("h_pop"), F.col("h_sample")
    fits = bins.join(h_pop, "bin").groupBy("sample_id").agg(
        F.sum("n").alias("n_sites"), F.count(F.lit(1)).alias("n_bins"),
        F.try_divide(F.sum(x * y), F.sum(x * x)).alias("slope"))
    return fits.select("*", (1 - F.col("slope")).alias("fws"))


def fws_fit_gradient_descent(lines: DataFrame, iterations: int = 100,
                             step_size: float = 1.0) -> DataFrame:
    """Fws from a gradient-descent fit of h_sample on h_pop without intercept.

    Full-batch gradient descent with step ``step_size / sqrt(i)`` at iteration
    i, started at weight 0, the defaults of the classic SGD regression.  With
    the whole batch in every step the gradient only needs ``n``, ``sum(x*x)``
    and ``sum(x*y)`` per sample, so the iterations unroll into one expression
    evaluated per sample; each step refers to the previous weight once.  Columns: ``sample_id, n_bins, weight, fws``.
    """
    pairs = sample_het_bin_pairs(lines)
    agg = pairs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("h_pop") * F.col("h_pop")).alias("sxx"),
        F.sum(F.col("h_pop") * F.col("h_sample")).alias("sxy"))
    w: Column = F.lit(0.0)
    n, sxx, sxy = F.col("n"), F.col("sxx"), F.col("sxy")
    for i in range(1, iterations + 1):
        rate = F.lit(step_size / i ** 0.5)
        w = w * (F.lit(1.0) - rate * sxx / n) + rate * sxy / n
    agg = agg.withColumn("weight", w)
    return agg.select("sample_id", F.col("n").alias("n_bins"), "weight",
                      (F.lit(1.0) - F.col("weight")).alias("fws"))


def read_depth_maf(lines: DataFrame) -> DataFrame:
    """Per data line (repeats kept) and cell: read depth, allele counts and MAF.

    Columns: ``line_id, sample_index, depth, count_a, count_b, maf``.
    """
    d = data_lines(lines)
    cells = d.select("line_id", F.posexplode(V.sample_cells(F.col("fields")))
                     .alias("sample_index", "cell"))
    rc = V.cell_read_counts(F.col("cell"))
    return cells.select(
        "line_id", F.col("sample_index").cast("bigint").alias("sample_index"),
        rc["depth"].alias("depth"), rc["count_a"].alias("count_a"),
        rc["count_b"].alias("count_b")).withColumn(
        "maf", V.depth_maf(F.col("count_a"), F.col("count_b"), F.col("depth"))
    ).select("line_id", "sample_index", "depth", "count_a", "count_b", "maf")


def depth_het_by_bin(lines: DataFrame) -> DataFrame:
    """Per sample, mean read-count heterozygosity in bins of its own MAF.

    Distinct data lines; cells with null MAF are left out.  Columns:
    ``sample_id, bin, n_cells, mean_het``.
    """
    d = with_digest(data_lines(lines))
    sites = first_copies(d.select("file_name", DIGEST,
                                  V.sample_cells(F.col("fields")).alias("cells")))
    counts = _explode_cell_counts(sites, "file_name")
    a, b = F.col("count_a"), F.col("count_b")
    cells = counts.select("file_name", "sample_index",
                          V.frequency_bin(V.depth_maf(a, b, a + b)).alias("bin"),
                          V.depth_het(a, b, a + b).alias("h"))
    per_file = cells.filter(F.col("bin").isNotNull()).groupBy(
        "file_name", "sample_index", "bin"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("h").alias("_s"))
    return _name_and_merge(per_file, lines, ["bin"]).select(
        "sample_id", "bin", "n_cells", "mean_het")
