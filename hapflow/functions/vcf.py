"""Column expressions that parse VCF text.

A VCF data line is tab-separated: CHROM POS ID REF ALT QUAL FILTER INFO FORMAT
and then one cell per sample.  Every function here returns a Column, so the
parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index of the first sample cell among the tab fields of a data line.
FIRST_SAMPLE_FIELD = 9

# Alternate alleles that make a site a single-nucleotide variant: one base,
# an unknown base, or the spanning-deletion mark.
SNP_ALT_ALLELES = ["A", "C", "G", "T", "N", "*"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(value: Column | str = "value") -> Column:
    """True for data lines: the text does not start with '#'."""
    return ~_col(value).startswith("#")


def is_data_line_compat(value: Column | str = "value") -> Column:
    """The older header test: a '#' anywhere drops the line."""
    return ~_col(value).contains("#")


def is_header_line(value: Column | str = "value") -> Column:
    """True for the column-header line that names the samples."""
    return _col(value).startswith("#CHROM")


def split_fields(value: Column | str = "value") -> Column:
    """Tab fields of a line, after removing trailing tabs."""
    return F.split(F.regexp_replace(_col(value), "\t+$", ""), "\t")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index)


def sample_cells(fields: Column, first: int = FIRST_SAMPLE_FIELD) -> Column:
    """Fields from ``first`` onward, or an empty list."""
    n = F.size(fields)
    return F.when(n > first, F.slice(fields, first + 1, n - first)).otherwise(
        F.array().cast("array<string>"))


def as_long(text: Column) -> Column:
    """Integer value of a text field, or null when it is not an integer."""
    return text.try_cast("bigint")


def value_digest(value: Column | str = "value") -> Column:
    """SHA-256 of a line, used to find identical lines without shuffling them."""
    return F.unhex(F.sha2(_col(value), 256))


# --- SNP sites ---------------------------------------------------------------

def is_snp_site(ref: Column, alt: Column) -> Column:
    """One-character REF and every comma-separated ALT item a single base or '*'."""
    item = "[" + "".join(SNP_ALT_ALLELES) + "]"
    return (F.length(ref) == 1) & alt.rlike(f"^{item}(,{item})*$")


def is_snp_site_compat(ref: Column, alt: Column) -> Column:
    """The inverted filter: REF under two characters and no ALT item in the set."""
    allowed = F.array(*[F.lit(a) for a in SNP_ALT_ALLELES])
    return (F.length(ref) < 2) & ~F.arrays_overlap(F.split(alt, ","), allowed)


# --- chromosome names --------------------------------------------------------

def _chrom_token(name: Column) -> tuple[Column, Column]:
    token = F.get(F.split(name, "_"), 1)
    stripped = F.regexp_replace(token, "^0+", "")
    stripped = F.when((stripped == "") & (token != ""), F.lit("0")).otherwise(stripped)
    return token, stripped


def short_chrom_name(name: Column | str) -> Column:
    """Second '_' token without leading zeros ('Pfk3_07_v2' gives '7').

    A name without '_' is kept whole; a token of zeros only gives '0'.
    """
    name = _col(name)
    _, stripped = _chrom_token(name)
    return F.when(name.contains("_"), stripped).otherwise(name)


def compat_chrom_name(name: Column | str) -> Column:
    """As :func:`short_chrom_name`, but a token over two characters gives '1'."""
    name = _col(name)
    _, stripped = _chrom_token(name)
    return (F.when(~name.contains("_"), name)
            .when(F.length(stripped) > 2, F.lit("1"))
            .otherwise(stripped))


# --- allele frequency from INFO ---------------------------------------------

def _sum_numbers(text: Column) -> Column:
    """Sum of comma-separated numbers; null when any item is not a number.

    A single number (the usual case) is cast directly; only lists go through
    an array fold.
    """
    items = F.transform(F.split(text, ","), lambda x: x.try_cast("double"))
    folded = F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(~text.contains(","), F.lit(0.0) + text.try_cast("double")).otherwise(folded)


# First INFO entry whose key is exactly AF: 'AF' alone or 'AF=<value>'.
_AF_ENTRY = r"(?:^|;)(AF(?:=[^;]*)?)(?:;|$)"


def info_af(info: Column) -> Column:
    """Alternate allele frequency from the INFO entry whose key is exactly AF.

    The entry's comma-separated values are summed.  No AF entry gives 0.0; an
    entry without a value or with an item that is not a number gives null.
    """
    entry = F.regexp_extract(info, _AF_ENTRY, 1)
    number = _sum_numbers(F.substring(entry, 4, 1 << 30))
    return (F.when(entry == "", F.lit(0.0))
            .when(entry.startswith("AF="), number)
            .otherwise(F.lit(None).cast("double")))


def info_af_compat(info: Column) -> Column:
    """Frequency from the first text 'AF=' anywhere in INFO, up to the next ';'.

    An earlier 'MLEAF=' entry therefore wins.  No match gives 0.0.
    """
    number = _sum_numbers(F.regexp_extract(info, "AF=([^;]*)", 1))
    return F.when(info.contains("AF="), number).otherwise(F.lit(0.0))


def fold_maf(af: Column) -> Column:
    """Minor allele frequency: 1 - af above 0.5, else af (no clipping)."""
    return F.when(af > 0.5, F.lit(1.0) - af).otherwise(af)


def frequency_bin(freq: Column, width: float = 0.05) -> Column:
    """Integer part of freq / width in double arithmetic, with bin 0 merged into 1."""
    raw = (freq / F.lit(float(width))).try_cast("int")
    return F.when(raw == 0, F.lit(1)).otherwise(raw)


def expected_het(p: Column) -> Column:
    """Expected heterozygosity of a biallelic site: 1 - (p^2 + (1 - p)^2)."""
    q = F.lit(1.0) - p
    return F.lit(1.0) - (p * p + q * q)


# --- genotype cells ----------------------------------------------------------

def cell_gt(cell: Column) -> Column:
    """The genotype field: the cell up to its first ':'."""
    return F.substring_index(cell, ":", 1)


def gt_alleles(gt: Column) -> tuple[Column, Column]:
    """First and second allele of a genotype split on '/' or '|'."""
    parts = F.split(gt, "[/|]")
    return F.get(parts, 0), F.get(parts, 1)


def allele_code(allele: Column) -> Column:
    """Haplotype code of a VCF allele: '0' gives 1, '1' gives 2, anything else 0."""
    return (F.when(allele == "0", F.lit(1))
            .when(allele == "1", F.lit(2))
            .otherwise(F.lit(0)))


def cell_codes(cell: Column) -> Column:
    """struct(code1, code2) of a sample cell."""
    a1, a2 = gt_alleles(cell_gt(cell))
    return F.struct(allele_code(a1).alias("code1"), allele_code(a2).alias("code2"))


def cell_read_counts(cell: Column) -> Column:
    """struct(count_a, count_b, depth) from the colon fields of a cell.

    count_a = field 2 + field 3 and count_b = field 4 + field 5 (0-based).  All
    three are null when the cell has fewer than six fields or one of those four
    is not an integer.
    """
    parts = F.split(cell, ":")
    f2, f3, f4, f5 = (F.get(parts, i).try_cast("bigint") for i in (2, 3, 4, 5))
    ok = f2.isNotNull() & f3.isNotNull() & f4.isNotNull() & f5.isNotNull()
    count_a = F.when(ok, f2 + f3)
    count_b = F.when(ok, f4 + f5)
    return F.struct(count_a.alias("count_a"), count_b.alias("count_b"),
                    (count_a + count_b).alias("depth"))


def depth_maf(count_a: Column, count_b: Column, depth: Column) -> Column:
    """Within-sample minor allele frequency; null when depth is 0 or null."""
    return F.when(depth > 0, F.least(count_a, count_b) / depth)


def depth_het(count_a: Column, count_b: Column, depth: Column) -> Column:
    """Read-count heterozygosity 1 - ((a/n)^2 + (b/n)^2); null when n is 0 or null."""
    pa = count_a / depth
    pb = count_b / depth
    return F.when(depth > 0, F.lit(1.0) - (pa * pa + pb * pb))
