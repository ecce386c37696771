"""Readers for VCF text.

The central input is a *lines* table: ``line_id, file_name, line_no, value``,
one row per line of a VCF file with its 1-based number in that file.  It is
read either from a Parquet table of that shape or from raw text files, in which
case the line numbers are reconstructed from the file splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hapflow.functions import vcf as V
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.numbering import dense_index

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def read_vcf_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a lines table from Parquet, or number the lines of VCF text files.

    Paths ending in ``.parquet`` are read as a table of ``LINES_SCHEMA``;
    anything else is read as text (gzip is decompressed by Spark).
    """
    paths = [path] if isinstance(path, str) else list(path)
    if all(p.rstrip("/").endswith(".parquet") for p in paths):
        return spread(spark.read.parquet(*paths).select(*LINES_SCHEMA.fieldNames()))
    return read_text_lines(spark, paths)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than there are cores.

    Parsing VCF lines is CPU-bound, and a small file of a few row groups would
    otherwise keep most cores idle.  Inputs that already span enough splits
    (any large input) are returned unchanged, so nothing extra is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per line of text files, numbered from 1 in each file.

    ``file_name`` is the full path: folders may hold files of the same name.

    A text split is read by one task in file order, so inside a split the
    monotonically increasing id is consecutive: a line's number within its
    split is its id minus the split's smallest id.  A split's offset within its
    file is the running sum of the sizes of the file's earlier splits, computed
    on the small per-split table.
    """
    raw = (spark.read.text(list(paths))
           .select(F.col("value"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("_path", "_split").agg(F.min("_id").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_split", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = raw.join(broadcast_if_small(splits), ["_path", "_split"])
    return numbered.select(
        F.col("_id").alias("line_id"),
        F.col("_path").alias("file_name"),
        (F.col("_off") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        F.col("value"))


def number_lines(lines: DataFrame, index_col: str = "line_index") -> DataFrame:
    """Dense 0-based index over all lines ordered by file name, then line number."""
    return dense_index(lines, ["file_name", "line_no"], index_col=index_col)


def data_lines(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Data lines with their tab fields in ``fields``.

    By default a data line is one that does not start with '#'; with
    ``compat=True`` a '#' anywhere in the line drops it.
    """
    keep = V.is_data_line_compat("value") if compat else V.is_data_line("value")
    return lines.filter(keep).withColumn("fields", V.split_fields("value"))


def scan_vcf_sites(lines: DataFrame) -> DataFrame:
    """Typed site rows with the fixed columns and the list of sample cells."""
    d = data_lines(lines)
    f = F.col("fields")
    return d.select(
        "line_id",
        V.field(f, 0).alias("chrom"),
        V.as_long(V.field(f, 1)).alias("pos"),
        V.field(f, 2).alias("id"),
        V.field(f, 3).alias("ref"),
        F.split(V.field(f, 4), ",").alias("alts"),
        V.field(f, 5).try_cast("double").alias("qual"),
        V.field(f, 6).alias("filter"),
        V.field(f, 7).alias("info"),
        V.field(f, 8).alias("format"),
        V.sample_cells(f).alias("cells"),
    )


def vcf_header_samples(lines: DataFrame) -> DataFrame:
    """Per file, the sample names of its first '#CHROM' line as an array.

    Columns: ``file_name, samples``.  Files without such a line give no row.
    """
    headers = lines.filter(V.is_header_line("value"))
    first = headers.groupBy("file_name").agg(
        F.min_by("value", "line_no").alias("value"))
    return first.select("file_name",
                        V.sample_cells(V.split_fields("value")).alias("samples"))


def scan_vcf_sample_columns(lines: DataFrame) -> DataFrame:
    """One row per file and sample: ``file_name, sample_index, sample_id``."""
    return vcf_header_samples(lines).select(
        "file_name", F.posexplode("samples").alias("sample_index", "sample_id")
    ).withColumn("sample_index", F.col("sample_index").cast("bigint"))


def split_samples_at(samples: DataFrame, n: int = 1000) -> DataFrame:
    """Two cohorts by position: sample_index below ``n`` is 'pop1', the rest 'pop2'."""
    return samples.withColumn(
        "cohort", F.when(F.col("sample_index") < n, F.lit("pop1")).otherwise(F.lit("pop2")))


# Checks of validate_vcf_lines, in the order they are applied.
VALIDATION_REASONS = ["too_few_fields", "bad_pos", "bad_ref", "bad_alt", "cell_count",
                      "bad_format"]


def validate_vcf_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``valid`` and the first failing check as ``reason``.

    Returns ``line_id, valid, reason`` plus the parsed ``fields``.  The sample
    count of each file comes from its first '#CHROM' line; a file without one
    fails the cell-count check.
    """
    counts = vcf_header_samples(lines).select(
        "file_name", F.size("samples").alias("_n_samples"))
    d = data_lines(lines).join(broadcast_if_small(counts), "file_name", "left")
    f = F.col("fields")
    n = F.size(f)
    pos, ref, alt, fmt = V.field(f, 1), V.field(f, 3), V.field(f, 4), V.field(f, 8)
    item = r"([ACGTNacgtn]+|\*)"
    alt_item_ok = alt.rlike(f"^{item}(,{item})*$")
    reason = (F.when(n < 10, F.lit("too_few_fields"))
              .when(~(pos.rlike("^[0-9]+$") & (V.as_long(pos) > 0))
                    | V.as_long(pos).isNull(), F.lit("bad_pos"))
              .when(~ref.rlike("^[ACGTNacgtn]+$"), F.lit("bad_ref"))
              .when(~((alt == ".") | alt_item_ok), F.lit("bad_alt"))
              .when(F.col("_n_samples").isNull() | (n - 9 != F.col("_n_samples")),
                    F.lit("cell_count"))
              .when(~fmt.startswith("GT"), F.lit("bad_format")))
    return d.select("line_id", "file_name", "line_no", "value", "fields",
                    reason.isNull().alias("valid"), reason.alias("reason"))
