"""Sample sheets and cohort lists.

The sample sheet is a TSV (``sample, accession, population, year, comment``)
whose row order defines each sample's 0-based index, the position of its cell
among a VCF line's sample columns.  Cohort lists come as CSV files with the
accession in the third column, or as plain lists of sample ids.  Both arrive as
lines tables (``file_name, line_no, value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.operators.numbering import dense_index


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, including tabs and carriage returns."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _sheet_rows(sheet: DataFrame, header_prefix: str) -> DataFrame:
    """Sample lines in file order as ``sample_index`` and tab ``parts``; only the first line can be a header."""
    first_line_no = sheet.agg(F.min("line_no")).scalar()
    body = sheet.filter(~((F.col("line_no") == first_line_no)
                          & F.col("value").startswith(header_prefix)))
    return dense_index(body, ["line_no"], index_col="sample_index").select(
        "sample_index", F.split("value", "\t").alias("parts"))


def scan_sample_metadata(sheet: DataFrame, header_prefix: str = "sample") -> DataFrame:
    """Samples with a 0-based index in file order after the header.

    Only the first line is tested against ``header_prefix``; a later line whose
    id starts the same way is a real sample.  Columns: ``sample_index,
    sample_id, accession, population``.
    """
    return _sheet_rows(sheet, header_prefix).select(
        "sample_index", *[strip_ws(F.get("parts", i)).alias(name)
                          for i, name in enumerate(["sample_id", "accession", "population"])])


def scan_sample_years(sheet: DataFrame, header_prefix: str = "sample") -> DataFrame:
    """``sample_index, population, year`` of every sample; a year that is no integer is null."""
    return _sheet_rows(sheet, header_prefix).select(
        "sample_index", strip_ws(F.get("parts", 2)).alias("population"),
        strip_ws(F.get("parts", 3)).try_cast("int").alias("year"))


def scan_sample_metadata_compat(sheet: DataFrame, header_prefix: str = "sample") -> DataFrame:
    """The older reading: every line starting with ``header_prefix`` is dropped.

    Fields are kept as written.  Columns: ``sample_index, sample_id, accession``.
    """
    body = sheet.filter(~F.col("value").startswith(header_prefix))
    indexed = dense_index(body, ["line_no"], index_col="sample_index")
    parts = F.split("value", "\t")
    return indexed.select("sample_index", F.get(parts, 0).alias("sample_id"),
                          F.get(parts, 1).alias("accession"))


def _cohort_files(cohort_lines: DataFrame, suffix: str) -> DataFrame:
    return cohort_lines.filter(F.col("file_name").endswith(suffix)).withColumn(
        "cohort", F.expr(f"left(file_name, length(file_name) - {len(suffix)})"))


def scan_cohort_csv(cohort_lines: DataFrame, suffix: str = ".csv",
                    header_prefix: str = "Population") -> DataFrame:
    """Distinct ``(cohort, accession)`` pairs from CSV cohort files.

    Header lines (starting with ``header_prefix``) are skipped in every file;
    the accession is the third comma field with white space removed.
    """
    csv = _cohort_files(cohort_lines, suffix)
    parts = F.split("value", ",")
    rows = csv.filter(~F.col("value").startswith(header_prefix)).select(
        "cohort", F.when(F.size(parts) >= 3, strip_ws(F.get(parts, 2))).alias("accession"))
    return rows.filter(F.col("accession").isNotNull() & (F.col("accession") != "")) \
               .distinct()


def scan_cohort_id_lists(cohort_lines: DataFrame, suffix: str = "_samples.txt") -> DataFrame:
    """Distinct ``(cohort, sample_id)`` pairs from one-id-per-line files."""
    ids = _cohort_files(cohort_lines, suffix).select(
        "cohort", strip_ws(F.col("value")).alias("sample_id"))
    return ids.filter(F.col("sample_id") != "").distinct()


def scan_cohort_index_list(index_lines: DataFrame, cohort_col: str = "cohort") -> DataFrame:
    """Distinct ``(cohort, sample_index)`` from one-index-per-line files.

    ``index_lines`` holds ``cohort`` and ``value``; lines that are not an
    integer are skipped.
    """
    idx = strip_ws(F.col("value")).try_cast("bigint")
    return index_lines.select(F.col(cohort_col).alias("cohort"), idx.alias("sample_index")) \
        .filter(F.col("sample_index").isNotNull()).distinct()


def resolve_cohort_indices(samples: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Sample-sheet rows whose accession is in a cohort's list.

    ``cohorts`` holds ``(cohort, accession)``; repeats in a list add nothing.
    Columns: ``cohort, sample_index, sample_id, accession``.
    """
    pairs = cohorts.select("cohort", "accession").distinct()
    return samples.join(pairs, "accession").select(
        "cohort", "sample_index", "sample_id", "accession")


def rank_members(members: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each member within its cohort.

    Cohort lists are bounded by the sample sheet, so one window per cohort is
    small.
    """
    w = Window.partitionBy("cohort").orderBy(order_col)
    return members.withColumn(rank_col, (F.row_number().over(w) - 1).cast("bigint"))
