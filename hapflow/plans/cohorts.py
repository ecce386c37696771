"""Jobs on sample sheets, cohort lists and cohort selection.

Cohort membership comes either from CSV files of accessions, resolved to
sample-sheet indices (the VCF route), or from lists of sample ids (the
genotype-record route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.operators.calls import explode_calls
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.records import encode_records, select_cohort_records
from hapflow.sources import samples as S
from hapflow.sources.genotypes import read_genotypes
from hapflow.sources.tables import read_table, table_path
from hapflow.sources.vcf import read_vcf_lines


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each CSV cohort with their sample-sheet index.

    Columns: ``cohort, sample_index, sample_id, accession``.
    """
    samples = S.scan_sample_metadata(read_table(spark, tables_dir, "sample_sheet"))
    cohorts = S.scan_cohort_csv(read_table(spark, tables_dir, "cohort_files"))
    return S.resolve_cohort_indices(samples, cohorts)


def scan_sample_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the sample sheet with their 0-based index."""
    return S.scan_sample_metadata(read_table(spark, tables_dir, "sample_sheet"))


def scan_cohort_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accession lists of the CSV cohort files."""
    return S.scan_cohort_csv(read_table(spark, tables_dir, "cohort_files"))


def scan_cohort_id_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-id lists of the '_samples.txt' cohort files."""
    return S.scan_cohort_id_lists(read_table(spark, tables_dir, "cohort_files"))


def cohort_index_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort members resolved to sample-sheet indices."""
    return cohort_members(spark, tables_dir)


def cohort_index_files_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort indices the older way: every sheet line starting 'sample' dropped,
    fields as written, and only the first cohort file skipping its header."""
    sheet = read_table(spark, tables_dir, "sample_sheet")
    lines = read_table(spark, tables_dir, "cohort_files")
    samples = S.scan_sample_metadata_compat(sheet)
    first_csv = lines.filter(F.col("file_name").endswith(".csv")).agg(
        F.min("file_name")).scalar()
    csv = lines.filter(F.col("file_name").endswith(".csv"))
    cohorts = csv.withColumn("cohort", F.expr("left(file_name, length(file_name) - 4)")) \
        .filter(~((F.col("file_name") == first_csv) & F.col("value").startswith("Population"))) \
        .select("cohort", F.get(F.split("value", ","), 2).alias("accession")).distinct()
    return samples.join(cohorts, "accession").select("cohort", "sample_index").distinct()


def select_cohort_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VCF calls of each cohort's members, located by sample-sheet index."""
    lines = read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))
    members = broadcast_if_small(cohort_members(spark, tables_dir).select(
        "cohort", "sample_index", "sample_id"))
    return explode_calls(lines).join(members, "sample_index").select(
        "cohort", "line_id", "sample_index", "sample_id", "code1", "code2")


def select_cohort_genotypes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, coded genotype records of each cohort's members."""
    encoded = encode_records(read_genotypes(spark, table_path(tables_dir, "genotypes")))
    members = S.scan_cohort_id_lists(read_table(spark, tables_dir, "cohort_files"))
    return select_cohort_records(encoded, members).select(
        "cohort", "sample_id", "contig", "pos", "code1", "code2")


# --- reference SQL -----------------------------------------------------------

_SHEET_CTE = r"""
sheet_lines AS (
  SELECT line_no, value FROM sample_sheet
  WHERE NOT (line_no = (SELECT min(line_no) FROM sample_sheet) AND starts_with(value, 'sample'))
),
samples AS (
  SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS sample_index,
         regexp_replace(string_split(value, chr(9))[1], '^\s+|\s+$', '', 'g') AS sample_id,
         regexp_replace(string_split(value, chr(9))[2], '^\s+|\s+$', '', 'g') AS accession,
         regexp_replace(string_split(value, chr(9))[3], '^\s+|\s+$', '', 'g') AS population
  FROM sheet_lines
)
"""

_CSV_CTE = r"""
csv AS (
  SELECT DISTINCT left(file_name, length(file_name) - 4) AS cohort,
         regexp_replace(string_split(value, ',')[3], '^\s+|\s+$', '', 'g') AS accession
  FROM cohort_files
  WHERE ends_with(file_name, '.csv') AND NOT starts_with(value, 'Population')
    AND len(string_split(value, ',')) >= 3
)
"""

SCAN_SAMPLE_METADATA_SQL = "WITH " + _SHEET_CTE.strip() + "\nSELECT * FROM samples"

SCAN_COHORT_CSV_SQL = "WITH " + _CSV_CTE.strip() + "\nSELECT cohort, accession FROM csv WHERE accession <> ''"

SCAN_COHORT_ID_LISTS_SQL = r"""
SELECT DISTINCT left(file_name, length(file_name) - 12) AS cohort,
       regexp_replace(value, '^\s+|\s+$', '', 'g') AS sample_id
FROM cohort_files
WHERE ends_with(file_name, '_samples.txt') AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
"""

COHORT_INDEX_FILES_SQL = "WITH " + _SHEET_CTE.strip() + ",\n" + _CSV_CTE.strip() + """
SELECT DISTINCT c.cohort, s.sample_index, s.sample_id, s.accession
FROM samples s JOIN csv c ON s.accession = c.accession
WHERE c.accession <> ''
"""

COHORT_INDEX_FILES_COMPAT_SQL = r"""
WITH samples AS (
  SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS sample_index,
         string_split(value, chr(9))[2] AS accession
  FROM sample_sheet WHERE NOT starts_with(value, 'sample')
),
csv AS (
  SELECT left(file_name, length(file_name) - 4) AS cohort, string_split(value, ',')[3] AS accession
  FROM cohort_files
  WHERE ends_with(file_name, '.csv')
    AND NOT (file_name = (SELECT min(file_name) FROM cohort_files WHERE ends_with(file_name, '.csv'))
             AND starts_with(value, 'Population'))
)
SELECT DISTINCT c.cohort, s.sample_index FROM samples s JOIN csv c ON s.accession = c.accession
"""

SELECT_COHORT_CALLS_SQL = "WITH " + _SHEET_CTE.strip() + ",\n" + _CSV_CTE.strip() + r""",
members AS (
  SELECT DISTINCT c.cohort, s.sample_index, s.sample_id
  FROM samples s JOIN csv c ON s.accession = c.accession WHERE c.accession <> ''
),
parsed AS (
  SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(value, '#')
),
cells AS (
  SELECT line_id, UNNEST(range(0, len(f) - 9))::BIGINT AS sample_index,
         UNNEST(list_slice(f, 10, len(f))) AS cell
  FROM parsed
),
coded AS (
  SELECT *, regexp_split_to_array(split_part(cell, ':', 1), '[/|]') AS al FROM cells
)
SELECT m.cohort, c.line_id, c.sample_index, m.sample_id,
       CASE al[1] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code1,
       CASE al[2] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code2
FROM coded c JOIN members m USING (sample_index)
"""

SELECT_COHORT_GENOTYPES_SQL = "WITH ids AS (" + SCAN_COHORT_ID_LISTS_SQL + """)
SELECT i.cohort, g.sampleId AS sample_id, g.variant.contig.contigName AS contig,
       g.variant.start + 1 AS pos,
       CASE g.alleles[1] WHEN 'Ref' THEN 1 WHEN 'Alt' THEN 2 ELSE 0 END AS code1,
       CASE g.alleles[2] WHEN 'Ref' THEN 1 WHEN 'Alt' THEN 2 ELSE 0 END AS code2
FROM genotypes g JOIN ids i ON g.sampleId = i.sample_id
WHERE g.variant IS NOT NULL AND g.variant.contig.contigName IS NOT NULL
  AND g.variant.start IS NOT NULL AND g.alleles IS NOT NULL
"""
