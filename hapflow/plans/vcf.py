"""Jobs that scan, validate and reshape VCF text.

Each ``*_job(spark, tables_dir)`` reads ``vcf_lines`` (and ``genotypes``
where noted) from ``tables_dir``; the ``*_SQL`` constants state the results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators import calls as C
from hapflow.sources import vcf as S
from hapflow.sources.genotypes import read_genotypes
from hapflow.sources.tables import table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))


def _genotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_genotypes(spark, table_path(tables_dir, "genotypes"))


def scan_text_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines numbered densely in file-name, then line-number order."""
    return S.number_lines(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "line_index", "value")


def scan_vcf_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed VCF site rows with their sample cells."""
    return S.scan_vcf_sites(_lines(spark, tables_dir))


def scan_vcf_sample_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample names of each file's '#CHROM' line, numbered from 0."""
    return S.scan_vcf_sample_columns(_lines(spark, tables_dir))


def split_samples_at_index_job(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Header samples split into 'pop1' (index below n) and 'pop2'."""
    return S.split_samples_at(S.scan_vcf_sample_columns(_lines(spark, tables_dir)), n)


def validate_vcf_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line with its validity and first failing check."""
    return S.validate_vcf_lines(_lines(spark, tables_dir)).select("line_id", "valid", "reason")


def filter_snp_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-nucleotide variant sites."""
    return C.filter_snp_sites(_lines(spark, tables_dir))


def filter_snp_sites_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites kept by the older, inverted filter."""
    return C.filter_snp_sites(_lines(spark, tables_dir), compat=True)


def normalize_chromosome_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and older chromosome names of every contig in the inputs."""
    return C.contig_names(_lines(spark, tables_dir), _genotypes(spark, tables_dir))


def explode_vcf_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per data line and sample cell, with allele codes."""
    return C.explode_calls(_lines(spark, tables_dir))


def vcf_to_calls_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long calls table of distinct data lines."""
    return C.vcf_to_calls_table(_lines(spark, tables_dir))


def count_lines_containing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines containing 'a' and lines containing 'b'."""
    return C.count_lines_containing(_lines(spark, tables_dir), ("a", "b"))


def approx_distinct_sites_per_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct positions per contig in VCF lines and genotypes."""
    return C.approx_distinct_sites_per_contig(_lines(spark, tables_dir),
                                              _genotypes(spark, tables_dir))


def approx_maf_quantiles_per_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate MAF deciles per contig."""
    return C.approx_maf_quantiles_per_contig(_lines(spark, tables_dir))


# --- reference SQL -----------------------------------------------------------

_PARSED = r"""parsed AS (
  SELECT line_id, file_name, line_no, value,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(value, '#')
)"""

SCAN_TEXT_LINES_SQL = """
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS line_index,
       value
FROM vcf_lines
"""

SCAN_VCF_SITES_SQL = "WITH " + _PARSED + """
SELECT line_id, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[3] AS id, f[4] AS ref,
       string_split(f[5], ',') AS alts, TRY_CAST(f[6] AS DOUBLE) AS qual, f[7] AS filter,
       f[8] AS info, f[9] AS format,
       CASE WHEN len(f) > 9 THEN f[10:] ELSE []::VARCHAR[] END AS cells
FROM parsed
"""

SCAN_VCF_SAMPLE_COLUMNS_SQL = r"""
WITH header AS (
  SELECT file_name,
         string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
)
SELECT file_name, UNNEST(range(0, len(f) - 9))::BIGINT AS sample_index,
       UNNEST(list_slice(f, 10, len(f))) AS sample_id
FROM header
"""

SPLIT_SAMPLES_AT_INDEX_SQL = "SELECT *, CASE WHEN sample_index < 1000 THEN 'pop1' ELSE 'pop2' END AS cohort FROM (" \
    + SCAN_VCF_SAMPLE_COLUMNS_SQL + ")"

VALIDATE_VCF_LINES_SQL = r"""
WITH header AS (
  SELECT file_name,
         len(string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9))) - 9 AS n_samples
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
""" + _PARSED + """,
checked AS (
  SELECT p.line_id,
    CASE WHEN len(f) < 10 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[2], '[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
              OR TRY_CAST(f[2] AS BIGINT) <= 0 THEN 'bad_pos'
         WHEN NOT regexp_full_match(f[4], '[ACGTNacgtn]+') THEN 'bad_ref'
         WHEN NOT (f[5] = '.' OR list_bool_and(list_transform(string_split(f[5], ','),
                   lambda a: regexp_full_match(a, '[ACGTNacgtn]+') OR a = '*'))) THEN 'bad_alt'
         WHEN h.n_samples IS NULL OR len(f) - 9 <> h.n_samples THEN 'cell_count'
         WHEN NOT starts_with(f[9], 'GT') THEN 'bad_format'
    END AS reason
  FROM parsed p LEFT JOIN header h USING (file_name)
)
SELECT line_id, reason IS NULL AS valid, reason FROM checked
"""

FILTER_SNP_SITES_SQL = "WITH " + _PARSED + """
SELECT line_id, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref, f[5] AS alt
FROM parsed
WHERE length(f[4]) = 1
  AND list_bool_and(list_transform(string_split(f[5], ','),
                    lambda a: a IN ('A', 'C', 'G', 'T', 'N', '*')))
"""

FILTER_SNP_SITES_COMPAT_SQL = r"""
WITH parsed AS (
  SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE NOT contains(value, '#')
)
SELECT line_id, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref, f[5] AS alt
FROM parsed
WHERE length(f[4]) < 2
  AND NOT list_has_any(string_split(f[5], ','), ['A', 'C', 'G', 'T', 'N', '*'])
"""

# Short chromosome name of a contig column ``c`` (as a SQL expression).
def short_name_sql(c: str) -> str:
    tok = f"split_part({c}, '_', 2)"
    stripped = f"regexp_replace({tok}, '^0+', '')"
    return (f"CASE WHEN NOT contains({c}, '_') THEN {c} "
            f"WHEN {stripped} = '' AND {tok} <> '' THEN '0' ELSE {stripped} END")


def compat_name_sql(c: str) -> str:
    stripped = f"regexp_replace(split_part({c}, '_', 2), '^0+', '')"
    return (f"CASE WHEN NOT contains({c}, '_') THEN {c} "
            f"WHEN length({stripped}) > 2 THEN '1' ELSE ({short_name_sql(c)}) END")


NORMALIZE_CHROMOSOME_NAMES_SQL = "WITH " + _PARSED + f""",
contigs AS (
  SELECT f[1] AS contig FROM parsed
  UNION SELECT variant.contig.contigName FROM genotypes
)
SELECT contig, {short_name_sql('contig')} AS short_name, {compat_name_sql('contig')} AS compat_name
FROM contigs WHERE contig IS NOT NULL
"""

EXPLODE_VCF_CALLS_SQL = "WITH " + _PARSED + """,
cells AS (
  SELECT line_id, UNNEST(range(0, len(f) - 9))::BIGINT AS sample_index,
         UNNEST(list_slice(f, 10, len(f))) AS cell
  FROM parsed
),
gts AS (
  SELECT *, regexp_split_to_array(split_part(cell, ':', 1), '[/|]') AS al,
         contains(split_part(cell, ':', 1), '|') AS phased
  FROM cells
)
SELECT line_id, sample_index, cell, al[1] AS a1, al[2] AS a2,
       CASE al[1] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code1,
       CASE al[2] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code2,
       phased
FROM gts
"""

VCF_TO_CALLS_TABLE_SQL = r"""
WITH data AS (
  SELECT DISTINCT file_name, value FROM vcf_lines WHERE NOT starts_with(value, '#')
),
parsed AS (
  SELECT file_name, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM data
),
header AS (
  SELECT file_name,
         string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9)) AS h
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
cells AS (
  SELECT p.f[1] AS chrom, TRY_CAST(p.f[2] AS BIGINT) AS pos, p.f[4] AS ref, p.f[5] AS alt,
         UNNEST(list_slice(p.f, 10, len(p.f))) AS cell,
         UNNEST(range(0, len(p.f) - 9)) AS sample_index, h.h
  FROM parsed p JOIN header h USING (file_name)
),
named AS (
  SELECT *, h[10 + sample_index] AS sample_id,
         regexp_split_to_array(split_part(cell, ':', 1), '[/|]') AS al,
         string_split(cell, ':') AS parts
  FROM cells
)
SELECT chrom, """ + short_name_sql("chrom") + r""" AS chrom_short, pos, ref, alt, sample_id,
       split_part(cell, ':', 1) AS gt,
       CASE al[1] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code1,
       CASE al[2] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code2,
       TRY_CAST(parts[3] AS BIGINT) + TRY_CAST(parts[4] AS BIGINT)
         + TRY_CAST(parts[5] AS BIGINT) + TRY_CAST(parts[6] AS BIGINT) AS depth
FROM named WHERE sample_id IS NOT NULL
"""

COUNT_LINES_CONTAINING_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a'))::BIGINT AS n FROM vcf_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b'))::BIGINT FROM vcf_lines
"""

# Exact counts behind the approximate ones, for checking the error bound.
DISTINCT_SITES_PER_CONTIG_EXACT_SQL = "WITH " + _PARSED + """,
positions AS (
  SELECT f[1] AS contig, TRY_CAST(f[2] AS BIGINT) AS pos FROM parsed
  UNION ALL
  SELECT variant.contig.contigName, variant.start + 1 FROM genotypes
)
SELECT contig, count(DISTINCT pos)::BIGINT AS n_positions
FROM positions WHERE contig IS NOT NULL AND pos IS NOT NULL GROUP BY contig
"""
