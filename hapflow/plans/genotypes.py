"""Jobs on nested genotype records: loading, coding, deduplication, marker map
and haplotypes (the Parquet route)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.operators import records as R
from hapflow.sources.genotypes import load_genotypes_validated, read_genotypes
from hapflow.sources.samples import scan_cohort_id_lists
from hapflow.sources.tables import read_table, table_path


def _genotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_genotypes(spark, table_path(tables_dir, "genotypes"))


def count_genotype_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of genotype records as loaded, before validation."""
    return spark.read.parquet(table_path(tables_dir, "genotypes")).agg(
        F.count(F.lit(1)).alias("n"))


def load_genotypes_validated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of the valid genotype records."""
    valid, _ = load_genotypes_validated(_genotypes(spark, tables_dir))
    return valid


def encode_genotype_alleles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Haplotype codes of the first two alleles of each valid record."""
    return R.encode_records(_genotypes(spark, tables_dir))


def dedup_genotype_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per sample and site with the largest code pair."""
    return R.dedup_calls(R.encode_records(_genotypes(spark, tables_dir)))


def genotype_snp_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker map of the valid genotype positions."""
    return R.genotype_snp_map(R.encode_records(_genotypes(spark, tables_dir)))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_cohort_id_lists(read_table(spark, tables_dir, "cohort_files"))


def genotypes_to_haplotypes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cohort haplotypes from genotype records, padded to every position."""
    return R.genotypes_to_haplotypes(R.encode_records(_genotypes(spark, tables_dir)),
                                     _members(spark, tables_dir))


def genotypes_to_haplotypes_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cohort haplotypes with the older coding and no padding."""
    return R.genotypes_to_haplotypes_compat(R.encode_records(_genotypes(spark, tables_dir)),
                                            _members(spark, tables_dir))


# --- reference SQL -----------------------------------------------------------

_VALID = """
valid AS (
  SELECT * FROM genotypes
  WHERE variant IS NOT NULL AND variant.contig.contigName IS NOT NULL
    AND variant.start IS NOT NULL AND alleles IS NOT NULL
)"""

_ENCODED = "WITH " + _VALID.strip() + """,
encoded AS (
  SELECT sampleId AS sample_id, variant.contig.contigName AS contig, variant.start + 1 AS pos,
         CASE alleles[1] WHEN 'Ref' THEN 1 WHEN 'Alt' THEN 2 ELSE 0 END AS code1,
         CASE alleles[2] WHEN 'Ref' THEN 1 WHEN 'Alt' THEN 2 ELSE 0 END AS code2,
         CASE alleles[1] WHEN 'Ref' THEN 1 ELSE 0 END AS compat_code1,
         CASE alleles[2] WHEN 'Ref' THEN 1 ELSE 0 END AS compat_code2
  FROM valid
)"""

COUNT_GENOTYPE_RECORDS_SQL = "SELECT count(*)::BIGINT AS n FROM genotypes"

LOAD_GENOTYPES_VALIDATED_SQL = "WITH " + _VALID.strip() + """
SELECT sampleId AS sample_id, variant.contig.contigName AS contig, variant.start + 1 AS pos,
       variant.referenceAllele AS ref, variant.alternateAllele AS alt,
       alleles[1] AS allele1, alleles[2] AS allele2, len(alleles)::INTEGER AS n_alleles,
       readDepth AS read_depth, genotypeQuality AS genotype_quality, phased
FROM valid
"""

ENCODE_GENOTYPE_ALLELES_SQL = _ENCODED + "\nSELECT * FROM encoded"

DEDUP_GENOTYPE_CALLS_SQL = _ENCODED + """
SELECT sample_id, contig, pos,
       max({'c1': code1, 'c2': code2}).c1 AS code1, max({'c1': code1, 'c2': code2}).c2 AS code2,
       count(*)::BIGINT AS n_records
FROM encoded GROUP BY sample_id, contig, pos
"""


def _short(c: str) -> str:
    from hapflow.plans.vcf import short_name_sql

    return short_name_sql(c)


GENOTYPE_SNP_MAP_SQL = _ENCODED + f""",
positions AS (
  SELECT DISTINCT contig, pos, {_short('contig')} AS chrom FROM encoded
),
indexed AS (
  SELECT *, (row_number() OVER (ORDER BY chrom, pos, contig) - 1)::BIGINT AS snp_index FROM positions
)
SELECT snp_index, 'F' || chrom || '_' || snp_index AS snp_id, chrom, pos,
       concat_ws(' ', 'F' || chrom || '_' || snp_index, chrom, pos::VARCHAR, '0', '0') AS line
FROM indexed
"""

GENOTYPES_TO_HAPLOTYPES_SQL = _ENCODED + """,
ids AS (
  SELECT DISTINCT left(file_name, length(file_name) - 12) AS cohort,
         regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS sample_id
  FROM cohort_files
  WHERE ends_with(file_name, '_samples.txt') AND regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> ''
),
positions AS (
  SELECT contig, pos, (row_number() OVER (PARTITION BY contig ORDER BY pos) - 1) AS pos_index
  FROM (SELECT DISTINCT contig, pos FROM encoded)
),
calls AS (
  SELECT sample_id, contig, pos, max({'c1': code1, 'c2': code2}) AS best
  FROM encoded WHERE sample_id IN (SELECT sample_id FROM ids) GROUP BY sample_id, contig, pos
),
present AS (
  SELECT DISTINCT i.cohort, i.sample_id FROM ids i JOIN calls c USING (sample_id)
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY cohort ORDER BY sample_id) - 1) AS r FROM present
),
grid AS (
  SELECT r.cohort, r.sample_id, r.r, p.contig, p.pos, p.pos_index,
         coalesce(c.best.c1, 0) AS code1, coalesce(c.best.c2, 0) AS code2
  FROM ranked r CROSS JOIN positions p
  LEFT JOIN calls c ON c.sample_id = r.sample_id AND c.contig = p.contig AND c.pos = p.pos
)
SELECT cohort, contig, (2 * r)::BIGINT AS hap_id, sample_id, list(code1 ORDER BY pos_index) AS codes
FROM grid GROUP BY cohort, contig, r, sample_id
UNION ALL
SELECT cohort, contig, (2 * r + 1)::BIGINT, sample_id, list(code2 ORDER BY pos_index)
FROM grid GROUP BY cohort, contig, r, sample_id
"""
