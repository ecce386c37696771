"""Jobs on the VCF haplotype route: marker maps, the haplotype panel, cohort
allele frequencies, haplotype file export and the selection scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators import haplotypes as Hp
from hapflow.operators import homozygosity as Z
from hapflow.operators.persist import checkpointed
from hapflow.plans.cohorts import cohort_members
from hapflow.sources.tables import table_path
from hapflow.sources.vcf import read_vcf_lines

# Chromosome exported by the haplotype-file job unless another is given.
DEFAULT_EXPORT_CHROM = "1"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))


def vcf_snp_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker map of distinct SNP sites."""
    return Hp.vcf_snp_map(_lines(spark, tables_dir))


def vcf_snp_map_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker map the older way (inverted filter, file order)."""
    return Hp.vcf_snp_map_compat(_lines(spark, tables_dir))


def haplotype_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long haplotype panel of every cohort over all SNP markers."""
    return Hp.haplotype_panel(_lines(spark, tables_dir), cohort_members(spark, tables_dir))


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel, materialised once for the scans that read it several times."""
    return checkpointed(haplotype_panel_job(spark, tables_dir))


def cohort_allele_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code counts and frequencies per cohort and marker."""
    return Hp.cohort_allele_frequency(haplotype_panel_job(spark, tables_dir))


def vcf_to_haplotype_files_job(spark: SparkSession, tables_dir: str,
                               chrom: str = DEFAULT_EXPORT_CHROM) -> DataFrame:
    """Haplotype lines of one chromosome per cohort."""
    haps, _ = Hp.vcf_to_haplotypes(_lines(spark, tables_dir), cohort_members(spark, tables_dir),
                                   chrom)
    return haps.drop("chrom")


def _columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel as one row per cohort and marker, a few bytes for each genotype, as the scans read it."""
    return Hp.haplotype_columns(_lines(spark, tables_dir), cohort_members(spark, tables_dir))


def ehhs_decay_profile_job(spark: SparkSession, tables_dir: str,
                           max_markers: int = Z.DEFAULT_MAX_MARKERS) -> DataFrame:
    """EHHS between each focal marker and its neighbours, per cohort."""
    prof = Z.ehhs_profile(_columns(spark, tables_dir), max_markers)
    return prof.select("cohort", "focal_index", "other_index", "distance", "n_haplotypes",
                       "hom", "ehhs")


def ehh_decay_by_allele_job(spark: SparkSession, tables_dir: str,
                            max_markers: int = Z.DEFAULT_MAX_MARKERS) -> DataFrame:
    """EHH per core allele between each focal marker and its neighbours."""
    curve = Z.ehh_by_allele(_columns(spark, tables_dir), max_markers)
    return curve.select("cohort", "focal_index", "core_code", "other_index", "distance",
                        "n_haplotypes", "ehh")


def scan_ies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrated site homozygosity per cohort and marker."""
    return Z.scan_ies(_columns(spark, tables_dir))


def scan_ihh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrated EHH per cohort, marker and core allele."""
    return Z.scan_ihh(_columns(spark, tables_dir))


def ihs_selection_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrated haplotype score per cohort and marker, standardised by frequency bin."""
    return Z.ihs(checkpointed(Z.scan_ihh(_columns(spark, tables_dir))))


def rsb_selection_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rsb between the two cohorts, per marker."""
    return Z.rsb(Z.scan_ies(_columns(spark, tables_dir)))


# --- reference SQL -----------------------------------------------------------

def _short(c: str) -> str:
    from hapflow.plans.vcf import short_name_sql

    return short_name_sql(c)


def _compat_name(c: str) -> str:
    from hapflow.plans.vcf import compat_name_sql

    return compat_name_sql(c)


_SNP_MARKERS_CTE = r"""
data AS (
  SELECT DISTINCT file_name, value FROM vcf_lines WHERE NOT starts_with(value, '#')
),
parsed AS (
  SELECT file_name, value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM data
),
snps AS (
  SELECT file_name, value, f, f[1] AS contig, TRY_CAST(f[2] AS BIGINT) AS pos, f[4] AS ref,
         f[5] AS alt
  FROM parsed
  WHERE length(f[4]) = 1
    AND list_bool_and(list_transform(string_split(f[5], ','),
                      lambda a: a IN ('A', 'C', 'G', 'T', 'N', '*')))
),
markers AS (
  SELECT *, (row_number() OVER (ORDER BY chrom, pos, ref, alt, file_name, sha256(value)) - 1)::BIGINT
            AS snp_index
  FROM (SELECT *, """ + _short("contig") + """ AS chrom FROM snps WHERE pos IS NOT NULL)
)
"""

VCF_SNP_MAP_SQL = "WITH " + _SNP_MARKERS_CTE.strip() + """
SELECT snp_index, 'F' || chrom || '_' || snp_index AS snp_id, chrom, pos,
       0::INTEGER AS ancestral, 0::INTEGER AS derived,
       concat_ws(' ', 'F' || chrom || '_' || snp_index, chrom, pos::VARCHAR, '0', '0') AS line
FROM markers
"""

VCF_SNP_MAP_COMPAT_SQL = r"""
WITH parsed AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE NOT contains(value, '#')
),
kept AS (
  SELECT *, """ + _compat_name("f[1]") + r""" AS chrom,
         (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS snp_index
  FROM parsed
  WHERE length(f[4]) < 2 AND NOT list_has_any(string_split(f[5], ','), ['A', 'C', 'G', 'T', 'N', '*'])
)
SELECT snp_index, 'F' || chrom || '_' || snp_index AS snp_id, chrom, f[2] AS pos,
       concat_ws(' ', 'F' || chrom || '_' || snp_index, chrom, f[2], '0', '0') AS line
FROM kept
"""


def _members_cte() -> str:
    from hapflow.plans.cohorts import _CSV_CTE, _SHEET_CTE

    return _SHEET_CTE.strip() + ",\n" + _CSV_CTE.strip() + """,
members AS (
  SELECT *, (row_number() OVER (PARTITION BY cohort ORDER BY sample_index) - 1) AS r
  FROM (SELECT DISTINCT c.cohort, s.sample_index, s.sample_id
        FROM samples s JOIN csv c ON s.accession = c.accession WHERE c.accession <> '')
)"""


_PANEL_CTE = _SNP_MARKERS_CTE.strip() + ",\n" + _members_cte() + """,
coded AS (
  SELECT m.cohort, m.r, m.sample_id, k.chrom, k.pos, k.snp_index,
         regexp_split_to_array(split_part(k.f[10 + m.sample_index], ':', 1), '[/|]') AS al
  FROM markers k, members m
  WHERE len(k.f) >= 10 + m.sample_index
),
panel AS (
  SELECT cohort, (2 * r)::BIGINT AS hap_id, sample_id, chrom, pos, snp_index,
         CASE al[1] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END AS code
  FROM coded
  UNION ALL
  SELECT cohort, (2 * r + 1)::BIGINT, sample_id, chrom, pos, snp_index,
         CASE al[2] WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 0 END
  FROM coded
)"""

HAPLOTYPE_PANEL_SQL = "WITH " + _PANEL_CTE + "\nSELECT * FROM panel"

COHORT_ALLELE_FREQUENCY_SQL = "WITH " + _PANEL_CTE + """,
counts AS (
  SELECT cohort, snp_index, code, count(*)::BIGINT AS n_code FROM panel WHERE code IN (1, 2)
  GROUP BY cohort, snp_index, code
)
SELECT cohort, snp_index, code, n_code, sum(n_code) OVER (PARTITION BY cohort, snp_index)::BIGINT AS n_called,
       n_code / sum(n_code) OVER (PARTITION BY cohort, snp_index) AS freq
FROM counts
"""

VCF_TO_HAPLOTYPE_FILES_SQL = "WITH " + _PANEL_CTE.replace(
    "(row_number() OVER (ORDER BY chrom, pos, ref, alt, file_name, sha256(value)) - 1)::BIGINT",
    "(row_number() OVER (PARTITION BY chrom ORDER BY pos, ref, alt, file_name, sha256(value)) - 1)::BIGINT"
) + f"""
SELECT cohort, hap_id, sample_id,
       hap_id::VARCHAR || ' ' || string_agg(code::VARCHAR || ' ', '' ORDER BY snp_index) AS line
FROM panel WHERE chrom = '{DEFAULT_EXPORT_CHROM}'
GROUP BY cohort, hap_id, sample_id
"""
