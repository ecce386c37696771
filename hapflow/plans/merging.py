"""Single-sample VCF files merged into one multi-sample VCF per chromosome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators.merging import merge_sample_vcfs, merged_names, unmergeable_lines, vcf_text
from hapflow.operators.persist import checkpointed
from hapflow.session import scratch_path
from hapflow.sources.sinks import write_text_per_group
from hapflow.sources.tables import table_path
from hapflow.sources.vcf import read_vcf_lines


def write_merged_vcfs(lines: DataFrame, out: str) -> DataFrame:
    """Merge and write: ``<out>/vcf`` gets a file per chromosome, ``<out>/quarantine`` the lines left out.

    Returns one row per site: ``chrom, pos, ref, alt, cells, n_alleles, alt_freq``.
    """
    names = merged_names(lines)
    merged = checkpointed(merge_sample_vcfs(lines, names))
    write_text_per_group(vcf_text(merged, names), "value", ["chrom"], ["pos", "ref", "alt"], f"{out}/vcf")
    unmergeable_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return merged.drop("format")


def merge_sample_vcfs_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The multi-sample VCF of samples that were called on their own, with their allele frequencies.

    Files go to ``out``, by default a fresh folder in the shared one.
    """
    return write_merged_vcfs(read_vcf_lines(spark, table_path(tables_dir, "sample_vcf_lines")),
                             out or scratch_path(spark, "merged-vcf"))


MERGE_SAMPLE_VCFS_SQL = r"""
WITH header AS (
  SELECT file_name, string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9))[10] AS sample_id
  FROM sample_vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
data AS (
  SELECT file_name, line_no, sample_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f,
         TRY_CAST(f[2] AS BIGINT) AS pos
  FROM sample_vcf_lines JOIN header USING (file_name)
  WHERE NOT starts_with(value, '#') AND sample_id IS NOT NULL
),
first AS (
  SELECT f[1] AS chrom, pos, f[4] AS ref, f[5] AS alt, sample_id,
         arg_min(coalesce(f[10], './.'), {'file': file_name, 'line': line_no}) AS cell
  FROM data WHERE pos IS NOT NULL GROUP BY ALL
),
sites AS (SELECT DISTINCT chrom, pos, ref, alt FROM first),
names AS (SELECT DISTINCT sample_id FROM header WHERE sample_id IS NOT NULL),
filled AS (
  SELECT s.*, n.sample_id, coalesce(c.cell, './.') AS cell,
         list_filter(regexp_split_to_array(split_part(coalesce(c.cell, './.'), ':', 1), '[/|]'),
                     lambda a: regexp_full_match(a, '[0-9]+')) AS called
  FROM sites s CROSS JOIN names n LEFT JOIN first c
    ON c.sample_id = n.sample_id AND c.pos = s.pos AND c.chrom = s.chrom
   AND c.ref IS NOT DISTINCT FROM s.ref AND c.alt IS NOT DISTINCT FROM s.alt
)
SELECT chrom, pos, ref, alt, list(cell ORDER BY sample_id) AS cells, sum(len(called))::BIGINT AS n_alleles,
       sum(len(list_filter(called, lambda a: NOT regexp_full_match(a, '0+')))) / nullif(sum(len(called)), 0) AS alt_freq
FROM filled GROUP BY chrom, pos, ref, alt
"""
