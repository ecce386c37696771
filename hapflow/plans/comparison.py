"""Jobs that compare cohorts, samples and call stores before or after a selection scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators import comparison as C
from hapflow.operators.clones import clone_groups
from hapflow.operators.persist import checkpointed
from hapflow.operators.records import encode_records
from hapflow.plans.cohorts import cohort_members
from hapflow.plans.genotypes import DEDUP_GENOTYPE_CALLS_SQL
from hapflow.plans.haplotypes import _PANEL_CTE, _SNP_MARKERS_CTE
from hapflow.plans.vcf import VCF_TO_CALLS_TABLE_SQL
from hapflow.session import scratch_path
from hapflow.sources.genotypes import read_genotypes
from hapflow.sources.sinks import write_ordered_text
from hapflow.sources.tables import read_table, table_path
from hapflow.sources.vcf import read_vcf_lines


def gene_fst_between_cohorts_job(spark: SparkSession, tables_dir: str, cohort1: str = "kessa",
                                 cohort2: str = "moruli") -> DataFrame:
    """How far the allele frequencies of two cohorts have drifted apart, per annotated gene."""
    return C.gene_fst(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                      cohort_members(spark, tables_dir), read_table(spark, tables_dir, "site_annotations"),
                      cohort1, cohort2)


def reconcile_vcf_genotypes_job(spark: SparkSession, tables_dir: str,
                                differences_path: str | None = None) -> DataFrame:
    """Agreement of the genotype records with the VCF text, per sample and contig.

    The calls that differ or stand on one side only are written as Parquet to
    ``differences_path``, by default a fresh folder in the shared one.
    """
    compared = checkpointed(C.compare_call_stores(
        read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
        encode_records(read_genotypes(spark, table_path(tables_dir, "genotypes")))))
    compared.filter("status <> 'same'").write.parquet(
        differences_path or scratch_path(spark, "call-differences"))
    return C.summarize_call_stores(compared)


def sample_pair_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genotype similarity of every pair of samples, to find clones and repeated sequencing."""
    return C.sample_pair_similarity(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")))


def write_clone_groups(lines: DataFrame, chosen_path: str) -> DataFrame:
    """Clone groups of all samples; the chosen ones are written as an id list, one per line."""
    groups = checkpointed(clone_groups(lines))
    write_ordered_text(groups.filter("chosen"), "sample_id", ["sample_id"], chosen_path)
    return groups


def clone_groups_job(spark: SparkSession, tables_dir: str, chosen_path: str | None = None) -> DataFrame:
    """Samples that carry the same clone, and one of each group for a selection scan.

    The id list goes to ``chosen_path``, by default a fresh folder in the shared one.
    """
    return write_clone_groups(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                              chosen_path or scratch_path(spark, "chosen-samples"))


# --- reference SQL -----------------------------------------------------------

GENE_FST_BETWEEN_COHORTS_SQL = "WITH " + _PANEL_CTE + """,
counts AS (
  SELECT cohort, snp_index, count(*) FILTER (WHERE code IN (1, 2)) AS n,
         count(*) FILTER (WHERE code = 2) AS n_alt
  FROM panel GROUP BY cohort, snp_index
),
frequencies AS (
  SELECT a.snp_index, a.n AS n1, b.n AS n2, a.n_alt / a.n AS p1, b.n_alt / b.n AS p2
  FROM counts a JOIN counts b ON a.snp_index = b.snp_index AND a.cohort = 'kessa' AND b.cohort = 'moruli'
  WHERE a.n >= 2 AND b.n >= 2
),
genes AS (
  SELECT DISTINCT key, gene.gene_id AS gene_id FROM site_annotations WHERE gene.gene_id IS NOT NULL
)
SELECT g.gene_id, count(*)::BIGINT AS n_markers,
       sum((p1 - p2) ** 2 - p1 * (1 - p1) / (n1 - 1) - p2 * (1 - p2) / (n2 - 1))
         / nullif(sum(p1 * (1 - p2) + p2 * (1 - p1)), 0) AS fst
FROM frequencies q JOIN markers m USING (snp_index)
JOIN genes g ON g.key = m.f[1] || ':' || m.f[2] || ':' || m.f[4] || ':' || m.f[5]
GROUP BY g.gene_id
"""

RECONCILE_VCF_GENOTYPES_SQL = "WITH calls AS (" + VCF_TO_CALLS_TABLE_SQL + "), records AS (" \
    + DEDUP_GENOTYPE_CALLS_SQL + """),
largest AS (
  SELECT sample_id, chrom AS contig, pos, max({'c1': code1, 'c2': code2}) AS v
  FROM calls WHERE chrom IS NOT NULL AND pos IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT coalesce(l.sample_id, r.sample_id) AS sample_id, coalesce(l.contig, r.contig) AS contig,
         l.pos IS NOT NULL AS in_vcf, r.pos IS NOT NULL AS in_records,
         least(l.v.c1, l.v.c2) = least(r.code1, r.code2)
           AND greatest(l.v.c1, l.v.c2) = greatest(r.code1, r.code2) AS same
  FROM largest l FULL JOIN records r
    ON l.sample_id = r.sample_id AND l.contig = r.contig AND l.pos = r.pos
)
SELECT sample_id, contig,
       (count(*) FILTER (WHERE in_vcf AND in_records AND same))::BIGINT AS n_same,
       (count(*) FILTER (WHERE in_vcf AND in_records AND NOT same))::BIGINT AS n_different,
       (count(*) FILTER (WHERE NOT in_records))::BIGINT AS n_vcf_only,
       (count(*) FILTER (WHERE NOT in_vcf))::BIGINT AS n_records_only
FROM compared GROUP BY sample_id, contig
"""

_DOSES_CTE = _SNP_MARKERS_CTE.strip() + r""",
header AS (
  SELECT file_name, string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9)) AS h
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
cells AS (
  SELECT m.snp_index, UNNEST(list_slice(h.h, 10, len(h.h))) AS sample_id,
         UNNEST(list_slice(m.f, 10, len(m.f))) AS cell
  FROM markers m JOIN header h USING (file_name)
),
doses AS (
  SELECT snp_index, sample_id, al[1]::INTEGER + al[2]::INTEGER AS dose
  FROM (SELECT *, regexp_split_to_array(split_part(cell, ':', 1), '[/|]') AS al FROM cells)
  WHERE al[1] IN ('0', '1') AND al[2] IN ('0', '1') AND sample_id IS NOT NULL
)
"""

SAMPLE_PAIR_SIMILARITY_SQL = "WITH " + _DOSES_CTE + """
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*)::BIGINT AS n_markers,
       avg(1 - abs(a.dose - b.dose) / 2) AS similarity
FROM doses a JOIN doses b ON a.snp_index = b.snp_index AND a.sample_id < b.sample_id
GROUP BY a.sample_id, b.sample_id
"""

CLONE_GROUPS_SQL = "WITH RECURSIVE " + _DOSES_CTE.strip() + """,
links AS (
  SELECT a.sample_id AS a, b.sample_id AS b
  FROM doses a JOIN doses b ON a.snp_index = b.snp_index AND a.sample_id <> b.sample_id
  GROUP BY ALL HAVING 10 * sum(2 - abs(a.dose - b.dose)) >= 19 * count(*)
),
samples AS (SELECT DISTINCT UNNEST(list_slice(h, 10, len(h))) AS sample_id FROM header),
reached AS (
  SELECT sample_id, sample_id AS other FROM samples
  UNION
  SELECT r.sample_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
groups AS (SELECT sample_id, min(other) AS group_id, count(*)::BIGINT AS group_size FROM reached GROUP BY sample_id),
called AS (SELECT sample_id, count(*)::BIGINT AS n FROM doses GROUP BY sample_id)
SELECT sample_id, group_id, group_size, coalesce(n, 0)::BIGINT AS n_called,
       row_number() OVER (PARTITION BY group_id ORDER BY coalesce(n, 0) DESC, sample_id) = 1 AS chosen
FROM groups LEFT JOIN called USING (sample_id)
"""
