"""Jobs on samples and cohorts as populations: relatedness, ancestry, diversity and missing calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators.ancestry import cohort_ancestry
from hapflow.operators.comparison import population_fst
from hapflow.operators.diversity import diversity_windows, missing_calls, variant_spread
from hapflow.operators.linkage import prune_linked, sample_components
from hapflow.operators.marker_codes import marker_codes, sample_names
from hapflow.operators.persist import checkpointed
from hapflow.operators.segments import name_segments, shared_segments
from hapflow.plans.cohorts import _SHEET_CTE, cohort_members
from hapflow.plans.haplotypes import _PANEL_CTE, _SNP_MARKERS_CTE, haplotype_panel_job
from hapflow.sources.samples import scan_sample_metadata, scan_sample_years
from hapflow.sources.tables import read_table, table_path
from hapflow.sources.vcf import read_vcf_lines


def shared_haplotype_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long segment on which haplotypes of two samples are the same, a sign of recent common ancestry."""
    lines = read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))
    names = sample_names(lines)
    return name_segments(shared_segments(marker_codes(lines, names), len(names)), names)


def ld_pruned_markers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers thinned to nearly independent ones."""
    lines = read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))
    return prune_linked(marker_codes(lines, sample_names(lines))).drop("codes")


def population_structure(lines: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of all samples along the leading components of their genotypes at independent markers.

    Columns: ``sample_id, component`` (from 1), ``coordinate, variance_share``.
    """
    names = sample_names(lines)
    markers = checkpointed(prune_linked(marker_codes(lines, names)))
    found, shares = sample_components(markers, len(names), components) if names else ([], [])
    rows = [(name, k + 1, float(found[i, k]), float(share))
            for i, name in enumerate(names) for k, share in enumerate(shares)]
    return lines.sparkSession.createDataFrame(
        rows, "sample_id string, component int, coordinate double, variance_share double")


def population_structure_pca_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the samples group by ancestry."""
    return population_structure(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")))


def diversity_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nucleotide diversity and Tajima's D of each cohort in sliding windows of 50,000 bases."""
    return diversity_windows(checkpointed(haplotype_panel_job(spark, tables_dir)))


def missing_call_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where genotype calls are missing, by population, contig and filter."""
    return missing_calls(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                         scan_sample_metadata(read_table(spark, tables_dir, "sample_sheet")))


def population_fst_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FST between every two populations, with the standard error that tells real differences from chance."""
    return population_fst(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                          scan_sample_metadata(read_table(spark, tables_dir, "sample_sheet")))


def cohort_ancestry_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migration between two sites: which cohort each stretch of all other samples most likely comes from."""
    return cohort_ancestry(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                           scan_sample_metadata(read_table(spark, tables_dir, "sample_sheet")),
                           cohort_members(spark, tables_dir), "kessa", "moruli")


def variant_spread_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants that spread or vanish within a population, such as those of drug resistance."""
    return variant_spread(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                          scan_sample_years(read_table(spark, tables_dir, "sample_sheet")))


DIVERSITY_WINDOWS_SQL = "WITH " + _PANEL_CTE + """,
counts AS (
  SELECT cohort, chrom, pos, snp_index, count(*) FILTER (WHERE code = 1) AS c1, count(*) FILTER (WHERE code = 2) AS c2
  FROM panel GROUP BY ALL
),
starts AS (SELECT UNNEST(range(0, (SELECT max(pos) FROM counts), 10000)) AS window_start),
windows AS (
  SELECT cohort, chrom, window_start, (count(*) FILTER (WHERE c1 > 0 AND c2 > 0))::BIGINT AS s,
         sum(2 * c1 * c2 / ((c1 + c2) * (c1 + c2 - 1))) AS pi
  FROM counts JOIN starts ON window_start < pos AND pos <= window_start + 50000 WHERE c1 + c2 >= 2 GROUP BY ALL
),
sizes AS (
  SELECT cohort, n, list_sum(list_transform(range(1, n), lambda i: 1 / i)) AS a1,
         list_sum(list_transform(range(1, n), lambda i: 1 / (i * i))) AS a2
  FROM (SELECT cohort, count(DISTINCT hap_id) AS n FROM panel GROUP BY cohort)
),
constants AS (
  SELECT *, ((n + 1) / (3 * (n - 1)) - 1 / a1) / a1 AS e1,
         (2 * (n * n + n + 3) / (9 * n * (n - 1)) - (n + 2) / (a1 * n) + a2 / (a1 * a1)) / (a1 * a1 + a2) AS e2
  FROM sizes
)
SELECT cohort, chrom, window_start, s AS n_segregating, pi,
       CASE WHEN s > 0 AND n >= 4 THEN (pi - s / a1) / sqrt(e1 * s + e2 * s * (s - 1)) END AS tajima_d
FROM windows JOIN constants USING (cohort)
"""

MISSING_CALL_REPORT_SQL = "WITH " + _SHEET_CTE.strip() + r""",
data AS (
  SELECT DISTINCT file_name, value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(value, '#')
),
cells AS (
  SELECT f[1] AS contig, f[7] AS filter, UNNEST(range(0, len(f) - 9)) AS sample_index,
         regexp_split_to_array(split_part(UNNEST(list_slice(f, 10, len(f))), ':', 1), '[/|]') AS al
  FROM data
)
SELECT population, contig, filter, grouping(population) = 1 AS all_populations, grouping(contig) = 1 AS all_contigs,
       grouping(filter) = 1 AS all_filters, count(*)::BIGINT AS n_calls, sum(missing)::BIGINT AS n_missing,
       sum(missing) / count(*) AS missing_share
FROM (
  SELECT s.population, c.contig, c.filter,
         (NOT coalesce(regexp_full_match(al[1], '[0-9]+'), false)
          AND NOT coalesce(regexp_full_match(al[2], '[0-9]+'), false))::INTEGER AS missing
  FROM cells c LEFT JOIN samples s ON s.sample_index = c.sample_index)
GROUP BY CUBE (population, contig, filter)
"""

POPULATION_FST_ERRORS_SQL = "WITH " + _PANEL_CTE + """,
cells AS (
  SELECT m.snp_index, m.chrom, m.pos // 100000 AS block, s.population,
         regexp_split_to_array(split_part(coalesce(m.f[10 + s.sample_index], ''), ':', 1), '[/|]') AS al
  FROM markers m CROSS JOIN samples s WHERE s.population <> ''
),
counts AS (
  SELECT snp_index, chrom, block, population, count(*) FILTER (WHERE allele IN ('0', '1')) AS n,
         count(*) FILTER (WHERE allele = '1') AS n_alt
  FROM (SELECT * EXCLUDE al, UNNEST([al[1], al[2]]) AS allele FROM cells) GROUP BY ALL
),
parts AS (
  SELECT a.population AS population_a, b.population AS population_b, a.chrom, a.block,
         a.n_alt / a.n AS p1, b.n_alt / b.n AS p2,
         (p1 - p2) ** 2 - p1 * (1 - p1) / (a.n - 1) - p2 * (1 - p2) / (b.n - 1) AS num,
         p1 * (1 - p2) + p2 * (1 - p1) AS den
  FROM counts a JOIN counts b ON a.snp_index = b.snp_index AND a.population < b.population
  WHERE a.n >= 2 AND b.n >= 2
),
without AS (
  SELECT k.population_a, k.population_b, k.chrom, k.block,
         sum(p.num) / nullif(coalesce(sum(p.den), 0), 0) AS f
  FROM (SELECT DISTINCT population_a, population_b, chrom, block FROM parts) k
  LEFT JOIN parts p ON p.population_a = k.population_a AND p.population_b = k.population_b
                   AND (p.chrom, p.block) <> (k.chrom, k.block)
  GROUP BY ALL
),
errors AS (
  SELECT population_a, population_b, count(*)::BIGINT AS n_blocks,
         CASE WHEN count(*) >= 2 AND count(f) = count(*) THEN sqrt((count(*) - 1) * var_pop(f)) END AS std_error
  FROM without GROUP BY ALL
)
SELECT population_a, population_b, count(*)::BIGINT AS n_markers, any_value(n_blocks) AS n_blocks,
       sum(num) / nullif(sum(den), 0) AS fst, any_value(std_error) AS std_error
FROM parts JOIN errors USING (population_a, population_b) GROUP BY population_a, population_b
"""

VARIANT_SPREAD_BY_YEAR_SQL = "WITH " + _SNP_MARKERS_CTE.strip() + r""",
numbered AS (
  SELECT string_split(value, chr(9)) AS s, row_number() OVER (ORDER BY line_no) - 1 AS sample_index FROM sample_sheet
  WHERE NOT (line_no = (SELECT min(line_no) FROM sample_sheet) AND starts_with(value, 'sample'))
),
dated AS (
  SELECT sample_index, regexp_replace(s[3], '^\s+|\s+$', '', 'g') AS population,
         TRY_CAST(regexp_replace(s[4], '^\s+|\s+$', '', 'g') AS INTEGER) AS year FROM numbered
),
alleles AS (
  SELECT population, year, chrom, pos, ref, alt,
         UNNEST(regexp_split_to_array(split_part(f[10 + sample_index], ':', 1), '[/|]')[1:2]) AS allele
  FROM markers CROSS JOIN dated WHERE population <> '' AND year IS NOT NULL
)
SELECT population, chrom, pos, ref, alt, count(*)::BIGINT AS n_alleles, avg((allele = '1')::INTEGER) AS alt_freq,
       regr_slope((allele = '1')::INTEGER, year) AS yearly_change
FROM alleles WHERE allele IN ('0', '1') GROUP BY population, chrom, pos, ref, alt HAVING min(year) < max(year)
"""
