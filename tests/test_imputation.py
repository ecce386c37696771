"""Imputed calls: which alleles are filled, how often rightly, and the files for a scan."""

from __future__ import annotations

import pytest

from hapflow.operators import imputation as I
from hapflow.plans.imputation import write_completed_haplotypes
from hapflow.sources.vcf import read_vcf_lines
from tests.test_comparison import vcf

# Missing alleles of markers where any sample has a code 1 or 2.
MISSING_ALLELES_SQL = r"""
WITH header AS (
  SELECT file_name, string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9))[10:] AS names
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
lines AS (
  SELECT names, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM vcf_lines JOIN header USING (file_name) WHERE NOT starts_with(value, '#')
),
cells AS (
  SELECT f[1] AS contig, f[2]::BIGINT AS pos, f[4] AS ref, f[5] AS alt, UNNEST(names) AS sample_id,
         regexp_split_to_array(split_part(UNNEST(f[10:]), ':', 1), '[/|]') AS al
  FROM lines WHERE length(f[4]) = 1 AND regexp_full_match(f[5], '[ACGTN*](,[ACGTN*])*')
),
alleles AS (
  SELECT contig, pos, ref, alt, sample_id, UNNEST([0, 1]) AS phase, UNNEST([al[1], al[2]]) AS allele FROM cells
)
SELECT sample_id, phase, pos, ref, alt FROM alleles
WHERE (contig, pos, ref, alt) IN (SELECT (contig, pos, ref, alt) FROM alleles WHERE allele IN ('0', '1'))
GROUP BY contig, pos, ref, alt, sample_id, phase HAVING NOT bool_or(coalesce(regexp_full_match(allele, '[0-9]+'), false))
"""


def test_other_alleles_stay_and_markers_without_codes_have_no_row(spark, scratch):
    # Made-up calls: s3 follows s1; the last marker has no code that could be copied.
    rows = [(m, ["0/0" if m % 2 else "1/1", "1/1" if m % 2 else "0/0", "0/0" if m % 2 else "1/1"]) for m in range(1, 9)]
    rows[3] = (4, ["1/1", "0/0", "./2"])
    rows.append((9, ["2/2", "./.", "."]))
    found = write_completed_haplotypes(vcf(spark, ["s1", "s2", "s3"], rows), scratch).collect()
    assert [tuple(r) for r in found] == [("s3", 0, "c1", 4, "A", "C", 2)]
    assert write_completed_haplotypes(vcf(spark, ["s1"], []), f"{scratch}/none").count() == 0
