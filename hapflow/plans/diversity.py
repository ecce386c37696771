"""Jobs on allele frequency, heterozygosity by bin and within-sample diversity.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` and returns the job's result as a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over tables named like the
inputs; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators import heterozygosity as H
from hapflow.plans.sql_fragments import DISTINCT_SITES_CTE, HEADER_NAMES_CTE, SITE_CELLS_CTE
from hapflow.sources.tables import table_path
from hapflow.sources.vcf import read_vcf_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_vcf_lines(spark, table_path(tables_dir, "vcf_lines"))


def site_allele_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allele frequency, MAF, MAF bin and expected heterozygosity per data line."""
    return H.site_allele_frequency(_lines(spark, tables_dir))


def site_allele_frequency_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line allele frequency where the first 'AF=' in INFO wins."""
    return H.site_allele_frequency_compat(_lines(spark, tables_dir))


def population_het_by_maf_bin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean population heterozygosity per MAF bin over distinct data lines."""
    return H.population_het_by_maf_bin(_lines(spark, tables_dir))


def population_het_by_maf_bin_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population bins with the older header test and unanchored AF match."""
    return H.population_het_by_maf_bin_compat(_lines(spark, tables_dir))


def het_bin_series_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample and population heterozygosity series stacked as one tagged table."""
    return H.het_bin_series_union(_lines(spark, tables_dir))


def fws_file_pair_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fws with one VCF read as both the sample and the population file."""
    return H.fws_file_pair_compat(_lines(spark, tables_dir))


def read_depth_maf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read depth, allele counts and within-sample MAF per line and cell."""
    return H.read_depth_maf(_lines(spark, tables_dir))


def depth_het_by_bin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean read-count heterozygosity per sample in bins of its own MAF."""
    return H.depth_het_by_bin(_lines(spark, tables_dir))


def sample_het_by_population_bin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean within-sample heterozygosity per sample and population MAF bin."""
    return H.sample_het_by_population_bin(_lines(spark, tables_dir))


def sample_het_bin_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and bin, sample and population mean heterozygosity side by side."""
    return H.sample_het_bin_pairs(_lines(spark, tables_dir))


def fws_per_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fws for every sample."""
    return H.fws_per_sample(_lines(spark, tables_dir))


def fws_by_sample_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fws of every sample with a VCF of its own, against the population's VCF."""
    return H.fws_by_sample_file(
        read_vcf_lines(spark, table_path(tables_dir, "sample_vcf_lines")), _lines(spark, tables_dir))


def fws_fit_gradient_descent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fws from a 100-step gradient-descent fit per sample."""
    return H.fws_fit_gradient_descent(_lines(spark, tables_dir))


SITE_ALLELE_FREQUENCY_SQL = DISTINCT_SITES_CTE.replace(
    "SELECT DISTINCT file_name, value FROM vcf_lines",
    "SELECT line_id, file_name, value FROM vcf_lines").replace(
    "SELECT file_name, value,\n         string_split",
    "SELECT line_id, file_name, value,\n         string_split").replace(
    "SELECT file_name, value, fields, maf,", "SELECT line_id, af, maf,")
SITE_ALLELE_FREQUENCY_SQL = ("WITH " + SITE_ALLELE_FREQUENCY_SQL.strip()
                             + "\nSELECT line_id, af, maf, bin, het FROM sites")

POPULATION_HET_BY_MAF_BIN_SQL = "WITH " + DISTINCT_SITES_CTE.strip() + """
SELECT bin, count(*)::BIGINT AS n_sites, avg(het) AS mean_het
FROM sites WHERE bin IS NOT NULL GROUP BY bin
"""

# The older per-line frequency: '#' anywhere drops the line, the first 'AF='
# anywhere in INFO is read.
_COMPAT_FREQS_CTE = r"""
parsed AS (
  SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9))[8] AS info
  FROM vcf_lines WHERE NOT contains(value, '#')
),
nums AS (
  SELECT *, list_transform(string_split(regexp_extract(info, 'AF=([^;]*)', 1), ','),
                           lambda x: TRY_CAST(x AS DOUBLE)) AS items
  FROM parsed
),
freqs AS (
  SELECT line_id, CASE WHEN NOT contains(info, 'AF=') THEN 0.0::DOUBLE
                       WHEN list_count(items) = len(items)
                         THEN list_reduce(list_prepend(0.0::DOUBLE, items), lambda a, b: a + b)
                  END AS af
  FROM nums
),
folded AS (
  SELECT line_id, af, CASE WHEN af > 0.5 THEN 1.0 - af ELSE af END AS maf FROM freqs
),
compat AS (
  SELECT line_id, af, maf,
         CASE WHEN b1 = 0 THEN 1 ELSE b1 END AS bin,
         CASE WHEN b2 = 0 THEN 1 ELSE b2 END AS maf_bin
  FROM (SELECT *, TRY_CAST(trunc(af / 0.05::DOUBLE) AS INTEGER) AS b1,
                  TRY_CAST(trunc(maf / 0.05::DOUBLE) AS INTEGER) AS b2 FROM folded)
)
"""

SITE_ALLELE_FREQUENCY_COMPAT_SQL = "WITH " + _COMPAT_FREQS_CTE.strip() + """
SELECT line_id, af, maf, bin, maf_bin FROM compat
"""

POPULATION_HET_BY_MAF_BIN_COMPAT_SQL = "WITH " + _COMPAT_FREQS_CTE.strip() + """
SELECT maf_bin AS bin, count(*)::BIGINT AS n_sites,
       avg(1.0 - (maf * maf + (1.0 - maf) * (1.0 - maf))) AS mean_het
FROM compat WHERE af IS NOT NULL GROUP BY maf_bin
"""

HET_BIN_SERIES_UNION_SQL = "WITH " + _COMPAT_FREQS_CTE.strip() + """,
series AS (
  SELECT 'sample' AS series, bin, 1.0 - (af * af + (1.0 - af) * (1.0 - af)) AS het
  FROM compat WHERE af IS NOT NULL
  UNION ALL
  SELECT 'population', maf_bin, 1.0 - (maf * maf + (1.0 - maf) * (1.0 - maf))
  FROM compat WHERE af IS NOT NULL
)
SELECT series, bin, count(*)::BIGINT AS n_sites, avg(het) AS mean_het
FROM series GROUP BY series, bin
"""

FWS_FILE_PAIR_COMPAT_SQL = HET_BIN_SERIES_UNION_SQL.replace(
    "SELECT series, bin, count(*)::BIGINT AS n_sites, avg(het) AS mean_het\nFROM series GROUP BY series, bin",
    """, bins AS (
  SELECT series, bin, avg(het) AS mean_het FROM series GROUP BY series, bin
),
paired AS (
  SELECT s.mean_het AS y, p.mean_het AS x
  FROM (SELECT * FROM bins WHERE series = 'sample') s
  FULL OUTER JOIN (SELECT * FROM bins WHERE series = 'population') p ON s.bin = p.bin
)
SELECT count(*)::BIGINT AS n_bins_any,
       count(x * y)::BIGINT AS n_points,
       sum(x * y) / sum(CASE WHEN y IS NOT NULL THEN x * x END) AS slope,
       1.0 - sum(x * y) / sum(CASE WHEN y IS NOT NULL THEN x * x END) AS fws
FROM paired""").replace("SELECT series, bin, count(*)::BIGINT AS n_sites, avg(het) AS mean_het\nFROM series GROUP BY series, bin\n", "")

READ_DEPTH_MAF_SQL = r"""
WITH parsed AS (
  SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fields
  FROM vcf_lines WHERE NOT starts_with(value, '#')
),
cells AS (
  SELECT line_id, UNNEST(list_slice(fields, 10, len(fields))) AS cell,
         UNNEST(range(0, len(fields) - 9)) AS sample_index
  FROM parsed
),
counts AS (
  SELECT line_id, sample_index,
         TRY_CAST(string_split(cell, ':')[3] AS BIGINT) + TRY_CAST(string_split(cell, ':')[4] AS BIGINT) AS count_a,
         TRY_CAST(string_split(cell, ':')[5] AS BIGINT) + TRY_CAST(string_split(cell, ':')[6] AS BIGINT) AS count_b
  FROM cells
)
SELECT line_id, sample_index::BIGINT AS sample_index, count_a + count_b AS depth, count_a, count_b,
       CASE WHEN count_a + count_b > 0 THEN least(count_a, count_b) / (count_a + count_b) END AS maf
FROM counts
"""

SAMPLE_HET_BY_POPULATION_BIN_SQL = ("WITH " + DISTINCT_SITES_CTE.strip() + ",\n"
                                    + HEADER_NAMES_CTE.strip() + ",\n"
                                    + SITE_CELLS_CTE.strip() + """
SELECT n.sample_id, c.bin, count(*)::BIGINT AS n_cells, avg(c.h) AS mean_het
FROM cell_het c JOIN names n USING (file_name, sample_index)
WHERE c.bin IS NOT NULL AND c.h IS NOT NULL
GROUP BY n.sample_id, c.bin
""")

SAMPLE_HET_BIN_PAIRS_SQL = SAMPLE_HET_BY_POPULATION_BIN_SQL.replace(
    "SELECT n.sample_id, c.bin, count(*)::BIGINT AS n_cells, avg(c.h) AS mean_het",
    ", sample_bins AS (\nSELECT n.sample_id, c.bin, count(*)::BIGINT AS n_cells, avg(c.h) AS mean_het"
).rstrip() + """
), pop AS (
  SELECT bin, avg(het) AS h_pop FROM sites WHERE bin IS NOT NULL GROUP BY bin
)
SELECT s.sample_id, s.bin, s.mean_het AS h_sample, p.h_pop
FROM sample_bins s JOIN pop p USING (bin)
"""

FWS_PER_SAMPLE_SQL = SAMPLE_HET_BIN_PAIRS_SQL.replace(
    "SELECT s.sample_id, s.bin, s.mean_het AS h_sample, p.h_pop\nFROM sample_bins s JOIN pop p USING (bin)",
    """SELECT s.sample_id, count(*)::BIGINT AS n_bins,
       sum(p.h_pop * s.mean_het) / sum(p.h_pop * p.h_pop) AS slope,
       1.0 - sum(p.h_pop * s.mean_het) / sum(p.h_pop * p.h_pop) AS fws
FROM sample_bins s JOIN pop p USING (bin)
GROUP BY s.sample_id""")

DEPTH_HET_BY_BIN_SQL = ("WITH " + r"""
data AS (
  SELECT DISTINCT file_name, value FROM vcf_lines WHERE NOT starts_with(value, '#')
),
sites AS (
  SELECT file_name, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fields,
         0 AS bin
  FROM data
),
""" + HEADER_NAMES_CTE.strip() + ",\n" + SITE_CELLS_CTE.strip() + """,
binned AS (
  SELECT file_name, sample_index, h,
         CASE WHEN trunc(least(count_a, count_b) / depth / 0.05::DOUBLE) = 0 THEN 1
              ELSE TRY_CAST(trunc(least(count_a, count_b) / depth / 0.05::DOUBLE) AS INTEGER) END AS dbin
  FROM cell_het WHERE depth > 0
)
SELECT n.sample_id, b.dbin AS bin, count(*)::BIGINT AS n_cells, avg(b.h) AS mean_het
FROM binned b JOIN names n USING (file_name, sample_index)
GROUP BY n.sample_id, b.dbin
""")
