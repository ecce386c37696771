"""DuckDB SQL fragments shared by the SQL statements of the jobs.

Each job module states what it computes as one SQL query over tables named
like the inputs (``vcf_lines``, ``genotypes``, ...).  Tests run those queries
in DuckDB and compare the results with the Spark jobs.  The fragments below
are common table expressions the queries share.
"""

# Distinct data lines of each file, with their tab fields (after removing
# trailing tabs), INFO allele frequency, MAF, MAF bin and expected
# heterozygosity.
DISTINCT_SITES_CTE = r"""
data AS (
  SELECT DISTINCT file_name, value FROM vcf_lines WHERE NOT starts_with(value, '#')
),
parsed AS (
  SELECT file_name, value,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fields
  FROM data
),
entries AS (
  SELECT *, list_filter(string_split(fields[8], ';'),
                        lambda e: split_part(e, '=', 1) = 'AF')[1] AS entry
  FROM parsed
),
nums AS (
  SELECT *, list_transform(string_split(substr(entry, strpos(entry, '=') + 1), ','),
                           lambda x: TRY_CAST(x AS DOUBLE)) AS items
  FROM entries
),
freqs AS (
  SELECT *, CASE WHEN entry IS NULL THEN 0.0::DOUBLE
                 WHEN strpos(entry, '=') > 0 AND list_count(items) = len(items)
                   THEN list_reduce(list_prepend(0.0::DOUBLE, items), lambda a, b: a + b)
            END AS af
  FROM nums
),
folded AS (
  SELECT *, CASE WHEN af > 0.5 THEN 1.0 - af ELSE af END AS maf FROM freqs
),
sites AS (
  SELECT file_name, value, fields, maf,
         CASE WHEN b = 0 THEN 1 ELSE b END AS bin,
         1.0 - (maf * maf + (1.0 - maf) * (1.0 - maf)) AS het
  FROM (SELECT *, TRY_CAST(trunc(maf / 0.05::DOUBLE) AS INTEGER) AS b FROM folded)
)
"""

# Sample names of each file: tab fields 9 onward of its first '#CHROM' line.
HEADER_NAMES_CTE = r"""
header AS (
  SELECT file_name,
         string_split(regexp_replace(arg_min(value, line_no), '\t+$', ''), chr(9)) AS f
  FROM vcf_lines WHERE starts_with(value, '#CHROM') GROUP BY file_name
),
names AS (
  SELECT file_name, UNNEST(list_slice(f, 10, len(f))) AS sample_id,
         UNNEST(range(0, len(f) - 9)) AS sample_index
  FROM header
)
"""

# Cells of the distinct sites with a population bin, their read counts and the
# read-count heterozygosity (null for zero or unreadable depth).
SITE_CELLS_CTE = r"""
cells AS (
  SELECT file_name, bin, UNNEST(list_slice(fields, 10, len(fields))) AS cell,
         UNNEST(range(0, len(fields) - 9)) AS sample_index
  FROM sites
),
counts AS (
  SELECT *, TRY_CAST(string_split(cell, ':')[3] AS BIGINT) + TRY_CAST(string_split(cell, ':')[4] AS BIGINT) AS count_a,
            TRY_CAST(string_split(cell, ':')[5] AS BIGINT) + TRY_CAST(string_split(cell, ':')[6] AS BIGINT) AS count_b
  FROM cells
),
cell_het AS (
  SELECT *, count_a + count_b AS depth,
         CASE WHEN count_a + count_b > 0 THEN
           1.0 - ((count_a / (count_a + count_b)) * (count_a / (count_a + count_b))
                  + (count_b / (count_a + count_b)) * (count_b / (count_a + count_b)))
         END AS h
  FROM counts
)
"""
