"""hapflow: population-genomics analytics as composable Spark jobs.

The library reads variant calls from VCF text and nested genotype records,
resolves sample cohorts, computes allele frequencies, heterozygosity and
within-sample diversity (Fws), builds haplotype tables and marker maps, scans
pairs of cohorts for signs of selection (EHH, iHH, iES and Rsb), and fits
linear regressions.  Every job is a function from DataFrames to DataFrames, so
Catalyst plans the whole chain and no step collects rows on the driver.

Subpackages:

* ``functions``  column expressions (parsing, coding, binning, statistics)
* ``sources``    readers for VCF lines, genotype records, sample sheets,
                 cohort lists, people and annotation tables, and text sinks
* ``operators``  table-level building blocks (numbering, dedup, joins,
                 aggregations, haplotype assembly, homozygosity scan,
                 regression)
* ``plans``      end-to-end jobs, one function per job taking
                 ``(spark, tables_dir)``, plus command-line entry points
* ``streaming``  incremental versions of the ingest and aggregation jobs
"""

__version__ = "0.1.0"
