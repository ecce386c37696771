"""Streaming jobs run over a table folder: each call processes all available
input into a fresh output folder below the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.session import scratch_path
from hapflow.sources.tables import table_path
from hapflow.streaming import jobs as S


def stream_population_het_by_maf_bin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population heterozygosity per bin, maintained by a streaming job."""
    return S.stream_population_het_by_maf_bin(
        spark, table_path(tables_dir, "vcf_lines"), scratch_path(spark, "stream-het-bins"))


def stream_vcf_to_calls_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long calls table, ingested by a streaming job."""
    return S.stream_vcf_to_calls_table(
        spark, table_path(tables_dir, "vcf_lines"), scratch_path(spark, "stream-calls"))


def stream_genotype_upsert_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated genotype calls, merged by a streaming job."""
    return S.stream_genotype_upsert_calls(
        spark, table_path(tables_dir, "genotypes"), scratch_path(spark, "stream-upsert"))


def stream_annotations_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations per day and impact, counted by a streaming job."""
    return S.stream_annotations_per_day(
        spark, table_path(tables_dir, "site_annotations"), scratch_path(spark, "stream-days"))


STREAM_ANNOTATIONS_PER_DAY_SQL = """
SELECT DATE '1970-01-01' + (epoch_us(annotated_at) // 86400000000)::INTEGER AS day, impact,
       count(*)::BIGINT AS n_annotations, (count(*) FILTER (WHERE gene IS NULL))::BIGINT AS n_without_gene
FROM site_annotations GROUP BY ALL
"""
