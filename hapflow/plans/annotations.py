"""Jobs on site annotation records: conforming to a wide-column store, a
key-value summary, and the keyed upsert store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators.as_of import rows_as_of
from hapflow.operators.conform import conform_table, summarize_kv_table
from hapflow.session import scratch_path
from hapflow.sources.tables import read_table, table_path
from hapflow.streaming.jobs import annotations_upsert_store


def _annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_annotations")


def conform_flat_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows conformed to a flat wide-column schema, keyed by ``key``."""
    return conform_table(_annotations(spark, tables_dir), ["key"], nested=False)


def conform_nested_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows conformed to a nested wide-column schema, keyed by ``key``."""
    return conform_table(_annotations(spark, tables_dir), ["key"], nested=True)


def kv_table_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, first row by key and total value of the annotation table."""
    return summarize_kv_table(_annotations(spark, tables_dir).select("key", "value"))


def annotations_upsert_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent annotation per key, built by streaming upserts."""
    out = scratch_path(spark, "annotations-store")
    return annotations_upsert_store(spark, table_path(tables_dir, "site_annotations"), out)


# Monthly data releases, at midnight UTC.
RELEASES = [f"2026-{month:02d}-01T00:00:00Z" for month in range(2, 8)]


def annotations_as_of_release_job(spark: SparkSession, tables_dir: str, releases: Sequence[str] = RELEASES) -> DataFrame:
    """Each site's valid annotation at every data release, to repeat an analysis with the knowledge of its time."""
    rows = _annotations(spark, tables_dir).select("key", "annotated_at", "value", "qual", "impact", "gene.gene_id")
    return rows_as_of(rows, ["key"], "annotated_at", ["value", "qual", "impact", "gene_id"], releases, "release_at") \
        .select("release_at", "key", "value", "impact", "gene_id", "annotated_at")


ANNOTATIONS_AS_OF_RELEASE_SQL = """
SELECT release_at, key, value, impact, gene.gene_id AS gene_id, annotated_at
FROM (SELECT UNNEST(range(TIMESTAMP '2026-02-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH)) AS release_at)
JOIN site_annotations ON annotated_at <= release_at
QUALIFY row_number() OVER (PARTITION BY release_at, key ORDER BY annotated_at DESC, value DESC NULLS LAST,
          qual DESC NULLS LAST, impact DESC NULLS LAST, gene.gene_id DESC NULLS LAST) = 1
"""

KV_TABLE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n, min(key) AS first_key,
       (SELECT min(value) FROM site_annotations
        WHERE key = (SELECT min(key) FROM site_annotations)) AS first_value,
       sum(value)::BIGINT AS total
FROM site_annotations
"""

ANNOTATIONS_UPSERT_STORE_SQL = """
SELECT key AS id, value, impact, consequences, allele_freq, n_carriers, annotated_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY key
           ORDER BY annotated_at DESC, value DESC NULLS LAST, qual DESC NULLS LAST,
                    impact DESC NULLS LAST, consequences DESC NULLS LAST,
                    allele_freq DESC NULLS LAST, n_carriers DESC NULLS LAST) AS rn
  FROM site_annotations)
WHERE rn = 1
"""
