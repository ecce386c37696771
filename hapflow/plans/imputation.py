"""Missing calls filled in before a selection scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.operators import imputation as I
from hapflow.operators.haplotypes import map_line, marker_id
from hapflow.operators.marker_codes import sample_names
from hapflow.operators.persist import checkpointed
from hapflow.session import scratch_path
from hapflow.sources.sinks import write_text_per_group
from hapflow.sources.tables import table_path
from hapflow.sources.vcf import read_vcf_lines


def write_completed_haplotypes(lines: DataFrame, out: str) -> DataFrame:
    """Impute all missing calls and write what a selection scan reads.

    ``<out>/haplotypes`` gets a file per chromosome with the completed haplotypes of all samples,
    ``<out>/snp_maps`` its marker map, and ``<out>/accuracy`` the share of hidden known calls that
    came back right.  Returns one row per imputed code.
    """
    names = sample_names(lines)
    markers = checkpointed(I.markers_with_gaps(lines, names))
    I.hidden_call_accuracy(markers).write.mode("overwrite").parquet(f"{out}/accuracy")
    completed = checkpointed(I.complete_calls(markers))
    haplotypes = I.completed_haplotypes(completed).withColumn("cohort", F.lit("all"))
    write_text_per_group(haplotypes, "line", ["cohort", "chrom"], ["hap_id"], f"{out}/haplotypes")
    snp_map = map_line(marker_id(F.col("chrom"), F.col("i")), F.col("chrom"), F.col("pos"))
    write_text_per_group(completed.select("chrom", "i", snp_map.alias("line")), "line", ["chrom"], ["i"], f"{out}/snp_maps")
    return I.imputed_calls(completed, names)


def impute_missing_calls_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Codes for all missing calls, from the haplotypes that agree around them.

    Files go to ``out``, by default a fresh folder in the shared one.
    """
    return write_completed_haplotypes(read_vcf_lines(spark, table_path(tables_dir, "vcf_lines")),
                                      out or scratch_path(spark, "completed-haplotypes"))
