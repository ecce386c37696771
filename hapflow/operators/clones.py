"""Groups of samples that carry the same parasite clone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.comparison import sample_pair_sums
from hapflow.operators.components import connected_components
from hapflow.operators.persist import checkpointed
from hapflow.sources.vcf import scan_vcf_sample_columns


def clone_groups(lines: DataFrame, least_percent: int = 95) -> DataFrame:
    """Every sample with its clone group and whether it is chosen to stand for the group.

    Two samples are linked at a genotype similarity of ``least_percent`` or more, compared in whole
    numbers, and a group holds all that links connect.  The sample called at most markers is chosen,
    on ties the smallest name.  Columns: ``sample_id, group_id`` (smallest name of the group),
    ``group_size, n_called, chosen``.
    """
    sums = checkpointed(sample_pair_sums(lines))
    alike = 100 * (2 * F.col("n") - F.col("apart")) >= 2 * least_percent * F.col("n")
    groups = connected_components(sums.filter((F.col("sample_a") < F.col("sample_b")) & alike)
                                  .select(F.col("sample_a").alias("a"), F.col("sample_b").alias("b")))
    called = sums.filter("sample_a = sample_b").select(F.col("sample_a").alias("sample_id"), F.col("n").alias("n_called"))
    samples = checkpointed(
        scan_vcf_sample_columns(lines).select("sample_id").distinct()
        .join(called, "sample_id", "left").join(groups.withColumnRenamed("id", "sample_id"), "sample_id", "left")
        .select("sample_id", F.coalesce("component", "sample_id").alias("group_id"),
                F.coalesce("n_called", F.lit(0)).alias("n_called")))
    chosen = samples.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by("sample_id", F.struct(-F.col("n_called"), "sample_id")).alias("best"))
    return samples.join(chosen, "group_id").select(
        "sample_id", "group_id", "group_size", "n_called", (F.col("sample_id") == F.col("best")).alias("chosen"))
