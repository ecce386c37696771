"""The scan through files against brute force, and genes found by position."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from hapflow.operators.genes import candidate_genes, gene_ranges, join_ranges, stretches


def test_points_meet_overlapping_and_nested_ranges_once(spark):
    rng = random.Random(8)
    ranges = [("1", i, a, a + rng.choice([0, 5, 40, 900])) for i, a in enumerate(rng.choices(range(1000), k=40))]
    ranges += [("2", 98, 0, 2000), ("1", 99, 50, 20)]
    points = [(rng.choice("12"), rng.randrange(-50, 1200)) for _ in range(300)]
    found = join_ranges(spark.createDataFrame(points, "chrom string, pos long"),
                        spark.createDataFrame(ranges, "chrom string, id int, a long, b long"), "a", "b", 10, bin_width=64)
    assert sorted((r.chrom, r.pos, r.id) for r in found.collect()) == sorted(
        (c, p, i) for c, p in points for chrom, i, a, b in ranges if c == chrom and a - 10 <= p <= b + 10)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


def test_candidate_genes_report_their_strongest_marker(spark):
    scan = spark.createDataFrame([("7", 100, 1.0, 0.5), ("7", 180, -3.0, 2.6), ("7", 500, None, None), ("8", 150, 9.0, 9.0)],
                                 "chrom string, pos long, rsb double, neg_log10_p double")
    gene = "key string, gene struct<gene_id: string, cds_start: long, cds_end: long>"
    notes = [("Pfk3_07_v2:1:A:C", ("outer", 90, 400)), ("Pfk3_07_v2:2:A:C", ("outer", 90, 400)),
             ("Pfk3_07_v2:3:A:C", ("inner", 95, 110)), ("Pfk3_07_v2:4:A:C", ("far", 480, 600)), ("Pfk3_07_v2:5:A:C", None),
             ("Pfk3_07_v2:6:A:C", ("open", None, 600))]
    ranges = gene_ranges(spark.createDataFrame(notes, gene))
    rows = {r.gene_id: tuple(r)[4:] for r in candidate_genes(scan, ranges, margin=10).collect()}
    assert rows == {"outer": (2, 180, -3.0, 2.6), "inner": (1, 100, 1.0, 0.5)}


def test_genes_are_put_together_from_sums_of_markers(spark):
    """A crowded chromosome: the join gives fewer rows than there are markers near genes, and the same genes."""
    rng = random.Random(3)
    markers = [(rng.choice("12"), rng.randrange(3000), rng.gauss(0, 1)) for _ in range(4000)]
    genes = [(rng.choice("12"), f"g{i}", a, a + rng.choice([-200, 0, 3, 64, 700, 90_000])) for i, a in
             enumerate(rng.choices(range(-50, 3100), k=150))]
    scan = spark.createDataFrame([(c, p, x, abs(x)) for c, p, x in markers],
                                 "chrom string, pos long, rsb double, neg_log10_p double")
    ranges = spark.createDataFrame(genes, "chrom string, gene_id string, cds_start long, cds_end long")
    near = {g: [(abs(x), x, p) for c, p, x in markers if c == g[0] and g[2] - 40 <= p <= g[3] + 40] for g in genes}
    assert {tuple(r) for r in candidate_genes(scan, ranges, margin=40).collect()} == {
        (*g, len(found), max(found)[2], max(found)[1], max(found)[0]) for g, found in near.items() if found}
    parts = ranges.select(F.explode(stretches(F.col("cds_start") - 40, F.col("cds_end") + 40)))
    assert parts.count() < sum(map(len, near.values())) / 5
