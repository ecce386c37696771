"""Comparisons of cohorts, samples and call stores against their reference SQL and by hand."""

from __future__ import annotations

import pytest

from hapflow.operators import comparison as C
from hapflow.plans import comparison as P
from hapflow.plans.merging import MERGE_SAMPLE_VCFS_SQL, merge_sample_vcfs_job
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    (P.gene_fst_between_cohorts_job, P.GENE_FST_BETWEEN_COHORTS_SQL),
    (P.reconcile_vcf_genotypes_job, P.RECONCILE_VCF_GENOTYPES_SQL),
    (P.sample_pair_similarity_job, P.SAMPLE_PAIR_SIMILARITY_SQL),
    (P.clone_groups_job, P.CLONE_GROUPS_SQL),
    (merge_sample_vcfs_job, MERGE_SAMPLE_VCFS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def vcf(spark, samples, rows):
    """Made-up VCF lines of one file: (pos, genotypes) rows under a header."""
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"
    values = [head + "\t".join(samples)] + [
        f"c1\t{pos}\t.\tA\tC\t.\t.\tAF=0.5\tGT:DP\t" + "\t".join(f"{g}:9" for g in cells) for pos, cells in rows]
    return spark.createDataFrame([(i, "a.vcf", i, v) for i, v in enumerate(values)],
                                 "line_id long, file_name string, line_no long, value string")


def test_similarity_in_small_blocks_equals_one_block(spark, monkeypatch):
    lines = vcf(spark, ["s3", "s1", "s2"], [
        (1, ["0/1", "1|0", "1/1"]), (2, ["0/0", "0/0", "1/1"]), (3, ["./.", "0/1", "0/1"]), (4, ["0/2", "1/1"])])
    found = {(r.sample_a, r.sample_b): (r.n_markers, r.similarity) for r in C.sample_pair_similarity(lines).collect()}
    assert found == {("s1", "s3"): (2, 1.0), ("s2", "s3"): (2, 0.25), ("s1", "s2"): (3, pytest.approx(0.5))}

    import pandas as pd
    batch = pd.DataFrame({"file_name": "a", "genotypes": ["0/1\t1/1\t0/0\t./.", "1/1\t0/0", "0/1\t0/1\t1/1\t1|1"]})
    whole = pd.concat(C._pair_sums([batch])).sort_values(["a", "b"]).reset_index(drop=True)
    monkeypatch.setattr(C, "SAMPLE_BLOCK", 2)
    blocks = pd.concat(C._pair_sums([batch])).sort_values(["a", "b"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(whole, blocks)


def test_differences_between_stores_are_listed_with_both_codes(spark):
    lines = vcf(spark, ["s1"], [(1, ["0/1"]), (2, ["0/0"]), (3, ["1/1"]), (3, ["1/1"])])
    records = spark.createDataFrame(
        [("s1", "c1", 1, 2, 1), ("s1", "c1", 2, 1, 2), ("s1", "c1", 9, 1, 1)],
        "sample_id string, contig string, pos long, code1 int, code2 int")
    compared = C.compare_call_stores(lines, records)
    assert "SortAggregate(key=[sample_id" not in compared._jdf.queryExecution().executedPlan().toString()
    found = {r.pos: tuple(r)[3:] for r in compared.collect()}
    assert found == {1: (1, 2, 2, 1, "same"), 2: (1, 1, 1, 2, "different"),
                     3: (2, 2, None, None, "vcf_only"), 9: (None, None, 1, 1, "records_only")}


def test_stores_are_compared_with_one_shuffle_of_their_calls(spark):
    # Made-up calls: a repeated line and record, records without a sample or with other alleles, a cell without a name.
    lines = vcf(spark, ["s1", "s2"], [(1, ["0/1", "./."]), (1, ["1/0", "./."]), (2, ["0/0", "0/2", "1/1"])])
    records = spark.createDataFrame(
        [("s1", "c1", 1, 1, 2), ("s1", "c1", 1, 2, 1), ("s1", "c1", 1, 2, 1), ("s2", "c1", 1, 0, 0),
         (None, "c1", 1, 1, 1), (None, "c1", 1, 2, 0), ("s2", "c1", 2, 0, 1)],
        "sample_id string, contig string, pos long, code1 int, code2 int")
    compared = C.compare_call_stores(lines, records)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sample_id") == 1
    assert {tuple(r) for r in compared.collect()} == {
        ("s1", "c1", 1, 2, 1, 2, 1, "same"), ("s2", "c1", 1, 0, 0, 0, 0, "same"), ("s1", "c1", 2, 1, 1, None, None, "vcf_only"),
        ("s2", "c1", 2, 1, 0, 0, 1, "same"), (None, "c1", 1, None, None, 2, 0, "records_only")}
    assert C.compare_call_stores(lines.limit(0), records.limit(0)).count() == 0


def test_fst_does_not_depend_on_the_order_of_cohorts(spark):
    folder = tables_dir("sf0.001")
    there = {r.gene_id: r.fst for r in P.gene_fst_between_cohorts_job(spark, folder).collect()}
    back = {r.gene_id: r.fst for r in P.gene_fst_between_cohorts_job(spark, folder, "moruli", "kessa").collect()}
    assert there == {gene: pytest.approx(fst, abs=1e-12) for gene, fst in back.items()}


def test_clones_linked_through_a_chain_are_one_group(spark, scratch):
    # Made-up samples: each differs from the next at one of 20 alleles' worth of markers, the ends by far more.
    n = 8
    rows = [(m, ["1/1" if m < 2 * s else "0/0" for s in range(n)] + ["1/1" if m % 2 else "0/1", "./."])
            for m in range(40)]
    rows[0] = (0, ["./."] + rows[0][1][1:])
    lines = vcf(spark, [f"s{7 - s}" for s in range(n)] + ["t", "u"], rows)
    found = {r.sample_id: tuple(r)[1:] for r in P.write_clone_groups(lines, f"{scratch}/chosen").collect()}
    assert found == {**{f"s{i}": ("s0", 8, 39 if i == 7 else 40, i == 0) for i in range(n)},
                     "t": ("t", 1, 40, True), "u": ("u", 1, 0, True)}
    assert [r.value for r in spark.read.text(f"{scratch}/chosen").collect()] == ["s0", "t", "u"]
