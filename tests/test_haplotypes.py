"""Marker maps, haplotype panel and haplotype export against reference SQL."""

from __future__ import annotations

import os

import pytest

from hapflow.operators import haplotypes
from hapflow.operators.haplotypes import haplotype_panel, vcf_to_haplotypes
from hapflow.plans import haplotypes as Hp
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    (Hp.vcf_snp_map_job, Hp.VCF_SNP_MAP_SQL),
    (Hp.vcf_snp_map_compat_job, Hp.VCF_SNP_MAP_COMPAT_SQL),
    (Hp.haplotype_panel_job, Hp.HAPLOTYPE_PANEL_SQL),
    (Hp.cohort_allele_frequency_job, Hp.COHORT_ALLELE_FREQUENCY_SQL),
    (Hp.vcf_to_haplotype_files_job, Hp.VCF_TO_HAPLOTYPE_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


# Made-up VCF lines: the second data line ends before the second sample's cell.
SHORT_LINES = [
    ("a.vcf", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS0\tS1"),
    ("a.vcf", "Pfk3_07_v2\t10\t.\tA\tC\t.\t.\t.\tGT\t0/1\t1/1"),
    ("a.vcf", "Pfk3_07_v2\t20\t.\tG\tT\t.\t.\t.\tGT\t1/1"),
    ("a.vcf", "Pfk3_07_v2\t30\t.\tG\tT\t.\t.\t.\tGT\t0/0\t1/1"),
    ("b.vcf", "Pfk3_07_v2\t10\t.\tA\tC\t.\t.\t.\tGT\t0/1\t1/1"),
]


def _short(spark):
    lines = spark.createDataFrame([(i, f, i, v) for i, (f, v) in enumerate(SHORT_LINES)],
                                  "line_id long, file_name string, line_no long, value string")
    members = spark.createDataFrame([("pop", 0, "S0"), ("pop", 1, "S1")],
                                    "cohort string, sample_index long, sample_id string")
    return lines, members


def test_absent_cells_are_missing_codes_and_keep_their_place(spark):
    haps, markers = vcf_to_haplotypes(*_short(spark), "7")
    codes = {r.hap_id: r.line.split()[1:] for r in haps.collect()}
    assert markers.count() == 3  # the line that both files hold is one marker
    assert codes == {0: ["1", "2", "1"], 1: ["2", "2", "1"], 2: ["2", "0", "2"], 3: ["2", "0", "2"]}


def test_panel_has_every_haplotype_at_every_marker(spark):
    panel = haplotype_panel(*_short(spark))
    assert panel.count() == 4 * 4
    assert panel.filter("hap_id = 2 and pos = 20").first().code == 0


def test_haplotype_files_are_read_as_marker_columns(spark, scratch, monkeypatch):
    """Short and absent haplotypes count as missing, and a chromosome may span several blocks."""
    monkeypatch.setattr(haplotypes, "BLOCK", 2)
    # Made-up files: three markers, of which haplotype 10 lacks the last; haplotype 2 is not there for chromosome 8.
    for name, text in {"h/cohort=a/chrom=7": "10 1 2 \n2 2 0 1 \n", "h/cohort=a/chrom=8": "10 2 \n",
                       "m/chrom=7": "F7_0 7 5 0 0\nF7_1 7 6 0 0\nF7_2 7 9 0 0\n", "m/chrom=8": "F8_0 8 4 0 0\n"}.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/part.txt", "w") as f:
            f.write(text)
    columns = haplotypes.read_haplotype_columns(spark, f"{scratch}/h", f"{scratch}/m")
    assert sorted((r.cohort, r.chrom, r.snp_index, r.pos, list(r.codes)) for r in columns.collect()) == [
        ("a", "7", 0, 5, [2, 1]), ("a", "7", 1, 6, [0, 2]), ("a", "7", 2, 9, [1, 0]), ("a", "8", 0, 4, [0, 2])]


def test_haplotype_lines_are_made_without_a_row_for_each_call(spark, monkeypatch):
    """Markers go into the lines some at a time, in order, and no step unpacks them into single calls."""
    monkeypatch.setattr(haplotypes, "BLOCK", 2)
    lines, members = _short(spark)
    haps, _ = vcf_to_haplotypes(lines, members, "7")
    assert {r.hap_id: r.line for r in haps.collect()} == {0: "0 1 2 1 ", 1: "1 2 2 1 ", 2: "2 2 0 2 ", 3: "3 2 0 2 "}
    assert "Generate" not in haps._jdf.queryExecution().toString()


def test_whole_lines_are_split_for_genotypes_only(spark):
    sites = haplotypes.snp_lines(_short(spark)[0], with_genotypes=True)
    assert sites._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1
