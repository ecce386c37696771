"""Sample sheet, cohort and genotype-record jobs against their reference SQL."""

from __future__ import annotations

import pytest
from hapflow.plans import cohorts as C
from hapflow.plans import genotypes as G
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    (C.scan_sample_metadata_job, C.SCAN_SAMPLE_METADATA_SQL),
    (C.scan_cohort_csv_job, C.SCAN_COHORT_CSV_SQL),
    (C.scan_cohort_id_lists_job, C.SCAN_COHORT_ID_LISTS_SQL),
    (C.cohort_index_files_job, C.COHORT_INDEX_FILES_SQL),
    (C.cohort_index_files_compat_job, C.COHORT_INDEX_FILES_COMPAT_SQL),
    (C.select_cohort_calls_job, C.SELECT_COHORT_CALLS_SQL),
    (C.select_cohort_genotypes_job, C.SELECT_COHORT_GENOTYPES_SQL),
    (G.count_genotype_records_job, G.COUNT_GENOTYPE_RECORDS_SQL),
    (G.load_genotypes_validated_job, G.LOAD_GENOTYPES_VALIDATED_SQL),
    (G.encode_genotype_alleles_job, G.ENCODE_GENOTYPE_ALLELES_SQL),
    (G.dedup_genotype_calls_job, G.DEDUP_GENOTYPE_CALLS_SQL),
    (G.genotype_snp_map_job, G.GENOTYPE_SNP_MAP_SQL),
    (G.genotypes_to_haplotypes_job, G.GENOTYPES_TO_HAPLOTYPES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


RECORDS = "sample_id string, contig string, pos long, code1 int, code2 int"
