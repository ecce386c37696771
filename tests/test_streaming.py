"""Streaming jobs: several batches, stops and restarts, any arrival order.

Each test splits a table into files that arrive in a shuffled order, runs the
stream over the first files, restarts it on the same output folder after the
rest have arrived, and compares the final table with the batch job.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from hapflow.operators import calls as C
from hapflow.operators import heterozygosity as H
from hapflow.operators.conform import UPSERT_COLUMNS, latest_per_key
from hapflow.sources.vcf import LINES_SCHEMA
from hapflow.streaming import jobs as S
from hapflow.streaming.tables import VersionedTable
from tests.compare import _norm
from tests.conftest import tables_dir


def _split(table_file: str, parts: int, seed: int, first_last=None):
    """Shuffle a table's rows into ``parts`` files; rows matching ``first_last`` go last."""
    table = pq.read_table(table_file)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    if first_last is not None:
        late = np.array([first_last(table, int(i)) for i in order])
        order = np.concatenate([order[~late], order[late]])
    return [table.take(chunk) for chunk in np.array_split(order, parts)]


def _arrive(folder: str, chunks, start: int, stop: int):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:05d}.parquet"))


def _bag(df):
    return sorted(tuple(_norm(v, 9) for v in r) for r in df.collect())


@pytest.fixture()
def dirs():
    return tempfile.mkdtemp(prefix="hapflow-src-"), tempfile.mkdtemp(prefix="hapflow-out-")


def test_population_bins_across_restarts(spark, dirs):
    src, out = dirs
    table = f"{tables_dir('odd')}/vcf_lines.parquet"
    chunks = _split(table, 4, seed=1)
    _arrive(src, chunks, 0, 2)
    S.stream_population_het_by_maf_bin(spark, src, out, max_files_per_trigger=1)
    _arrive(src, chunks, 2, 4)
    got = S.stream_population_het_by_maf_bin(spark, src, out, max_files_per_trigger=1)
    want = H.population_het_by_maf_bin(spark.read.parquet(table))
    assert _bag(got) == _bag(want)


def test_calls_table_waits_for_late_header(spark, dirs):
    src, out = dirs
    table = f"{tables_dir('sf0.001')}/vcf_lines.parquet"
    is_header = lambda t, i: t.column("value")[i].as_py().startswith("#CHROM")
    chunks = _split(table, 3, seed=2, first_last=is_header)
    _arrive(src, chunks, 0, 1)
    first = S.stream_vcf_to_calls_table(spark, src, out, max_files_per_trigger=1)
    assert first.count() == 0
    _arrive(src, chunks, 1, 3)
    got = S.stream_vcf_to_calls_table(spark, src, out, max_files_per_trigger=1)
    want = C.vcf_to_calls_table(spark.read.parquet(table))
    assert _bag(got) == _bag(want)


def test_lines_are_split_once_and_chromosomes_named_once_a_line(spark, dirs, monkeypatch):
    src, out = dirs
    # Made-up lines: a repeated one, one without a chromosome, one without a file, one of a file without a header.
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\ts1\ts2"
    site = "{}\t7\t.\tA\tC\t.\t.\tAF=0.5\tGT:DP\t0/1:9\t1|.:9\t0/0:9"
    lines = [("a.vcf", head), ("a.vcf", site.format("P_07_v3")), ("a.vcf", site.format("P_07_v3")), ("a.vcf", "_"),
             ("a.vcf", site.format("P_00")), ("a.vcf", site.format("c1")), (None, site.format("c2")), (None, head),
             ("b.vcf", site.format("c3")), ("a.vcf", None), ("a.vcf", "")]
    table = spark.createDataFrame([(i, f, i, v) for i, (f, v) in enumerate(lines)], LINES_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(src)
    written, plans = VersionedTable.write, {}

    def write(self, df, version):
        plans[self.root.rsplit("/", 1)[-1]] = df._jdf.queryExecution().optimizedPlan().toString()
        written(self, df, version)

    monkeypatch.setattr(VersionedTable, "write", write)
    calls = S.stream_vcf_to_calls_table(spark, src, out)
    assert _bag(calls) == _bag(C.vcf_to_calls_table(table)) and calls.count() == 6
    waiting = spark.read.parquet(VersionedTable(spark, f"{out}/pending", S._PENDING_SCHEMA).path(0))
    assert {(r.file_name, r.chrom) for r in waiting.collect()} == {(None, "c2"), ("b.vcf", "c3")}
    assert "LeftAnti" in plans["pending"][plans["pending"].rindex("split("):]

    sites = spark.createDataFrame([("P_07_v3", 7, "A", "C", ["s1"], ["0/1"])],
                                  "chrom string, pos long, ref string, alt string, samples array<string>, cells array<string>")
    plan = S._calls_from_sites(sites)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan[:plan.index("Generate")]


def test_annotation_store_ignores_arrival_order(spark, dirs):
    src, out = dirs
    table = f"{tables_dir('odd')}/site_annotations.parquet"
    chunks = _split(table, 5, seed=4)
    _arrive(src, chunks, 0, 5)
    got = S.annotations_upsert_store(spark, src, out, max_files_per_trigger=1)
    raw = spark.read.parquet(table)
    want = latest_per_key(raw.withColumnRenamed("key", "id")).select(*UPSERT_COLUMNS)
    assert _bag(got) == _bag(want)
    assert got.count() == raw.select("key").distinct().count()


def test_replayed_batch_rewrites_only_its_own_version(spark, dirs):
    from pyspark.sql import types as T

    from hapflow.streaming.tables import VersionedTable

    _, out = dirs
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = VersionedTable(spark, f"{out}/t", schema)
    assert table.read_latest().count() == 0
    table.write(spark.createDataFrame([(1, 10)], schema), 0)
    table.write(spark.createDataFrame([(1, 10), (2, 20)], schema), 1)
    table.write(spark.createDataFrame([(1, 11), (2, 20)], schema), 1)
    assert table.versions() == [0, 1]
    assert sorted(table.read_latest().collect()) == [(1, 11), (2, 20)]
    assert table.read_before(1).collect() == [(1, 10)]
    assert table.read_before(0).count() == 0
