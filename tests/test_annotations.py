"""Conforming annotation rows, the key-value summary and the upsert store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hapflow.operators.conform import conform_table
from hapflow.plans import annotations as A
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

FLAT = ("id string, key string, value int, impact string, consequences array<string>, "
        "scores array<string>, flags array<boolean>, allele_freq float, qual string, "
        "n_carriers bigint, attributes string, annotated_at string")
NESTED = FLAT.replace("value int, ", "value int, gene struct<gene_id:string,gene_name:string,"
                      "strand:string,cds_start:bigint,cds_end:bigint>, ")


def _ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conformed_schemas_and_round_trip(spark, scale):
    folder = tables_dir(scale)
    raw = spark.read.parquet(f"{folder}/site_annotations.parquet")
    flat = A.conform_flat_table_job(spark, folder)
    nested = A.conform_nested_table_job(spark, folder)
    assert _ddl(flat) == FLAT
    assert _ddl(nested) == NESTED
    assert flat.count() == raw.count() == nested.count()
    back = flat.select(
        "id", "key", F.col("qual").cast("double").alias("qual"),
        F.transform("scores", lambda x: x.cast("double")).alias("scores"),
        F.map_entries(F.from_json("attributes", "map<string,string>")).alias("attributes"))
    orig = raw.select(F.col("key").alias("id"), "key", "qual", "scores",
                      F.map_entries("attributes").alias("attributes"))
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    gene_nulls = nested.filter(F.col("gene").isNull()).count()
    assert gene_nulls == raw.filter(F.col("gene").isNull()).count()


def test_null_struct_stays_null_and_inner_fields_conform(spark):
    df = spark.createDataFrame(
        [(1, 2.5, [1.5], (3, 0.25)), (2, None, None, None), (3, 1.0, [], (None, None))],
        "k long, q double, xs array<double>, v struct<s:long,p:double>")
    flat = conform_table(df, ["k"])
    nested = conform_table(df, ["k"], nested=True)
    assert _ddl(flat) == "id string, k bigint, q string, xs array<string>"
    assert _ddl(nested) == ("id string, k bigint, q string, xs array<string>, "
                            "v struct<s:bigint,p:string>")
    rows = {r.id: r for r in nested.collect()}
    assert rows["2"].v is None
    assert rows["3"].v is not None and rows["3"].v.s is None and rows["3"].v.p is None
    assert float(rows["1"].v.p) == 0.25 and float(rows["1"].q) == 2.5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kv_summary(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(A.kv_table_summary_job(spark, folder), A.KV_TABLE_SUMMARY_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_store_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(A.annotations_upsert_store_job(spark, folder),
                     A.ANNOTATIONS_UPSERT_STORE_SQL, folder)
