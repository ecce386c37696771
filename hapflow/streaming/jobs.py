"""Streaming versions of the ingest, aggregation and upsert jobs.

Each job reads its input as an append-only stream of Parquet files, keeps its
state in Structured Streaming's checkpointed state store (the call table is its
own state), and writes its
result once per micro-batch (see :mod:`hapflow.streaming.tables`).  Stopping
and restarting a job with the same ``out_dir`` resumes from the checkpoint
without losing or double-counting rows; the final table equals the batch job
on the whole input.

Output layout below ``out_dir``: ``checkpoint*/`` for the streaming state,
and one folder per result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hapflow.functions import vcf as V
from hapflow.functions.genotypes import is_valid_record
from hapflow.operators.calls import CALLS_TABLE_COLUMNS
from hapflow.operators.conform import UPSERT_COLUMNS, latest_per_key
from hapflow.operators.joins import broadcast_headers
from hapflow.operators.lines import DIGEST, with_digest
from hapflow.operators.records import dedup_calls, encode_records
from hapflow.sources.genotypes import GENOTYPE_SCHEMA
from hapflow.sources.vcf import LINES_SCHEMA, data_lines
from hapflow.streaming.tables import VersionedTable, file_stream, run_available

BINS_SCHEMA = T.StructType([T.StructField("bin", T.IntegerType()),
                            T.StructField("n_sites", T.LongType()),
                            T.StructField("mean_het", T.DoubleType())])


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict):
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def stream_population_het_by_maf_bin(spark: SparkSession, source: str, out_dir: str,
                                     max_files_per_trigger: int | None = None,
                                     trigger: dict | None = None) -> DataFrame:
    """Keep the population heterozygosity per MAF bin up to date as lines arrive.

    Identical lines of a file are dropped by streaming deduplication on
    ``(file_name, digest)``, then a streaming aggregation keeps ``n_sites`` and
    the sum of heterozygosity per bin.  After each batch the complete bin
    table is written.  Returns the latest bin table.
    """
    trigger = trigger or {"availableNow": True}
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    d = with_digest(data_lines(lines))
    maf = V.fold_maf(V.info_af(V.field(F.col("fields"), 7)))
    sites = d.select("file_name", DIGEST, V.frequency_bin(maf).alias("bin"),
                     V.expected_het(maf).alias("het")).filter(F.col("bin").isNotNull())
    counts = sites.dropDuplicates(["file_name", DIGEST]).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("het").alias("sum_het"))
    table = VersionedTable(spark, f"{out_dir}/bins", BINS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("bin", "n_sites",
                                 (F.col("sum_het") / F.col("n_sites")).alias("mean_het")),
                    batch_id)

    query = _start(counts, "complete", sink, f"{out_dir}/checkpoint", trigger)
    run_available(query)
    return table.read_latest()


CALLS_SCHEMA = T.StructType([
    T.StructField("chrom", T.StringType()), T.StructField("chrom_short", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()), T.StructField("sample_id", T.StringType()),
    T.StructField("gt", T.StringType()), T.StructField("code1", T.IntegerType()),
    T.StructField("code2", T.IntegerType()), T.StructField("depth", T.LongType()),
])

_HEADERS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField("line_no", T.LongType()),
                                T.StructField("samples", T.ArrayType(T.StringType()))])

_PENDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()), T.StructField("cells", T.ArrayType(T.StringType())),
])


def _pending_sites(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    return data_lines(lines).select(
        "file_name", V.field(f, 0).alias("chrom"), V.as_long(V.field(f, 1)).alias("pos"),
        V.field(f, 3).alias("ref"), V.field(f, 4).alias("alt"), V.sample_cells(f).alias("cells"))


def _calls_from_sites(sites: DataFrame) -> DataFrame:
    # The short name is found once for each site, not for each of its cells.
    cells = sites.withColumn("chrom_short", V.short_chrom_name("chrom")).select(
        "chrom", "chrom_short", "pos", "ref", "alt", "samples", F.posexplode("cells").alias("i", "cell"))
    cells = cells.withColumn("sample_id", F.get(F.col("samples"), F.col("i"))) \
                 .filter(F.col("sample_id").isNotNull())
    gt = V.cell_gt(F.col("cell"))
    a1, a2 = V.gt_alleles(gt)
    return cells.select(
        "chrom", "chrom_short", "pos", "ref", "alt", "sample_id", gt.alias("gt"), V.allele_code(a1).alias("code1"),
        V.allele_code(a2).alias("code2"), V.cell_read_counts(F.col("cell"))["depth"].alias("depth"))


def read_calls_table(spark: SparkSession, path: str) -> DataFrame:
    """The calls table written by :func:`stream_vcf_to_calls_table`."""
    if not _exists(spark, path):
        return spark.createDataFrame([], CALLS_SCHEMA)
    stored = T.StructType(CALLS_SCHEMA.fields + [T.StructField("_batch", T.LongType())])
    return spark.read.schema(stored).parquet(path).select(*CALLS_TABLE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_vcf_to_calls_table(spark: SparkSession, source: str, out_dir: str,
                              max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Ingest VCF lines as they arrive into the long calls table.

    Repeated lines are dropped by streaming deduplication.  Data lines wait in
    a pending table until their file's '#CHROM' line has arrived.  Each batch
    appends its calls under ``calls/chrom_short=<c>/_batch=<id>``; a replayed
    batch overwrites exactly its own partitions.  Returns the calls table.
    """
    trigger = trigger or {"availableNow": True}
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    fresh = with_digest(lines).dropDuplicates(["file_name", DIGEST]).drop(DIGEST)
    headers = VersionedTable(spark, f"{out_dir}/headers", _HEADERS_SCHEMA)
    pending = VersionedTable(spark, f"{out_dir}/pending", _PENDING_SCHEMA)
    calls_path = f"{out_dir}/calls"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_headers = batch.filter(V.is_header_line("value")).select(
            "file_name", "line_no", V.sample_cells(V.split_fields("value")).alias("samples"))
        known = headers.read_before(batch_id).unionByName(new_headers)
        known = known.groupBy("file_name").agg(
            F.min_by(F.struct("line_no", "samples"), "line_no").alias("h")).select(
            "file_name", "h.line_no", "h.samples")
        headers.write(known, batch_id)
        known = broadcast_headers(headers.read_before(batch_id + 1).select("file_name", "samples"),
                                  persist=False)

        def without_header(rows: DataFrame) -> DataFrame:
            return rows.join(known, "file_name", "left_anti")

        before = pending.read_before(batch_id)
        # Lines are chosen before they are split, so a line with a known header is split once, for its calls.
        pending.write(without_header(before).unionByName(_pending_sites(without_header(batch))), batch_id)

        ready = before.unionByName(_pending_sites(batch)).join(known, "file_name")
        out = _calls_from_sites(ready).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            out.write.mode("overwrite").partitionBy("chrom_short", "_batch").parquet(calls_path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        batch.unpersist()

    query = _start(fresh, "append", sink, f"{out_dir}/checkpoint", trigger)
    run_available(query)
    return read_calls_table(spark, calls_path)


DEDUP_CALLS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("contig", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("code1", T.IntegerType()),
    T.StructField("code2", T.IntegerType()), T.StructField("n_records", T.LongType()),
])

_CALL_KEYS = ["sample_id", "contig", "pos"]


def _merge_updates(table: VersionedTable, keys: list[str]):
    """A batch sink replacing the rows of updated keys in the keyed table."""
    def sink(updates: DataFrame, batch_id: int) -> None:
        updates = updates.select(*table.schema.fieldNames()).persist()  # else the state would be read and merged twice
        kept = table.read_before(batch_id).join(updates.select(*keys), keys, "left_anti")
        table.write(kept.unionByName(updates), batch_id)
        updates.unpersist()
    return sink


def stream_genotype_upsert_calls(spark: SparkSession, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Merge arriving genotype records into the deduplicated call table.

    The table keeps, per ``(sample_id, contig, pos)``, the largest code pair and
    the record count.  Each batch is merged with the version before it in one
    aggregation, so no second copy of all calls is kept as streaming state.  Invalid
    records go to ``quarantine/`` via the exactly-once file sink.  Returns the call table.
    """
    trigger = trigger or {"availableNow": True}
    records = file_stream(spark, source, GENOTYPE_SCHEMA, max_files_per_trigger)
    bad = records.filter(~is_valid_record())
    quarantine = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{out_dir}/checkpoint_quarantine")
                  .trigger(**trigger).start())
    table = VersionedTable(spark, f"{out_dir}/calls", DEDUP_CALLS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("n_records", F.lit(1).cast("bigint"))
        table.write(dedup_calls(table.read_before(batch_id).unionByName(arrived)), batch_id)

    calls = encode_records(records).select(*_CALL_KEYS, "code1", "code2")
    query = _start(calls, "append", sink, f"{out_dir}/checkpoint", trigger)
    run_available(query)
    run_available(quarantine)
    return table.read_latest()


ANNOTATION_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.IntegerType()),
    T.StructField("gene", T.StructType([
        T.StructField("gene_id", T.StringType()), T.StructField("gene_name", T.StringType()),
        T.StructField("strand", T.StringType()), T.StructField("cds_start", T.LongType()),
        T.StructField("cds_end", T.LongType())])),
    T.StructField("impact", T.StringType()),
    T.StructField("consequences", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("flags", T.ArrayType(T.BooleanType())),
    T.StructField("allele_freq", T.FloatType()), T.StructField("qual", T.DoubleType()),
    T.StructField("n_carriers", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("annotated_at", T.TimestampType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("value", T.IntegerType()),
    T.StructField("impact", T.StringType()),
    T.StructField("consequences", T.ArrayType(T.StringType())),
    T.StructField("allele_freq", T.FloatType()), T.StructField("n_carriers", T.LongType()),
    T.StructField("annotated_at", T.TimestampType()),
])


def annotations_upsert_store(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Upsert annotation records so that each key holds its most recent row.

    A streaming aggregation keeps the winning row per key (greatest
    ``annotated_at``, then value, then qual, nulls lowest); late rows with an
    older time never replace a newer one.  Each batch's updated keys replace
    their rows in the keyed table.  Returns the table.
    """
    trigger = trigger or {"availableNow": True}
    rows = file_stream(spark, source, ANNOTATION_SCHEMA, max_files_per_trigger)
    rows = rows.select(F.col("key").alias("id"), *[c for c in UPSERT_COLUMNS if c != "id"], "qual")
    best = latest_per_key(rows).select(*UPSERT_COLUMNS)
    table = VersionedTable(spark, f"{out_dir}/store", STORE_SCHEMA)
    query = _start(best, "update", _merge_updates(table, ["id"]), f"{out_dir}/checkpoint",
                   trigger)
    run_available(query)
    return table.read_latest()


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("impact", T.StringType()),
    T.StructField("n_annotations", T.LongType()), T.StructField("n_without_gene", T.LongType()),
])


def stream_annotations_per_day(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None, trigger: dict | None = None,
                               max_delay: str = "190 days") -> DataFrame:
    """Annotations per UTC day of ``annotated_at`` and impact, late records included.

    A record counts if it is at most ``max_delay`` older than the newest one before it; the state of
    days beyond that is dropped.  Each batch's counts are merged into the table by their maximum,
    as a day's counts only grow.  A null impact has rows of its own.  Returns the table.
    """
    trigger = trigger or {"availableNow": True}
    rows = file_stream(spark, source, ANNOTATION_SCHEMA, max_files_per_trigger)
    seconds = F.unix_timestamp(F.col("w.start"))
    counts = rows.withWatermark("annotated_at", max_delay).groupBy(
        F.window("annotated_at", "1 day").alias("w"), "impact").agg(
        F.count(F.lit(1)).alias("n_annotations"), F.count_if(F.col("gene").isNull()).alias("n_without_gene")).select(
        F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).alias("day"), "impact", "n_annotations",
        "n_without_gene")
    table = VersionedTable(spark, f"{out_dir}/days", DAILY_SCHEMA)

    def sink(updates: DataFrame, batch_id: int) -> None:
        merged = table.read_before(batch_id).unionByName(updates).groupBy("day", "impact").agg(
            F.max("n_annotations").alias("n_annotations"), F.max("n_without_gene").alias("n_without_gene"))
        table.write(merged, batch_id)

    run_available(_start(counts, "update", sink, f"{out_dir}/checkpoint", trigger))
    return table.read_latest()
