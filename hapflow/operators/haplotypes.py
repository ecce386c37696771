"""Markers, haplotype panels and haplotype text lines from VCF lines.

The long panel ``(cohort, hap_id, chrom, pos, snp_index, code)`` is the
central table of the selection scan.  Wide rows (one text line per haplotype)
exist only at the export boundary, one chromosome at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.functions import vcf as V
from hapflow.operators.joins import broadcast_if_small, group_rows
from hapflow.operators.lines import DIGEST
from hapflow.operators.marker_codes import genotype_matrix
from hapflow.operators.numbering import dense_index
from hapflow.operators.persist import checkpointed
from hapflow.operators.records import BLOCK
from hapflow.sources.samples import rank_members
from hapflow.sources.vcf import data_lines


def snp_sites(lines: DataFrame, with_cells: bool = False, chrom: str | None = None,
              across_files: bool = False, with_key: bool = False) -> DataFrame:
    """Distinct SNP data lines with an integer position, of one chromosome if named.

    A repeated line counts once in each file, or once in all with ``across_files``.

    Columns: ``file_name, _digest, contig, chrom, pos, ref, alt`` and, with
    ``with_cells``, the genotypes of the samples as ``cells`` (their other fields would only
    make the shuffle larger); with ``with_key``, ``site_key`` is the
    CHROM:POS:REF:ALT text under which annotations are stored.
    """
    sites = snp_lines(lines, with_genotypes=with_cells, with_key=with_key)
    if chrom is not None:
        sites = sites.filter(F.col("chrom") == chrom)
    sites = sites.dropDuplicates([DIGEST] if across_files else ["file_name", DIGEST])
    return sites.withColumn("cells", F.split("genotypes", "\t")).drop("genotypes") if with_cells else sites


def snp_lines(lines: DataFrame, with_genotypes: bool = False, with_key: bool = False) -> DataFrame:
    """The lines of :func:`snp_sites` with their repeats, and ``genotypes`` as tab-separated text."""
    # Spark may split a line once for every field that is used, so only the short beginning is split for most of
    # them, and the many cells stay in one piece.
    f = F.split(F.substring_index("value", "\t", 5), "\t")
    ref, alt = V.field(f, 3), V.field(f, 4)
    cols = ["file_name", V.value_digest("value").alias(DIGEST), V.field(f, 0).alias("contig"),
            V.as_long(V.field(f, 1)).alias("pos"), ref.alias("ref"), alt.alias("alt")]
    if with_genotypes:
        cells = V.field(F.split("value", "\t", V.FIRST_SAMPLE_FIELD + 1), V.FIRST_SAMPLE_FIELD)
        cells = F.rtrim(F.coalesce(cells, F.lit("")), F.lit("\t"))
        cols.append(F.regexp_replace(cells, ":[^\t]*+", "").alias("genotypes"))
    if with_key:
        cols.append(F.concat_ws(":", V.field(f, 0), V.field(f, 1), ref, alt).alias("site_key"))
    sites = lines.filter(V.is_data_line("value")).filter(V.is_snp_site(ref, alt)).select(*cols)
    return sites.filter(F.col("pos").isNotNull()).withColumn("chrom", V.short_chrom_name("contig"))


def member_cells(markers: DataFrame, members: DataFrame, *keys: str) -> DataFrame:
    """One row per marker and cell position, for every position that a member has.

    A line that ends early gives empty cells, which code as missing.
    """
    width = F.coalesce(members.agg(F.max("sample_index") + 1).scalar(), F.lit(0)).cast("int")
    missing = F.array_repeat(F.lit(""), F.greatest(width - F.size("cells"), F.lit(0)))
    return markers.select(*keys, F.posexplode(F.concat("cells", missing)).alias("sample_index", "cell"))


def index_markers(sites: DataFrame) -> DataFrame:
    """Number markers from 0 by chromosome (binary order), pos, ref and alt."""
    return dense_index(sites, ["chrom", "pos"], index_col="snp_index",
                       tie_break=["ref", "alt", "file_name", DIGEST])


def marker_id(chrom: Column, index: Column) -> Column:
    """Marker id 'F<chrom>_<index>'."""
    return F.concat(F.lit("F"), chrom, F.lit("_"), index.cast("string"))


def map_line(snp_id: Column, chrom: Column, pos: Column) -> Column:
    """Marker-map line '<id> <chrom> <pos> 0 0'."""
    return F.concat_ws(" ", snp_id, chrom, pos.cast("string"), F.lit("0"), F.lit("0"))


def vcf_snp_map(lines: DataFrame) -> DataFrame:
    """Marker map of distinct SNP sites across all chromosomes.

    Columns: ``snp_index, snp_id, chrom, pos, ancestral, derived, line``.
    """
    m = index_markers(snp_sites(lines))
    snp_id = marker_id(F.col("chrom"), F.col("snp_index"))
    return m.select("snp_index", snp_id.alias("snp_id"), "chrom", "pos",
                    F.lit(0).alias("ancestral"), F.lit(0).alias("derived"),
                    map_line(snp_id, F.col("chrom"), F.col("pos")).alias("line"))


def vcf_snp_map_compat(lines: DataFrame) -> DataFrame:
    """The older map: lines kept by the inverted filter, in file order, repeats
    kept, chromosome by the older naming, position as written.

    Columns: ``snp_index, snp_id, chrom, pos, line``.
    """
    d = data_lines(lines, compat=True)
    f = F.col("fields")
    ref, alt = V.field(f, 3), V.field(f, 4)
    kept = d.filter(V.is_snp_site_compat(ref, alt)).select(
        "file_name", "line_no", V.compat_chrom_name(V.field(f, 0)).alias("chrom"),
        V.field(f, 1).alias("pos"))
    m = dense_index(kept, ["file_name", "line_no"], index_col="snp_index")
    snp_id = marker_id(F.col("chrom"), F.col("snp_index"))
    return m.select("snp_index", snp_id.alias("snp_id"), "chrom", "pos",
                    F.concat_ws(" ", snp_id, F.col("chrom"), F.col("pos"), F.lit("0"),
                                F.lit("0")).alias("line"))


def haplotype_panel(lines: DataFrame, members: DataFrame) -> DataFrame:
    """One code per cohort haplotype and SNP marker.

    ``members`` holds ``(cohort, sample_index, sample_id)``; members are ranked
    by sample index within a cohort and phases 0 and 1 become ``hap_id`` 2r and
    2r+1.  Columns: ``cohort, hap_id, sample_id, chrom, pos, snp_index, code``.
    """
    markers = index_markers(snp_sites(lines, with_cells=True))
    ranked = broadcast_if_small(rank_members(
        members.select("cohort", "sample_index", "sample_id"), "sample_index"))
    cells = member_cells(markers, members, "chrom", "pos", "snp_index")
    joined = cells.join(ranked, "sample_index").withColumn("c", V.cell_codes(F.col("cell")))
    both = F.array(F.struct(F.lit(0).alias("phase"), F.col("c.code1").alias("code")),
                   F.struct(F.lit(1).alias("phase"), F.col("c.code2").alias("code")))
    out = joined.select("cohort", "rank", "sample_id", "chrom", "pos", "snp_index",
                        F.explode(both).alias("p"))
    return out.select("cohort", (F.col("rank") * 2 + F.col("p.phase")).alias("hap_id"),
                      "sample_id", "chrom", "pos", "snp_index", F.col("p.code").alias("code"))


def coded_sites(lines: DataFrame, samples: Sequence[int], chrom: str | None = None) -> DataFrame:
    """The lines of :func:`snp_lines` with two bytes for each of the ``samples``, given by index, as ``codes``.

    Steps that number or turn markers then move a few bytes for each genotype.  Repeated lines stay.
    Columns: ``file_name, _digest, chrom, pos, ref, alt, codes``.
    """
    chosen = np.array(samples, dtype=np.int64)
    width = 1 + chosen.max(initial=-1)
    kept = ["file_name", DIGEST, "chrom", "pos", "ref", "alt"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = genotype_matrix(batch["genotypes"], width)[:, chosen]
            yield batch[kept].assign(codes=[c.tobytes() for c in codes])

    sites = snp_lines(lines, with_genotypes=True)
    if chrom is not None:
        sites = sites.filter(F.col("chrom") == chrom)
    return sites.select(*kept, "genotypes").mapInPandas(
        run, f"file_name string, {DIGEST} binary, chrom string, pos long, ref string, alt string, codes binary")


def haplotype_columns(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The panel of :func:`haplotype_panel` with one row per cohort and SNP marker.

    ``codes`` holds one byte per haplotype in ``hap_id`` order.  Columns: ``cohort, chrom, snp_index, pos, codes``.
    """
    rows = members.select("cohort", "sample_index").filter(F.col("sample_index").isNotNull()).collect()
    columns = {cohort: sorted(r.sample_index for r in rows if r.cohort == cohort)
               for cohort in sorted({r.cohort for r in rows})}
    # Numbering reads the sites twice, so they are written once.
    sites = coded_sites(lines, [i for indices in columns.values() for i in indices])
    markers = index_markers(checkpointed(sites.dropDuplicates(["file_name", DIGEST])))
    starts = np.cumsum([0, *(2 * len(indices) for indices in columns.values())]).tolist()
    cohorts = [F.struct(F.lit(cohort).alias("cohort"), F.substring("codes", start + 1, 2 * len(indices)).alias("codes"))
               for (cohort, indices), start in zip(columns.items(), starts)]
    each = F.array(*cohorts) if cohorts else F.array().cast("array<struct<cohort:string,codes:binary>>")
    return markers.select("chrom", "snp_index", "pos", F.explode(each).alias("c")).select(
        "c.cohort", "chrom", "snp_index", "pos", "c.codes")


def cohort_allele_frequency(panel: DataFrame) -> DataFrame:
    """Count and frequency of codes 1 and 2 per cohort and marker.

    Columns: ``cohort, snp_index, code, n_code, n_called, freq``.
    """
    counts = panel.groupBy("cohort", "snp_index").agg(
        F.count_if(F.col("code") == 1).alias("n1"), F.count_if(F.col("code") == 2).alias("n2"))
    counts = counts.withColumn("n_called", F.col("n1") + F.col("n2"))
    rows = counts.select("cohort", "snp_index", "n_called", F.explode(F.array(
        F.struct(F.lit(1).alias("code"), F.col("n1").alias("n_code")),
        F.struct(F.lit(2).alias("code"), F.col("n2").alias("n_code")))).alias("r"))
    rows = rows.filter(F.col("r.n_code") > 0)
    return rows.select("cohort", "snp_index", F.col("r.code").alias("code"),
                       F.col("r.n_code").alias("n_code"), "n_called",
                       (F.col("r.n_code") / F.col("n_called")).alias("freq"))


def vcf_to_haplotypes(lines: DataFrame, members: DataFrame, chrom: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Haplotype lines per cohort and the marker map of one chromosome (short name), or of every one.

    Markers are indexed within each chromosome by pos, ref and alt; a line repeated in any file counts once.
    They are turned from markers to haplotypes some at a time, and the pieces of text are then joined up.
    Returns ``(haplotypes, snp_map)``: ``cohort, chrom, hap_id, sample_id, line`` and
    ``chrom, marker_index, pos, line``.
    """
    ranked = rank_members(members.select("cohort", "sample_index", "sample_id"), "sample_index").filter(
        "sample_index >= 0").collect()
    haplotypes = pd.DataFrame([(r.cohort, 2 * r["rank"] + phase, r.sample_id) for r in ranked for phase in (0, 1)],
                              columns=["cohort", "hap_id", "sample_id"])
    sites = coded_sites(lines, [r.sample_index for r in ranked], chrom)
    markers = dense_index(checkpointed(sites.dropDuplicates([DIGEST])), ["pos"], index_col="marker_index",
                          group_by=["chrom"], tie_break=["ref", "alt", "file_name", DIGEST])

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (name, _), rows in batch.groupby(["chrom", "block"], sort=False):
                codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint8).reshape(len(rows), -1)
                text = np.full((codes.shape[1], 2 * len(rows)), ord(" "), dtype=np.uint8)
                text[:, ::2] = codes.T + ord("0")
                yield haplotypes.assign(chrom=name, first=rows["marker_index"].iloc[0],
                                        text=[t.tobytes().decode("ascii") for t in text])

    group = ["chrom", "block"]
    blocks = group_rows(markers.select("chrom", F.floor(F.col("marker_index") / BLOCK).alias("block"), "marker_index",
                                       "codes"), *group).sortWithinPartitions(*group, "marker_index")
    pieces = blocks.mapInPandas(
        turn, "cohort string, hap_id long, sample_id string, chrom string, first long, text string")
    keys = ["cohort", "chrom", "hap_id", "sample_id"]
    joined = group_rows(pieces, *keys).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("first", "text"))).alias("p"))
    haps = joined.select(*keys, F.concat(F.col("hap_id").cast("string"), F.lit(" "), F.array_join("p.text", "")).alias("line"))
    snp_id = marker_id(F.col("chrom"), F.col("marker_index"))
    snp_map = markers.select("chrom", "marker_index", "pos",
                             map_line(snp_id, F.col("chrom"), F.col("pos")).alias("line"))
    return haps, snp_map


def read_haplotype_folders(spark: SparkSession, haplotypes: str, snp_maps: str) -> DataFrame:
    """The long panel of all cohorts and chromosomes from folders of haplotype and marker-map files.

    Files lie under ``cohort=<name>/chrom=<name>`` and ``chrom=<name>``.  A marker's index is the
    number in its id, a code's marker its place in the haplotype line.  Columns: ``cohort, hap_id,
    chrom, pos, snp_index, code``.
    """
    fields = F.split(F.trim("value"), " ")
    markers = spark.read.schema("value string, chrom string").text(snp_maps).select(
        "chrom", F.substring_index(F.get(fields, 0), "_", -1).try_cast("bigint").alias("snp_index"),
        F.get(fields, 2).try_cast("bigint").alias("pos"))
    lines = spark.read.schema("value string, cohort string, chrom string").text(haplotypes)
    # Each line is split before it is exploded; else it would be split again for every one of its codes.
    rows = lines.select("cohort", "chrom", fields.alias("f")).select(
        "cohort", "chrom", F.get("f", 0).try_cast("bigint").alias("hap_id"), F.slice("f", 2, F.size("f")).alias("codes"))
    codes = rows.select("cohort", "chrom", "hap_id", F.posexplode("codes").alias("snp_index", "code"))
    return codes.join(broadcast_if_small(markers), ["chrom", "snp_index"]).select(
        "cohort", "hap_id", "chrom", "pos", F.col("snp_index").cast("bigint").alias("snp_index"),
        F.col("code").try_cast("int").alias("code"))


def read_haplotype_columns(spark: SparkSession, haplotypes: str, snp_maps: str) -> DataFrame:
    """The panel of :func:`read_haplotype_folders` with one row per cohort and marker.

    Haplotypes are cut into blocks of :data:`BLOCK` markers, and each block is turned from haplotypes to
    markers on its own.  ``codes`` holds one byte per haplotype in ``hap_id`` order; one without a code counts as
    missing.  Columns: ``cohort, chrom, snp_index, pos, codes``.
    """
    fields = F.split(F.trim("value"), " ")
    markers = spark.read.schema("value string, chrom string").text(snp_maps).select(
        "chrom", F.substring_index(F.get(fields, 0), "_", -1).try_cast("bigint").alias("snp_index"),
        F.get(fields, 2).try_cast("bigint").alias("pos"))
    lines = spark.read.schema("value string, cohort string, chrom string").text(haplotypes).select(
        "cohort", "chrom", F.split(F.trim("value"), " ", 2).alias("f")).select(
        "cohort", "chrom", F.get("f", 0).try_cast("bigint").alias("hap_id"), F.get("f", 1).alias("text"))
    everyone = lines.groupBy("cohort").agg(F.sort_array(F.collect_set("hap_id")).alias("everyone"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cohort, chrom, hap_id, text in batch.itertuples(index=False):
                codes = np.frombuffer((text or "").encode(), dtype=np.uint8)
                codes = codes[codes != ord(" ")] - ord("0")
                blocks = [codes[i:i + BLOCK].tobytes() for i in range(0, len(codes), BLOCK)]
                yield pd.DataFrame({"cohort": cohort, "chrom": chrom, "hap_id": hap_id,
                                    "block": np.arange(len(blocks)), "codes": blocks})

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes = np.zeros((max(map(len, row.codes)), len(row.everyone)), dtype=np.uint8)
                for place, own in zip(np.searchsorted(row.everyone, row.hap_ids), row.codes):
                    codes[:len(own), place] = np.frombuffer(own, dtype=np.uint8)
                yield pd.DataFrame({"cohort": row.cohort, "chrom": row.chrom,
                                    "snp_index": row.block * BLOCK + np.arange(len(codes)),
                                    "codes": [c.tobytes() for c in codes]})

    blocks = lines.mapInPandas(cut, "cohort string, chrom string, hap_id long, block long, codes binary")
    whole = group_rows(blocks, "cohort", "chrom", "block").groupBy("cohort", "chrom", "block").agg(
        F.collect_list(F.struct("hap_id", "codes")).alias("c")).join(F.broadcast(everyone), "cohort").select(
        "cohort", "chrom", "block", "everyone", F.col("c.hap_id").alias("hap_ids"), F.col("c.codes").alias("codes"))
    columns = whole.mapInPandas(turn, "cohort string, chrom string, snp_index long, codes binary")
    return columns.join(broadcast_if_small(markers), ["chrom", "snp_index"]).select(
        "cohort", "chrom", "snp_index", "pos", "codes")


def read_haplotype_panel(spark, hap_path: str, map_path: str, cohort: str,
                         chrom: str) -> DataFrame:
    """Long panel of one cohort from a haplotype file and its marker map.

    The map gives each marker's index (its line order), chromosome and
    position; each haplotype line gives its id and one code per marker in map
    order.  Markers of other chromosomes are dropped.  Columns: ``cohort,
    hap_id, chrom, pos, snp_index, code``.
    """
    from hapflow.sources.vcf import read_text_lines

    marker_lines = read_text_lines(spark, [map_path]).filter(F.length(F.trim("value")) > 0)
    markers = dense_index(marker_lines, ["file_name", "line_no"], index_col="snp_index")
    mparts = F.split(F.trim(F.col("value")), " ")
    markers = markers.select("snp_index", F.get(mparts, 1).alias("chrom"),
                             F.get(mparts, 2).try_cast("bigint").alias("pos"))
    haps = spark.read.text(hap_path).filter(F.length(F.trim("value")) > 0)
    hparts = F.split(F.rtrim(F.col("value")), " ")
    codes = haps.select(F.get(hparts, 0).try_cast("bigint").alias("hap_id"),
                        F.slice(hparts, 2, F.size(hparts) - 1).alias("codes")) \
        .select("hap_id", F.posexplode("codes").alias("snp_index", "code_text"))
    panel = codes.join(markers, "snp_index").filter(F.col("chrom") == chrom)
    return panel.select(F.lit(cohort).alias("cohort"), "hap_id", "chrom", "pos",
                        F.col("snp_index").cast("bigint").alias("snp_index"),
                        F.col("code_text").try_cast("int").alias("code"))
