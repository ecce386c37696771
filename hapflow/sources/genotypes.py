"""Nested genotype records stored as Parquet.

Only ``sampleId``, ``variant`` and ``alleles`` are needed by the haplotype
jobs; reading them through an explicit schema lets Spark prune the scan down
to the nested fields a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hapflow.functions.genotypes import is_valid_record, record_pos

GENOTYPE_SCHEMA = T.StructType([
    T.StructField("sampleId", T.StringType()),
    T.StructField("variant", T.StructType([
        T.StructField("contig", T.StructType([T.StructField("contigName", T.StringType())])),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("referenceAllele", T.StringType()),
        T.StructField("alternateAllele", T.StringType()),
    ])),
    T.StructField("alleles", T.ArrayType(T.StringType())),
    T.StructField("readDepth", T.IntegerType()),
    T.StructField("genotypeQuality", T.IntegerType()),
    T.StructField("phased", T.BooleanType()),
])

# Fields every genotype input must provide, with their types.
REQUIRED_FIELDS = {
    "sampleId": T.StringType(),
    "variant.contig.contigName": T.StringType(),
    "variant.start": T.LongType(),
    "alleles": T.ArrayType(T.StringType()),
}


class SchemaMismatch(ValueError):
    """The input lacks a required field or stores it with another type."""


def _lookup(schema: T.StructType, dotted: str) -> T.DataType | None:
    current: T.DataType = schema
    for name in dotted.split("."):
        if not isinstance(current, T.StructType) or name not in current.fieldNames():
            return None
        current = current[name].dataType
    return current


def check_genotype_schema(schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless the required fields are present.

    Integer starts stored as ``int`` are accepted and widened on read.
    """
    for dotted, expected in REQUIRED_FIELDS.items():
        found = _lookup(schema, dotted)
        if found is None:
            raise SchemaMismatch(f"genotype input has no field {dotted}")
        if found != expected and not (expected == T.LongType() and found == T.IntegerType()):
            raise SchemaMismatch(f"genotype field {dotted} is {found.simpleString()}, "
                                 f"expected {expected.simpleString()}")


def read_genotypes(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Read genotype records through :data:`GENOTYPE_SCHEMA`.

    With ``check`` the file schema (Parquet footers only) is compared with the
    required fields before any row is read.
    """
    if check:
        check_genotype_schema(spark.read.parquet(path).schema)
    return spark.read.schema(GENOTYPE_SCHEMA).parquet(path)


def flatten_genotypes(genotypes: DataFrame) -> DataFrame:
    """Flat call rows: one per record, with a ``valid`` flag."""
    return genotypes.select(
        F.col("sampleId").alias("sample_id"),
        F.col("variant.contig.contigName").alias("contig"),
        record_pos().alias("pos"),
        F.col("variant.referenceAllele").alias("ref"),
        F.col("variant.alternateAllele").alias("alt"),
        F.get(F.col("alleles"), 0).alias("allele1"),
        F.get(F.col("alleles"), 1).alias("allele2"),
        F.size(F.col("alleles")).alias("n_alleles"),
        F.col("readDepth").alias("read_depth"),
        F.col("genotypeQuality").alias("genotype_quality"),
        F.col("phased"),
        is_valid_record().alias("valid"),
    )


VALIDATED_COLUMNS = ["sample_id", "contig", "pos", "ref", "alt", "allele1", "allele2",
                     "n_alleles", "read_depth", "genotype_quality", "phased"]


def load_genotypes_validated(genotypes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid flat rows and a quarantine of invalid ones.

    The quarantine keeps the original record with a ``reason``.
    """
    flat = flatten_genotypes(genotypes)
    valid = flat.filter("valid").select(*VALIDATED_COLUMNS) \
        .withColumn("n_alleles", F.col("n_alleles").cast("int"))
    reason = (F.when(F.col("variant").isNull(), F.lit("no_variant"))
              .when(F.col("variant.contig.contigName").isNull(), F.lit("no_contig"))
              .when(F.col("variant.start").isNull(), F.lit("no_start"))
              .when(F.col("alleles").isNull(), F.lit("no_alleles")))
    quarantine = genotypes.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return valid, quarantine
