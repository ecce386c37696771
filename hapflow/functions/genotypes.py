"""Column expressions over nested genotype records.

A record holds ``sampleId``, a ``variant`` struct (contig name, 0-based start,
alleles) and the called ``alleles`` as enum names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_record() -> Column:
    """A record is usable when variant, contig name, start and alleles are set."""
    return (F.col("variant").isNotNull()
            & F.col("variant.contig.contigName").isNotNull()
            & F.col("variant.start").isNotNull()
            & F.col("alleles").isNotNull())


def record_pos() -> Column:
    """1-based position of a record (VCF POS); ``start`` is 0-based."""
    return F.col("variant.start") + F.lit(1)


def enum_allele_code(allele: Column) -> Column:
    """'Ref' codes 1, 'Alt' codes 2; 'OtherAlt', 'NoCall', null or absent code 0."""
    return (F.when(allele == "Ref", F.lit(1))
            .when(allele == "Alt", F.lit(2))
            .otherwise(F.lit(0)))


def enum_allele_code_compat(allele: Column) -> Column:
    """The older coding: only 'Ref' counts (1); every other value codes 0."""
    return F.when(allele == "Ref", F.lit(1)).otherwise(F.lit(0))


def record_codes(compat: bool = False) -> tuple[Column, Column]:
    """Codes of the first two called alleles."""
    code = enum_allele_code_compat if compat else enum_allele_code
    return code(F.get(F.col("alleles"), 0)), code(F.get(F.col("alleles"), 1))
