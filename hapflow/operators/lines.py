"""Identical lines of a file count once.

Lines are compared through a SHA-256 digest of their text, so finding the
repeats shuffles only ``(file_name, digest)`` and the few columns a job derives
from each line, never the multi-kilobyte lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hapflow.functions.vcf import value_digest

DIGEST = "_digest"


def with_digest(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the digest column used by :func:`first_copies`."""
    return df.withColumn(DIGEST, value_digest(value_col))


def first_copies(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, digest)``; derived columns of copies are equal."""
    return df.dropDuplicates(["file_name", DIGEST]).drop(DIGEST)
