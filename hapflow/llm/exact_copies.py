"""Exact duplicate removal by a tree-merge of digest runs.

Every row is reduced to the SHA-256 digest and byte length of its normalised
text.  Rows are dealt into runs by a hash of their id, each run keeps one entry
per digest (size of the group, identifier to keep), and the runs are merged
``fan_in`` at a time until one is left.  A text that a third of all rows repeat is
therefore never gathered in one place: each merge sees it at most ``fan_in``
times, and the result goes back to its rows run by run.  Only digests and identifiers
are shuffled, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed


def normalised_text(text: Column) -> Column:
    """Text with A-Z in lower case and everything else unchanged; null gives ''."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copy_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      keep: str = "largest", runs: int = 512, fan_in: int = 8) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: the id column, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.  Texts are
    equal when they are identical after :func:`normalised_text`; null and empty texts
    form one group.  ``keep`` is 'largest' or 'smallest' identifier.  Rows that repeat both
    id and text are all reported as kept (they are the same document).  A null id is
    kept only when its whole group has null ids.  Other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    text = normalised_text(F.col(text_col))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.pmod(F.xxhash64(id_col), F.lit(runs)).cast("int").alias("run")))
    entries = merged = rows.groupBy("digest", "n_bytes", "run").agg(
        best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        keys = ["digest", "n_bytes"] + ([F.floor(F.col("run") / fan_in).cast("int").alias("run")]
                                        if runs > 1 else [])
        merged = merged.groupBy(*keys).agg(best("keep_id").alias("keep_id"),
                                           F.sum("group_size").alias("group_size"))
    by_run = entries.select("digest", "n_bytes", "run").join(merged.drop("run"), ["digest", "n_bytes"])
    return rows.join(by_run, ["digest", "n_bytes", "run"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      keep: str = "largest") -> DataFrame:
    """``docs`` with one row of every group of equal texts, in its own columns.

    Rows are matched by id and text digest together, so repeated rows leave one row and
    null ids are treated as in :func:`exact_copy_groups`.
    """
    def row_key(digest: Column) -> Column:
        return F.struct(digest, F.coalesce(F.col(id_col).cast("string"), F.lit("")))

    kept = (exact_copy_groups(docs, text_col, id_col, keep).where("kept")
            .select(row_key(F.unhex("text_sha256")).alias("_row_key")).distinct())
    digest = F.unhex(F.sha2(normalised_text(F.col(text_col)), 256))
    return (docs.withColumn("_row_key", row_key(digest)).join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
