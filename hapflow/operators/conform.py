"""Conform rows to a wide-column store's type system.

Wide-column stores keep strings, 32- and 64-bit integers, booleans and floats
natively, plus lists of them; everything else is stored as text.  One
schema-driven ``select`` rewrites every column, so the conversion is a single
projection inside whole-stage code generation.

Flat form: struct columns are dropped.  Nested form: struct columns are kept
and their fields conformed recursively; a null struct stays null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a wide-column store keeps as they are (also as list elements).
NATIVE_TYPES = (T.StringType, T.IntegerType, T.LongType, T.BooleanType, T.FloatType)


def _is_native(dt: T.DataType) -> bool:
    return isinstance(dt, NATIVE_TYPES)


def _as_text(c: Column, dt: T.DataType) -> Column:
    """Text form of a value: JSON for maps, structs and lists, cast otherwise.

    A rendered double parses back to the same value.
    """
    if isinstance(dt, (T.MapType, T.StructType, T.ArrayType)):
        return F.to_json(c)
    return c.cast("string")


def _conform(c: Column, dt: T.DataType, nested: bool) -> Column | None:
    if _is_native(dt):
        return c
    if isinstance(dt, T.ArrayType):
        if _is_native(dt.elementType):
            return c
        return F.transform(c, lambda x: _as_text(x, dt.elementType))
    if isinstance(dt, T.StructType):
        if not nested:
            return None
        fields = []
        for f in dt.fields:
            inner = _conform(c[f.name], f.dataType, nested)
            if inner is not None:
                fields.append(inner.alias(f.name))
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return _as_text(c, dt)


def conform_table(df: DataFrame, key_cols: Sequence[str], nested: bool = False) -> DataFrame:
    """Add a string ``id`` from ``key_cols`` and conform every column.

    With one key column ``id`` is its value; several are joined with ':'.
    Column order: ``id``, then the input order.
    """
    keys = [F.col(k).cast("string") for k in key_cols]
    id_col = keys[0] if len(keys) == 1 else F.concat_ws(":", *keys)
    cols = [id_col.alias("id")]
    for f in df.schema.fields:
        out = _conform(F.col(f.name), f.dataType, nested)
        if out is not None:
            cols.append(out.alias(f.name))
    return df.select(*cols)


def summarize_kv_table(kv: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Row count, first row by key and total of the value column, in one pass.

    ``first_key`` is the smallest key; ``first_value`` the smallest non-null
    value among that key's rows (null if all are null); ``total`` the 64-bit
    sum of non-null values.  Columns: ``n, first_key, first_value, total``.
    """
    first = F.min(F.struct(F.col(key).alias("k"), F.col(value).isNull().alias("missing"),
                           F.col(value).alias("v")))
    out = kv.agg(F.count(F.lit(1)).alias("n"), first.alias("_first"),
                 F.sum(F.col(value).cast("bigint")).alias("total"))
    return out.select("n", F.col("_first.k").alias("first_key"),
                      F.col("_first.v").alias("first_value"), "total")


UPSERT_COLUMNS = ["id", "value", "impact", "consequences", "allele_freq", "n_carriers",
                  "annotated_at"]


def latest_per_key(rows: DataFrame, columns: Sequence[str] = UPSERT_COLUMNS) -> DataFrame:
    """The stored row of each ``id``: greatest ``annotated_at``, then value, then qual.

    Nulls order lowest.  Rows tied on all three are ordered by the remaining
    columns, so the choice never depends on arrival order.  The rule is
    associative, so batches can be merged in any order.
    """
    order = ["annotated_at", "value", "qual"] + [c for c in columns
                                                 if c not in ("id", "annotated_at", "value")]
    best = F.max(F.struct(*[F.col(c) for c in order]))
    out = rows.groupBy("id").agg(best.alias("_b"))
    return out.select("id", *[F.col(f"_b.{c}").alias(c) for c in order])
