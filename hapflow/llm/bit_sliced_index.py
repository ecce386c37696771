"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  A block of rows is stored as bitmaps, one for each
dimension and binary digit.  The score of all rows of a block is the sum of slices
weighted by the query, which carry-save addition of whole bitmaps computes; the result is
itself bit-sliced.  The best rows are selected from its most significant slice downward, and
rows that tie at the boundary are taken by the smallest identifier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed


class BitSlices:
    """Bitmaps of one block of integer vectors, rows in the order of their identifiers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low = vectors.min(axis=0)
        above = (vectors - self.low).astype(np.uint64)
        self.digits = max(1, int(above.max()).bit_length())
        self.words = -(-len(ids) // 64)
        rows = np.zeros((above.shape[1], self.words * 64), dtype=np.uint64)
        rows[:, : len(ids)] = above.T
        self.slices = np.stack([self._pack(rows >> np.uint64(d) & np.uint64(1))
                                for d in range(self.digits)], axis=1)
        self.inverse = ~self.slices
        self.all_rows = self._pack((np.arange(self.words * 64) < len(ids))[None])[0]

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(bool), axis=-1, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the inner products with ``query``, least significant first, and an offset.

        A negative weight counts the inverted slices, so that only additions are left.
        """
        top = 1 << self.digits
        offset = int(sum(int(q) * int(lo) + (int(q) * (top - 1) if q < 0 else 0)
                         for q, lo in zip(query, self.low)))
        piles: list[list[np.ndarray]] = []
        for dim in np.flatnonzero(query):
            weight = abs(int(query[dim]))
            slices = self.slices[dim] if query[dim] > 0 else self.inverse[dim]
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    while len(piles) < shift + self.digits:
                        piles.append([])
                    for digit in range(self.digits):
                        piles[shift + digit].append(slices[digit])
        out, at = [], 0
        while at < len(piles):
            pile = piles[at]
            if len(pile) > 1 and at + 1 == len(piles):
                piles.append([])
            while len(pile) > 2:
                a, b, c = pile.pop(), pile.pop(), pile.pop()
                either = a ^ b
                piles[at + 1].append(a & b | either & c)
                pile.insert(0, either ^ c)
            if len(pile) == 2:
                piles[at + 1].append(pile[0] & pile[1])
                pile[:] = [pile[0] ^ pile[1]]
            out.append(pile[0] if pile else np.zeros(self.words, dtype=np.uint64))
            at += 1
        return out, offset

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers and scores of the ``k`` best rows other than the query's own."""
        slices, offset = self.scores(query)
        open_rows = self.all_rows.copy()
        own = np.arange(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        np.bitwise_and.at(open_rows, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        sure, n_sure = np.zeros_like(open_rows), 0
        for bits in reversed(slices):
            high = open_rows & bits
            n_high = int(np.bitwise_count(high).sum())
            if n_sure + n_high > k:
                open_rows = high
            else:
                sure, n_sure, open_rows = sure | high, n_sure + n_high, open_rows & ~bits
        rows = np.concatenate([self._rows(sure), self._rows(open_rows)[: k - n_sure]])
        score = np.full(len(rows), offset, dtype=np.int64)
        for power, bits in enumerate(slices):
            score += (bits[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << power
        return self.ids[rows], score

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows ``id``, ``vector``: components floor(scale * x) as little-endian 64-bit integers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "vector": [
                np.floor(scale * np.asarray(v, dtype=np.float64)).astype("<i8").tobytes()
                for v in batch["vector"]]})

    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .mapInPandas(run, "id long, vector binary"))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                        id_col: str = "vec_id", vector_col: str = "embedding",
                        block_rows: int = 65_536, query_rows: int = 256) -> DataFrame:
    """The ``k`` rows with the highest quantised inner product for every query row.

    ``is_query`` picks the queries by the id column.  Columns: query_id, rank (from 1), the id
    column and score; ties go to the smaller id, and fewer rows come back when there are
    fewer.  All vectors must have one length.  Every block of rows meets every block of
    queries in a task of its own, so memory depends on the block sizes alone.
    """
    rows = checkpointed(quantised(vectors, id_col, vector_col, scale))
    queries = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // query_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one of its own ``n`` blocks, copied to every one of the other side."""
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"),
                                              F.lit(m - 1).cast("long"))).alias(other))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            index = BitSlices(rows["id"].to_numpy(), np.frombuffer(
                b"".join(rows["vector"]), dtype="<i8").reshape(len(rows), -1))
            for query_id, vector in zip(queries["id"], queries["vector"]):
                ids, scores = index.top(query_id, np.frombuffer(vector, dtype="<i8"), k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["query_block", "row_block"]
    found = (dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
             .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
