"""Packing token sequences: linear grouping of large pieces, then best fit.

Documents become pieces of at most ``capacity`` tokens.  Only the number of pieces of every
length, at most ``capacity`` figures, reaches the planner, which lays out all sequences as
runs of equal content:

1. Large lengths are sorted and rounded up within groups of equal cardinality, which
   leaves few sizes; a linear programme over their configurations (ways to fill one
   sequence) is solved by column generation.
2. Real pieces take the places of the rounded ones, which frees the rounding's room.
3. What is left, the small pieces above all, goes where it fits best.

The plan is a table of slots whose size depends on ``capacity`` and not on the corpus.  The
pieces of each length are numbered and find their sequence and offset in it.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How a text is split before byte pairs are merged (the pattern of byte-level BPE vocabularies).
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_encodings: dict[str, object] = {}


def load_encoding(tokenizer_path: str):
    """The byte-level BPE vocabulary of a tokenizer's JSON file, loaded once per process.

    In such a file every byte is written as one printable character: itself, or the next free
    one from code point 256 on.  The file's added tokens stand for their literal text wherever a
    text that is encoded with ``allowed_special="all"`` holds it.
    """
    if tokenizer_path not in _encodings:
        import tiktoken

        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        _encodings[tokenizer_path] = tiktoken.Encoding(
            "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[tokenizer_path]


def token_ids(text: str, tokenizer_path: str) -> list[int]:
    """The ids of a text, with added tokens as single ids.

    The fast encoder's pattern gives up on white space of hundreds of thousands of characters in a
    row; such a text goes through the slower library that the file belongs to.
    """
    try:
        return load_encoding(tokenizer_path).encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                 text_col: str = "text", id_col: str = "doc_id", end_id: int = 0) -> DataFrame:
    """The pieces of every document: its token ids, then ``end_id``, cut where too long.

    Columns: doc_id, piece (from 0), start (ids before it), length and the CRC-32 of its ids as
    little-endian 32-bit integers.  In a document that is cut, all pieces but the first are
    full.  A null text counts as empty and gives one piece.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", tokenizer_path), end_id], dtype="<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInPandas(run, PIECES)


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest total value."""
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(sizes), capacity + 1), dtype=np.int64)
    for k, (size, value) in enumerate(zip(sizes, values)):
        before = best.copy()
        for n in range(1, capacity // size + 1):
            better = before[: capacity + 1 - n * size] + n * value
            where = better > best[n * size:] + 1e-12
            best[n * size:][where] = better[where]
            taken[k, n * size:][where] = n
    room, out = capacity, np.zeros(len(sizes), dtype=np.int64)
    for k in range(len(sizes) - 1, -1, -1):
        out[k] = taken[k, room]
        room -= out[k] * sizes[k]
    return out


def solve_configurations(sizes: np.ndarray, counts: np.ndarray,
                         capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, from a linear programme, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-9:
            break
        amounts = np.linalg.solve(basis, counts)
        change = np.linalg.solve(basis, column.astype(float))
        ratios = np.where(change > 1e-12, np.maximum(amounts, 0) / np.where(change > 1e-12, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    amounts = np.linalg.solve(basis, counts)
    return [(basis[:, j].round().astype(np.int64), int(amounts[j] + 1e-9))
            for j in range(len(sizes)) if amounts[j] >= 1]


class Layout:
    """Runs of sequences with equal content, and the slots for each length in them."""

    def __init__(self, capacity: int, counts: Mapping[int, int]):
        self.capacity, self.left = capacity, dict(counts)
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(self, first: int, n: int, room: int, lengths: list[int]) -> None:
        """Put one piece of each length in every one of ``n`` sequences that have ``room`` left."""
        for length in lengths:
            self.slots.append((length, self.used[length], n, first, self.capacity - room))
            self.used[length] += n
            self.left[length] -= n
            room -= length
        self.gaps[room].append((first, n))

    def open(self, n: int, lengths: list[int]) -> None:
        self.sequences += n
        self.put(self.sequences - n, n, self.capacity, lengths)

    def best_fit(self, length: int) -> None:
        """Put all remaining pieces of one length where the least room is left over."""
        room = length
        while self.left[length] > 0:
            while room <= self.capacity and not self.gaps[room]:
                room += 1
            new = room > self.capacity
            space = self.capacity if new else room
            first, n = (0, self.left[length]) if new else self.gaps[room].pop()
            each = min(space // length, self.left[length])
            use = min(n, self.left[length] // each)
            if new:
                self.open(use, [length] * each)
            else:
                if n > use:
                    self.gaps[room].append((first + use, n - use))
                self.put(first, use, room, [length] * each)
            room = length


def plan_sequences(counts: Mapping[int, int], capacity: int, groups: int = 48,
                   large_shares: tuple[float, ...] = (1 / 8, 1 / 4, 1 / 3, 1 / 2)) -> Layout:
    """Lay out ``counts[length]`` pieces of every length in as few sequences as found.

    A length counts as large from some share of the capacity on; the best of several is used.
    """
    return min((lay_out(counts, capacity, groups, share) for share in large_shares),
               key=lambda layout: layout.sequences)


def lay_out(counts: Mapping[int, int], capacity: int, groups: int, large_share: float) -> Layout:
    """One layout by linear grouping of all lengths above ``large_share`` of the capacity."""
    layout = Layout(capacity, counts)
    if counts.get(capacity):
        layout.open(counts[capacity], [capacity])
    large = [x for x in sorted(counts, reverse=True) if capacity * large_share < x < capacity and counts[x]]
    total, seen, members = sum(counts[x] for x in large), 0, defaultdict(list)
    for x in large:
        members[seen * groups // total].append(x)
        seen += counts[x]
    queues = list(members.values())
    if queues:
        sizes = np.array([q[0] for q in queues])
        amounts = np.array([sum(counts[x] for x in q) for q in queues], dtype=float)
        configurations = solve_configurations(sizes, amounts, capacity)
        for places, n in sorted(configurations, key=lambda c: -int(c[0] @ sizes)):
            wanted = [(queues[k], int(m)) for k, m in enumerate(places) if m]
            while n > 0:
                lengths, run = [], n
                for queue, m in wanted:
                    while queue and layout.left[queue[0]] == 0:
                        queue.pop(0)
                    available = iter([x for x in queue if layout.left[x]])
                    need = m
                    while need and (x := next(available, None)) is not None:
                        take = min(need, layout.left[x])
                        lengths += [x] * take
                        run = min(run, layout.left[x] // take)
                        need -= take
                if not lengths:
                    break
                layout.open(run, lengths)
                n -= run
    for length in sorted(counts, reverse=True):
        layout.best_fit(length)
    return layout


def spread_evenly(index: Column, total: int, block: int) -> Column:
    """Renumbers 0 to ``total`` - 1 so that every ``block`` neighbours come from all over the old order."""
    strides = max(1, total // block)
    each, longer = divmod(total, strides)
    start = index % strides
    return start * each + F.least(start, F.lit(longer)) + F.floor(index / strides)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, bucket_rows: int = 20_000,
                block_sequences: int = 512) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``; the pieces of a sequence leave no gaps.

    The plan goes by length, and sources differ in length.  Sequences are therefore numbered so that each block
    of about ``block_sequences`` of them holds all parts of the plan, and so the sources in their shares.

    Needs the columns doc_id, piece and length.  Pieces of one length are numbered in buckets,
    so a length that a third of all pieces share is spread over many tasks.
    """
    pieces = checkpointed(pieces)
    spark = pieces.sparkSession
    buckets = max(1, pieces.count() // bucket_rows)
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    layout = plan_sequences(counts, capacity)
    slots = layout.slots or [(0, 0, 0, 0, 0)]
    plan = spark.createDataFrame(pd.DataFrame(
        slots, columns=["length", "_from", "_count", "_first", "offset"], dtype="int64"))
    before = sizes.select("length", "_bucket", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    numbered = (keyed.withColumn("_rank", rank).join(before, ["length", "_bucket"])
                .withColumn("_index", F.col("_before") + F.col("_rank") - 1))
    inside = ((numbered["length"] == plan["length"]) & (F.col("_index") >= F.col("_from"))
              & (F.col("_index") < F.col("_from") + F.col("_count")))
    return numbered.join(F.broadcast(plan), inside).select(
        *[numbered[c] for c in pieces.columns],
        spread_evenly(F.col("_first") + F.col("_index") - F.col("_from"), layout.sequences, block_sequences).alias(
            "sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """All documents as packed pieces: see :func:`token_pieces` and :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)
