"""Chromosome segments that haplotypes of different samples share.

A missing code agrees with everything, so agreement is not transitive and haplotypes cannot be
sorted into groups that agree.  Instead, tasks follow small squares of haplotypes along a
chromosome and hold one open run for each pair, however many markers there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.joins import group_rows

# Samples on each side of a square.
SQUARE = 32

# Positions at which all pairs of a square are compared at once.
BLOCK = 128

SEGMENTS = "a long, b long, chrom string, start_pos long, end_pos long, n_positions long"


class OpenRuns:
    """The current run of agreeing positions of every pair in one square and chromosome.

    Pairs are compared at a block of positions at once.  Most of their runs are short, so only those that
    can be long enough are looked at closely.
    """

    def __init__(self, first: int, second: int, shape: tuple[int, int], min_positions: int, min_length: int):
        self.first, self.second, self.min_positions, self.min_length = first, second, min_positions, min_length
        rows, columns = np.arange(shape[0]) // 2 + first // 2, np.arange(shape[1]) // 2 + second // 2
        self.a, self.b = np.nonzero(rows[:, None] < columns)
        self.n, self.start, self.end = (np.zeros(len(self.a), dtype=np.int64) for _ in range(3))
        self.waiting = [np.zeros(0, dtype=np.int64), *(np.zeros((0, n), dtype=np.uint8) for n in shape)]
        self.found: list[np.ndarray] = []

    def follow(self, pos: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Codes of the next markers, in order of position; those at the last position wait, as more may come."""
        pos, left, right = (np.concatenate(both) for both in zip(self.waiting, (pos, left, right)))
        last = np.searchsorted(pos, pos[-1])
        self.compare(pos[:last], left[:last], right[:last])
        self.waiting = [pos[last:], left[last:], right[last:]]

    def finish(self) -> None:
        """Report the runs that are still open after the last marker."""
        self.compare(*self.waiting)
        self.report(np.arange(len(self.a)), self.n, self.start, self.end)

    def compare(self, pos: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Compare all pairs at all markers of whole positions."""
        def codes(markers: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
            a, b = (np.ascontiguousarray(side[markers].T)[pair] for side, pair in ((left, self.a), (right, self.b)))
            compared = (a > 0) & (b > 0)
            return compared, compared & (a != b)

        at, first = np.unique(pos, return_index=True)
        size = np.diff(first, append=len(pos))
        for i in range(0, len(at), BLOCK):
            block = slice(i, i + BLOCK)
            compared, differ = codes(first[block])
            for column in np.flatnonzero(size[block] > 1):
                for marker in range(first[i + column] + 1, first[i + column] + size[i + column]):
                    also, unlike = codes(slice(marker, marker + 1))
                    compared[:, column] |= also[:, 0]
                    differ[:, column] |= unlike[:, 0]
            self.add(at[block], compared, differ)

    def add(self, at: np.ndarray, compared: np.ndarray, differ: np.ndarray) -> None:
        """Follow the runs through the next positions; the arrays hold a row for each pair."""
        n, pairs = len(at), np.arange(len(self.a))
        begin = differ.argmax(axis=1)
        ends = differ[pairs, begin]
        # Runs end at the first difference of a pair, or lie between two of them.
        old = np.flatnonzero(ends & (self.n + begin >= self.min_positions))
        cuts = np.flatnonzero(differ)
        gap = np.flatnonzero(np.diff(cuts) > self.min_positions)
        (pair, low), (other, high) = np.divmod(cuts[gap], n), np.divmod(cuts[gap + 1], n)
        new = pair == other
        pair = np.concatenate([old, pair[new]])
        low, high = np.concatenate([0 * old, low[new] + 1]), np.concatenate([begin[old], high[new]])
        since = np.where((low == 0) & (self.n[pair] > 0), self.start[pair], at[low])
        long = at[np.maximum(high - 1, 0)] - since >= self.min_length
        pair, low, high = pair[long], low[long], high[long]
        self.report(pair, *self.measure(at, compared, pair, low, high))

        low = np.where(ends, n - differ[:, ::-1].argmax(axis=1), 0)
        self.n, self.start, self.end = self.measure(at, compared, pairs, low, np.full(len(pairs), n))

    def measure(self, at: np.ndarray, compared: np.ndarray, pair: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compared positions, the first and the last of them in runs from ``low`` to before ``high``.

        A run from the first position on goes on with the pair's open run.
        """
        index, least, most = (x.astype(np.int16) for x in (np.arange(len(at)), low, high))  # quicker to compare
        inside = compared[pair] & (index >= least[:, None]) & (index < most[:, None])
        n, start, end = inside.sum(axis=1), at[inside.argmax(axis=1)], at[-1 - inside[:, ::-1].argmax(axis=1)]
        before = np.where(low == 0, self.n[pair], 0)
        return (n + before, np.where(before > 0, self.start[pair], start),
                np.where((before > 0) & (n == 0), self.end[pair], end))

    def report(self, pair: np.ndarray, n: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Keep the runs that are long enough."""
        long = (n >= self.min_positions) & (end - start >= self.min_length)
        self.found.append(np.stack([self.a[pair] + self.first, self.b[pair] + self.second, start, end, n])[:, long])

    def take(self, chrom: str) -> pd.DataFrame:
        a, b, start, end, n = np.concatenate([np.zeros((5, 0), dtype=np.int64), *self.found], axis=1)
        self.found = []
        return pd.DataFrame({"a": a, "b": b, "chrom": chrom, "start_pos": start, "end_pos": end, "n_positions": n})


def shared_segments(markers: DataFrame, n_samples: int, min_positions: int = 20, min_length: int = 20_000,
                    square: int = SQUARE) -> DataFrame:
    """All longest runs of positions at which two haplotypes have equal codes wherever both have one.

    ``markers`` holds ``chrom, pos, codes``; at a position with several markers all must agree, and
    positions where no marker has both codes neither end nor lengthen a run.  Columns: ``a, b``
    (haplotypes, numbered as in ``codes``, of different samples), ``chrom, start_pos, end_pos, n_positions``.
    """
    width = 2 * square
    starts = range(0, 2 * n_samples, width)
    squares = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in starts for b in starts if a <= b])
    pairs = markers.select("chrom", "pos", "codes", F.explode(squares).alias("s")).select(
        "chrom", "pos", "s.*", *[F.substring("codes", F.col(f"s.{c}") + 1, F.lit(width)).alias(side)
                                 for c, side in (("a", "left"), ("b", "right"))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, group = None, None
        for batch in batches:
            for (chrom, a, b), rows in batch.groupby(["chrom", "a", "b"], sort=False):
                left, right = (np.frombuffer(b"".join(rows[side]), dtype=np.uint8).reshape(len(rows), -1)
                               for side in ("left", "right"))
                if (chrom, a, b) != group:
                    if runs:
                        runs.finish()
                        yield runs.take(group[0])
                    shape = left.shape[1], right.shape[1]
                    runs, group = OpenRuns(a, b, shape, min_positions, min_length), (chrom, a, b)
                runs.follow(rows["pos"].to_numpy(), left, right)
                yield runs.take(chrom)
        if runs:
            runs.finish()
            yield runs.take(group[0])

    keys = ["chrom", "a", "b"]
    return group_rows(pairs, *keys).sortWithinPartitions(*keys, "pos").mapInPandas(run, SEGMENTS)


def name_segments(segments: DataFrame, names: list[str]) -> DataFrame:
    """``segments`` with the sample and phase of either haplotype instead of its number."""
    samples = F.lit(names)
    sides = [c for side in "ab" for c in (
        F.get(samples, F.floor(F.col(side) / 2).cast("int")).alias(f"sample_{side}"),
        (F.col(side) % 2).cast("int").alias(f"phase_{side}"))]
    return segments.select(*sides, "chrom", "start_pos", "end_pos", "n_positions")
