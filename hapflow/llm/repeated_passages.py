"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte is removed when it lies in a string of ``width`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one.  Sorting the suffixes of a whole corpus
would move every text many times over, so the work is dealt out by content first:

1. All strings of ``width`` bytes whose smallest 32-byte hash is the same one form a run.  Equal
   strings have equal smallest hashes, so only runs with a common key can hold copies, and a
   key that occurs once is done with.  Only hashes are shuffled here.
2. Runs with one key and equal text collapse: all but the first are repeats.
3. The different texts of a key are laid end to end and their suffixes are sorted in two
   stages: suffixes smaller than their successors directly, the others by scanning the
   buckets of what is sorted.  Neighbours with a common prefix of ``width`` bytes are copies.
   Only a key with very many different texts, such as a line that a third of all documents
   hold, would make one task too large: its strings are aggregated by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.llm.byte_arrays import RangeHash, chunks, encode, join_padded
from hapflow.operators.persist import checkpointed

SEED = 32  # bytes of the strings whose hashes name a run
PIECE = 1 << 22
RUN = "id long, start long, n int, key long, content long"
SPAN = "id long, start long, n long"


def _runs_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> pd.DataFrame:
    """Runs of all windows of the texts at ``[start, end)``: text, start, n, key, content."""
    hashes = RangeHash(data).windows(SEED)
    least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = width - SEED + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
    owner = np.searchsorted(starts, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + width <= ends[owner]
    changes = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    first = np.concatenate([[0], np.flatnonzero(changes) + 1])
    n = np.diff(np.append(first, len(least)))
    first, n = first[inside[first]], n[inside[first]]
    return pd.DataFrame({
        "text": owner[first], "start": first - starts[owner[first]], "n": n.astype(np.int32),
        "key": hashes[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)].view(np.int64),
        "content": RangeHash(data, seed=2)(first, first + n + width - 1).view(np.int64)})


def _find_runs(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, bases, texts = [], [], []
            for doc_id, text in zip(batch["id"], encode(batch["text"])):
                for at in range(0, max(1, len(text) - width + 1), PIECE):
                    if len(text) - at >= width:
                        ids.append(doc_id)
                        bases.append(at)
                        texts.append(text[at:at + PIECE + width - 1])
            ids, bases = np.array(ids, dtype=np.int64), np.array(bases, dtype=np.int64)
            for part in chunks(texts):
                data, starts = join_padded(texts[part], b"\0")
                ends = np.append(starts[1:], len(data)) - 1
                found = _runs_of(data, starts, ends, width)
                owner = found.pop("text").to_numpy()
                found.insert(0, "id", ids[part][owner])
                found["start"] += bases[part][owner]
                yield found
    return run


def two_stage_suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` sorted by their first ``depth`` bytes at least.

    Suffixes smaller than their successors are sorted directly.  Each of the others follows
    from its successor, which is smaller and thus already in place when the buckets of
    first bytes are scanned in order.
    """
    n = len(text)
    following = np.append(text[1:], 0).astype(np.int16)
    following[-1] = -1
    change = np.flatnonzero(text != following)
    next_change = change[np.searchsorted(change, np.arange(n))]
    larger = text[next_change] > following[next_change]
    direct = np.flatnonzero(~larger)
    padded = np.concatenate([text, np.zeros(depth + 8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    columns = [np.ascontiguousarray(eights[direct + at]).view(">u8")[:, 0].astype(np.uint64)
               for at in range(0, depth, 8)]
    direct = direct[np.lexsort(columns[::-1])]
    rank = np.zeros(n + 1, dtype=np.int64)
    direct_buckets = np.searchsorted(text[direct], np.arange(257))
    induced = np.flatnonzero(larger)
    induced = induced[np.argsort(text[induced], kind="stable")]
    buckets = np.searchsorted(text[induced], np.arange(257))
    order, placed = [], 1
    for byte in range(256):
        waiting = induced[buckets[byte]:buckets[byte + 1]]
        runs = next_change[waiting] - waiting
        for length in range(min(int(runs.max()) + 1, depth) if len(waiting) else 0):
            now = waiting[runs == length] if length < depth - 1 else waiting[runs >= length]
            now = now[np.argsort(rank[now + 1], kind="stable")]
            rank[now] = np.arange(placed, placed + len(now))
            placed += len(now)
            order.append(now)
        now = direct[direct_buckets[byte]:direct_buckets[byte + 1]]
        rank[now] = np.arange(placed, placed + len(now))
        placed += len(now)
        order.append(now)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` and the one before it agree in their first ``depth`` bytes."""
    padded = np.concatenate([text, np.zeros(depth + 8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for at in [*range(0, depth - 7, 8), depth - 8]:
        left = np.flatnonzero(same)
        a, b = eights[order[left] + at], eights[order[left - 1] + at]
        same[left] = (np.ascontiguousarray(a).view(np.uint64) == np.ascontiguousarray(b).view(np.uint64))[:, 0]
    return same


def repeats_among(snippets: pd.DataFrame, width: int) -> pd.DataFrame:
    """Runs of windows in ``snippets`` (id, start, n, snippet) that also start earlier in them."""
    data, starts = join_padded(list(snippets["snippet"]), b"\0")
    n = snippets["n"].to_numpy()
    is_window = np.zeros(len(data), dtype=bool)
    owner = np.repeat(np.arange(len(n)), n)
    windows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
    is_window[windows] = True
    order = two_stage_suffix_order(data, width)
    order = order[is_window[order]]
    group = np.cumsum(~common_prefixes(data, order, width))
    owner = np.searchsorted(starts, order, side="right") - 1
    ids = snippets["id"].to_numpy()[owner]
    at = snippets["start"].to_numpy()[owner] + order - starts[owner]
    by_place = np.lexsort((at, ids, group))
    group, ids, at = group[by_place], ids[by_place], at[by_place]
    head = np.append(True, group[1:] != group[:-1])
    origin = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
    again = (ids != ids[origin]) | (at != at[origin])
    ids, at = ids[again], at[again]
    by_place = np.lexsort((at, ids))
    ids, at = ids[by_place], at[by_place]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1))[: len(ids)])
    return pd.DataFrame({"id": ids[first], "start": at[first],
                         "n": at[np.append(first[1:], len(at))[: len(first)] - 1] - at[first] + 1})


def _sort_suffixes(width: int, target: int = 1 << 20):
    """Partitions sorted by key: whole keys are gathered up to about ``target`` bytes and sorted."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch["key"].to_numpy()
            bytes_before = np.cumsum(batch["snippet"].str.len().to_numpy())
            begin = 0
            for cut in np.flatnonzero(keys[1:] != keys[:-1]) + 1:
                if bytes_before[cut - 1] - (bytes_before[begin - 1] if begin else 0) >= target:
                    yield repeats_among(batch.iloc[begin:cut], width)
                    begin = cut
            rest = batch.iloc[begin:]
        if rest is not None and len(rest):
            yield repeats_among(rest, width)
    return run


def _cut_snippets(width: int):
    """The text of every open run; runs of a common key give the hashes of their windows instead."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["id"], encode(batch["text"]), batch["runs"]):
                for r in runs:
                    start, n = r["start"], r["n"]
                    snippet = text[start:start + n + width - 1]
                    if r["common"]:
                        windows = RangeHash(np.frombuffer(snippet, dtype=np.uint8), seed=3).windows(width)
                        rows += [(doc_id, start + i, 1, w, None) for i, w in enumerate(windows.view(np.int64).tolist())]
                    else:
                        rows.append((doc_id, start, n, r["key"], snippet))
            yield pd.DataFrame(rows, columns=["id", "start", "n", "key", "snippet"])
    return run


def repeated_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", width: int = 100,
                   common_from: int = 8000) -> DataFrame:
    """Windows that also start earlier, as ``id``, ``start`` and ``n`` consecutive window starts.

    From ``common_from`` different texts on (about a megabyte), a key is too large for one sort.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = texts.mapInPandas(_find_runs(width), RUN)
    repeated = checkpointed(runs.select("key").groupBy("key").agg(F.count(F.lit(1)).alias("c"))
                            .where("c > 1").select("key"))
    runs = checkpointed(runs.join(repeated, "key"))
    contents = checkpointed(runs.groupBy("key", "content").agg(
        F.min(F.struct("id", "start", "n")).alias("first"), F.count(F.lit(1)).alias("copies")))
    copies = contents.where("copies > 1").select("key", "content", "first")
    again = runs.join(copies, ["key", "content"]).where(
        (F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start"))).select(
        "id", "start", F.col("n").cast("long"))
    several = contents.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    open_runs = (contents.join(several, "key").select(
        F.col("first.id").alias("id"), F.struct("first.start", "first.n", "key", (
            F.col("texts") >= common_from).alias("common")).alias("run"))
        .groupBy("id").agg(F.collect_list("run").alias("runs")))
    snippets = checkpointed(texts.join(open_runs, "id").dropDuplicates(["id"]).mapInPandas(
        _cut_snippets(width), "id long, start long, n int, key long, snippet binary"))
    found = (snippets.where("snippet is not null").repartition("key").sortWithinPartitions("key")
             .mapInPandas(_sort_suffixes(width), SPAN))
    single = snippets.where("snippet is null").select("id", "start", "key")
    firsts = single.groupBy("key").agg(F.min(F.struct("id", "start")).alias("first"))
    common = single.join(firsts, "key").where(F.struct("id", "start") != F.col("first")).select(
        "id", "start", F.lit(1).cast("long").alias("n"))
    return checkpointed(again.unionByName(found).unionByName(common))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                             width: int = 100) -> DataFrame:
    """One row per document with what is left of its text, as bytes.

    Columns: the id column, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    ``kept`` (binary; a cut may fall inside a character).  Null texts count as empty.  Rows that
    repeat an id are the same document; rows without an id are kept whole.
    """
    spans = repeated_spans(docs, text_col, id_col, width).groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(encode(batch["text"]), batch["spans"]):
                kept, at, n_spans = [], 0, 0
                for start, n in sorted((s["start"], s["n"]) for s in (spans if spans is not None else ())):
                    if start > at or n_spans == 0:
                        kept.append(text[at:start])
                        n_spans += 1
                    at = max(at, start + n + width - 1)
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), n_spans, hashlib.sha256(left).hexdigest(), left))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            out.insert(0, "id", batch["id"].astype("Int64").to_numpy())
            yield out

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (texts.join(spans, "id", "left").mapInPandas(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col))
