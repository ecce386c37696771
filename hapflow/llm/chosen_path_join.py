"""Similarity join of texts on word n-grams by chosen paths.

Links are all pairs of texts whose sets of five-word shingles have a Jaccard similarity of
0.8 or more.  The steps:

1. Every text becomes a sketch: the smallest shingle hash in each of 128 hash ranges.  Texts
   with the same words collapse into one, whatever the number of copies.
2. In each of several runs, texts are split by the token that one sampled position of the
   sketch holds.  Buckets that stay large are split again on further positions.  Small
   buckets are compared pair by pair on the sketches, with a margin for their error; buckets
   that no longer shrink hold texts that are alike, and are linked as a whole.
3. The linked texts form candidate groups.  Within each, exact shingle sets are compared
   block by block, which gives the links, their number for every text, and the classes.

A pair at the threshold shares a sampled token with probability 0.8 in each run, so the
number of runs sets the recall; see :func:`runs_for_recall`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.llm.byte_arrays import RangeHash, chunks, encode, join_padded, mix
from hapflow.operators.components import connected_components
from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.persist import checkpointed

POSITIONS = 128
WORDS = 5
# Texts with candidate partners, of 32 bytes each, that every executor may hold at once.
BROADCAST_ROWS = 500_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def runs_for_recall(recall: float, similarity: float, levels: int = 3, branches: int = 2) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    In one run it must share the first token and, on each further level, one of the branches.
    """
    met = similarity * (1 - (1 - similarity) ** branches) ** levels
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, the text each belongs to, and a hash of each text's words.

    Words are separated by white space and compared without regard to the case of A-Z.  A text
    with fewer words than ``words`` has one shingle of all its words; one without words has none.
    """
    data, starts = join_padded(texts, b" ")
    data = _LOWER[data]
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    hashes = RangeHash(data)(begins, ends)
    owner = np.searchsorted(starts, begins, side="right") - 1
    n_words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    place = (np.arange(len(owner)) - first[owner]).astype(np.uint64)
    whole = np.zeros(len(texts), dtype=np.uint64)
    np.add.at(whole, owner, mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)))
    n = max(0, len(hashes) - words + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        grams = grams * np.uint64(0x100000001B3) + hashes[k:k + n]
    valid = owner[:n] == owner[words - 1:words - 1 + n]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    return (np.concatenate([mix(grams[valid]), mix(whole[short].copy())]),
            np.concatenate([owner[:n][valid], short]), whole)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's sketch: 128 32-bit values, 0 where no shingle falls in the range."""
    for batch in batches:
        texts = encode(batch["text"])
        for part in chunks(texts):
            grams, owner, whole = shingles(texts[part])
            n = len(whole)
            lowest = np.full(n * POSITIONS, 2 ** 32 - 1, dtype=np.uint32)
            value = np.maximum(grams & np.uint64(2 ** 32 - 1), np.uint64(1)).astype(np.uint32)
            np.minimum.at(lowest, owner * POSITIONS + (grams >> np.uint64(57)).astype(np.int64), value)
            lowest[lowest == 2 ** 32 - 1] = 0
            yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "words": whole.view(np.int64),
                                "sketch": [row.tobytes() for row in lowest.reshape(n, POSITIONS)]})


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint32).reshape(-1, POSITIONS)


def _split(branches: int, seed: int):
    """Child paths of every row: its path joined by the tokens at positions drawn for that path."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketch, path = _matrix(batch["sketch"]), batch["path"].to_numpy().view(np.uint64)
            rows = np.arange(len(path))
            out = []
            for branch in range(branches):
                drawn = mix(path + np.uint64(seed * 1000 + branch + 1))
                position = (drawn % np.uint64(POSITIONS)).astype(np.int64)
                for _ in range(POSITIONS):  # a short text's sketch is mostly empty: take the next token
                    empty = sketch[rows, position] == 0
                    if not empty.any():
                        break
                    position[empty] = (position[empty] + 1) % POSITIONS
                token = sketch[rows, position].astype(np.uint64) << np.uint64(7) | position.astype(np.uint64)
                out.append(pd.DataFrame({"id": batch["id"].to_numpy(), "parent": path.view(np.int64),
                                         "path": mix(token ^ drawn).view(np.int64)}))
            yield pd.concat(out)
    return run


def by_group(keys: list[str], compare: Callable[[pd.DataFrame], pd.DataFrame | None]):
    """A step for partitions sorted by ``keys``: one call for each group, even across batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changes = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
            bounds = [0, *changes]
            found = [compare(batch.iloc[a:b]) for a, b in zip(bounds, bounds[1:])]
            rest = batch.iloc[bounds[-1]:]
            if any(f is not None for f in found):
                yield pd.concat([f for f in found if f is not None])
        if rest is not None and len(rest) and (last := compare(rest)) is not None:
            yield last
    return run


def _roots(ids: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """For every row the smallest id that it reaches through the links in ``alike``."""
    label = ids.copy()
    linked = alike | np.eye(len(ids), dtype=bool)
    while True:
        new = np.array([label[row].min() for row in linked])
        if (new == label).all():
            return label
        label = new


def _similar_sketches(least: float):
    def compare(bucket: pd.DataFrame) -> pd.DataFrame | None:
        sketch, ids = _matrix(bucket["sketch"]), bucket["id"].to_numpy()
        alike = np.zeros((len(ids), len(ids)), dtype=bool)
        for i, own in enumerate(sketch):
            used = ((sketch != 0) | (own != 0)).sum(axis=1)
            alike[i] = ((sketch == own) & (own != 0)).sum(axis=1) >= least * used
        roots = _roots(ids, alike)
        linked = roots != ids
        return pd.DataFrame({"a": ids[linked], "b": roots[linked]}) if linked.any() else None
    return compare


def candidate_links(sketches: DataFrame, similarity: float, recall: float, bucket_rows: int,
                    levels: int = 3, branches: int = 2) -> DataFrame:
    """Links (a, b) that connect all texts whose sketches are alike."""
    links = None
    runs = runs_for_recall(recall, similarity, levels, branches)
    roots = sketches.select("id", "sketch", F.explode(F.sequence(
        F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"))
    rows = roots.mapInPandas(_split(1, 0), "id long, parent long, path long")
    whole = None
    for level in range(1, levels + 2):
        rows = checkpointed(rows)
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least"),
                                         F.first("parent").alias("parent")).where("size > 1")
        if whole is not None:
            sizes = sizes.join(whole, "parent")
        else:
            sizes = sizes.withColumn("before", F.lit(2 ** 62))
        sizes = checkpointed(sizes)
        alike = (F.col("size") > bucket_rows) & (
            F.lit(level > levels) | (F.col("size") > 0.7 * F.col("before")))
        small = F.col("size") <= bucket_rows
        members = rows.select("id", "path").distinct()
        linked = members.join(sizes.where(alike).select("path", "least"), "path").select(
            F.col("id").alias("a"), F.col("least").alias("b"))
        compared = (members.join(sizes.where(small).select("path"), "path").join(sketches, "id")
                    .repartition("path").sortWithinPartitions("path")
                    .mapInPandas(by_group(["path"], _similar_sketches(similarity - 0.12)), "a long, b long"))
        found = checkpointed(linked.union(compared).where("a <> b").distinct())
        links = found if links is None else links.union(found)
        large = sizes.where(~small & ~alike)
        if large.limit(1).count() == 0:
            break
        whole = large.select(F.col("path").alias("parent"), F.col("size").alias("before"))
        rows = (members.join(large.select("path"), "path").join(sketches, "id")
                .select("id", "sketch", "path").mapInPandas(_split(branches, level), "id long, parent long, path long"))
    return links


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The exact shingle set of every text, as sorted 64-bit hashes."""
    for batch in batches:
        texts = encode(batch["text"])
        for part in chunks(texts):
            grams, owner, whole = shingles(texts[part])
            order = np.argsort(owner, kind="stable")
            grams, bounds = grams[order], np.searchsorted(owner[order], np.arange(len(whole) + 1))
            yield batch.iloc[part].drop(columns="text").assign(
                grams=[np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])])


def _exact_links(similarity: float):
    """Links between the rows of two blocks (or within one), counted for either side."""
    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        sets = [np.frombuffer(g, dtype=np.uint64) for g in group["grams"]]
        size = np.array([len(s) for s in sets])
        ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "block"))
        grams, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        shared = n[column] > 1
        order = np.cumsum(n > 1) - 1
        row, column = row[shared], order[column[shared]]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, int((n > 1).sum()), 4096):
            now = (column >= low) & (column < low + 4096)
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[row[now], column[now] - low] = 1
            common += part @ part.T
        alike = common >= similarity * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(alike, False)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            alike &= side[:, None] != side
        return pd.DataFrame({"id": ids, "links": alike @ copies, "root": _roots(ids, alike)})
    return compare


def similar_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  similarity: float = 0.8, recall: float = 0.9999, bucket_rows: int = 200,
                  block_rows: int = 512) -> DataFrame:
    """One row per document: the id column, ``class_id`` and ``n_links``.

    A class holds all documents that links connect, and is named by its smallest id;
    ``n_links`` is the number of other documents that are linked to this one, copies
    included.  Null, empty and blank texts have no shingles and no links.  Rows with a null id
    are left out; repeated ids with one text count as copies.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    all_rows = checkpointed(texts.mapInPandas(_sketches, "id long, words long, sketch binary"))
    blank = F.col("words") == 0
    copies = checkpointed(all_rows.where(~blank).groupBy("words").agg(
        F.min("id").alias("leader"), F.count(F.lit(1)).alias("copies")))
    leaders = copies.select(F.col("leader").alias("id"), "words")
    sketches = checkpointed(all_rows.join(leaders, ["id", "words"], "left_semi")
                            .dropDuplicates(["id"]).select("id", "sketch"))
    groups = connected_components(candidate_links(sketches, similarity, recall, bucket_rows))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(copies.select(F.col("leader").alias("id"), "copies"), "id")
    members = broadcast_if_small(checkpointed(members.select(
        "id", "component", "copies", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))),
        max_rows=BROADCAST_ROWS, persist=False)
    sets = (texts.join(members, "id").dropDuplicates(["id"])
            .select("id", "component", "copies", "blocks", "block", "text")
            .mapInPandas(_shingle_sets, "id long, component long, copies long, blocks int, block int, grams binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keys = ["component", "low", "high"]
    compared = checkpointed(
        sets.select("*", other.alias("other"))
        .select("id", "component", "copies", "block", "grams", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInPandas(by_group(keys, _exact_links(similarity)), "id long, links long, root long"))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_text = (copies.join(links, copies["leader"] == links["id"], "left").drop("id")
                .join(classes, copies["leader"] == classes["id"], "left")
                .select("words", F.coalesce("component", "leader").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return all_rows.select("id", "words").join(per_text, "words", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
