"""Encoding, source divergence and whitening against plain computations on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hapflow.llm.boundary_encoding import BoundaryEncoder, TokenTexts, decode_ids, encode_texts, share_vocabulary
from hapflow.llm.jobs import encoded_documents_job
from hapflow.llm.source_divergence import source_divergence
from hapflow.llm.whitening import whiten

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
with open(VOCABULARY, encoding="utf-8") as file:
    SPEC = file.read()
ENCODER, TEXTS = BoundaryEncoder(SPEC), TokenTexts(SPEC)


def assert_encodes_like_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == ids
    assert TEXTS.decode(ENCODER.encode(text)) == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text(alphabet="aAbBéÉ́Σςß'st19²\x1c\x1f\x85　 .,<|>日İ\n\t\U0001f600"))
def test_encoding_equals_the_library_on_any_text(text):
    assert_encodes_like_the_library(text)


@pytest.mark.parametrize("text", [
    "", " \n ", "a<|endoftext|>b <|startoftext|>", "<|endoftext", "don't WE'LL", "a" * 200_000, " " * 1_000_000,
    "\n" * 1_000_000, "." * 200_000, "héron " * 9_000, "x1" * 50_000], ids=lambda t: f"{t[:6]!r}x{len(t)}")
def test_encoding_of_odd_and_long_texts(text):
    assert_encodes_like_the_library(text)


def test_documents_are_encoded_and_decoded_whole(spark):
    texts = [None, "", "The heron, the HERON", "The heron, the HERON", "日本 été " * 3_000]
    docs = spark.createDataFrame([(i % 4, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    vocabulary = share_vocabulary(spark, VOCABULARY)
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.tokens == "kept"
        assert row.decoded == LIBRARY.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_python_gets_few_texts_at_a_time(spark, tmp_path):
    """The report is ready when it is returned, with the small batches of a written step."""
    spark.createDataFrame([(1, "The heron"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    report = encoded_documents_job(spark, str(tmp_path))
    assert "ArrowEvalPython" not in report._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.n_tokens) for r in report.collect()) == [
        (1, len(LIBRARY.encode("The heron", add_special_tokens=False).ids)), (2, 0)]


def plain_divergence(rows, min_docs=3, top=200):
    """The same report from dictionaries, term by term and pair by pair."""
    by_group, docs_of = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[v or "" for v in row] for row in rows]:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        by_group[lang, source].update(found)
        docs_of[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in by_group}:
        kept = {t for t, n in docs_of[lang].items() if n >= min_docs}
        groups = {s: c for (g, s), c in by_group.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(sum(groups.values(), Counter()))
        p = {source: shares(counts) for source, counts in groups.items()}
        for source, counts in groups.items():
            terms = {t: (p[source][t] - q[t]) ** 2 // q[t] for t in kept if counts[t] and p[source][t] > q[t]}
            pairs = {o: sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in groups if o != source}
            for part, values, limit in (("term", terms, top), ("pair", pairs, None)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def test_source_divergence_equals_the_plain_computation(spark):
    rng = random.Random(4)
    words = ["Heron", "heron", "été", "ÉTÉ", "x y", "a1b", "tide-pool", "rook", "wren", "teal", "日本"]
    rows = [(" ".join(rng.choices(words, range(1, 12), k=rng.randint(1, 15))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "c", "é", None])) for _ in range(80)]
    rows += rows[:30] + [(rows[0][0], "en", s) for s in "aaab"]
    rows += [(None, "en", "silent"), ("12 34", "fr", "digits"), ("once", "de", "a"), ("twice", "de", "b"), ("", None, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, z int").repartition(4)
    found = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)
    assert {tuple(r) for r in source_divergence(docs, 5, 2).collect()} == plain_divergence(rows, 5, 2)
    assert source_divergence(docs.limit(0)).count() == 0


def assert_whitened(spark, vectors, components=4):
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")
    found = whiten(rows.repartition(3), components=components).collect()
    x = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(np.int64) for i, v in enumerate(vectors)
         if v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-9 * values.max()]
    assert len(found) == len(x) * len(order)
    for k, axis in enumerate(order, 1):
        mine = {r.vec_id: r for r in found if r.component == k}
        expected = np.array([(x[i] - sums / n) @ axes[:, axis] / np.sqrt(values[axis]) for i in x])
        got = np.array([mine[i].whitened for i in x])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-8
        for i in x:
            assert mine[i].n == n and mine[i].deviation == ((n * x[i] - sums) ** 2).sum()
            assert mine[i].explained == pytest.approx(values[axis] / values.sum()) and mine[i].identity_error < 1e-9


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 2).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, float("inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]
    assert_whitened(spark, vectors + vectors[:20] + odd)


def test_whitening_leaves_out_components_without_variance(spark):
    line = [[float(i), 2.0 * i, 0.0, 0.0, 0.0, 1.0] for i in range(9)]
    assert_whitened(spark, line)
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0


def test_whitening_finds_equal_eigenvalues(spark):
    corners = [[a * s for a in row] for row in np.eye(6).tolist() for s in (3, -3)]
    rows = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")
    found = whiten(rows).collect()
    assert len(found) == 48 and {round(r.explained, 9) for r in found} == {round(1 / 6, 9)}
    assert max(r.identity_error for r in found) < 1e-9
