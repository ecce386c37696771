"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hapflow.llm import chosen_path_join as J
from hapflow.llm import mixing as M
from hapflow.llm.bit_sliced_index import top_k_inner_product
from hapflow.llm.exact_copies import drop_exact_copies, exact_copy_groups
from hapflow.llm.language_id import identify_languages, train_language_model
from hapflow.llm.licence_scan import scan_licences
from hapflow.llm.packing import load_encoding, pack_documents, plan_sequences, token_ids, token_pieces
from hapflow.llm.page_templates import extract_main_text
from hapflow.llm.repeated_passages import remove_repeated_passages, repeated_spans, two_stage_suffix_order
from hapflow.llm.shard_table import fill_slots, place_on_shards
from tests.conftest import tables_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, repeated rows, copies, near copies, shared passages and a long text."""
    rng = random.Random(3)
    base = [" ".join(words(rng, rng.choice([3, 40, 90]))) for _ in range(12)]
    near = base[2:6]
    texts = [None, "", "  \n ", None, "é ü", *base, base[0].upper(), base[1], base[1]]
    texts += [t + " tail" for t in near] + ["x " * 20 + t[:150] + " y" * 30 for t in base[:6]]
    texts += [" ".join(words(rng, 9000)), "abab" * 100, "z" * 700]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[7:9], DOCS).repartition(5)


def by_id(df, *cols):
    return {r.doc_id: tuple(r[c] for c in cols) for r in df.collect()}


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs):
    texts, groups = texts_of(docs), defaultdict(set)
    low = {i: "".join(c.lower() if c.isascii() else c for c in t) for i, t in texts.items()}
    for i, t in low.items():
        groups[t].add(i)
    got = by_id(exact_copy_groups(docs), "keep_id", "kept", "text_sha256")
    assert got == {i: (max(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                   for i, t in low.items()}
    sizes = Counter(low[r.doc_id] for r in docs.collect())
    assert by_id(exact_copy_groups(docs, runs=5, fan_in=2), "keep_id", "group_size") == {
        i: (max(groups[t]), sizes[t]) for i, t in low.items()}
    kept = drop_exact_copies(docs.withColumn("digest", F.lit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert kept.columns == docs.columns + ["digest"]


def test_shards_are_even_and_stable(docs):
    names = [f"n{i}" for i in range(7)]
    full, fewer = fill_slots(names, 1009), fill_slots(names[:-1], 1009)
    loads = np.bincount(full)
    assert loads.max() - loads.min() <= 1
    stayed = sum(a == b for a, b in zip(full, fewer) if a != 6)
    assert stayed > 0.8 * sum(a != 6 for a in full)
    placed = place_on_shards(docs.withColumn("slot", F.lit("old")), names, table_size=1009)
    assert placed.count() == docs.count()
    assert all(names[full[r.slot]] == r.shard for r in placed.collect())
    with pytest.raises(ValueError):
        fill_slots(names, 1000)


@pytest.mark.parametrize("common_from", [2, 8000])
def test_repeated_passages(docs, common_from):
    seen, want = set(), {}
    for i, t in sorted(texts_of(docs).items()):
        b = t.encode()
        for s in range(len(b) - 99):
            if b[s:s + 100] in seen:
                want[i, s] = True
            seen.add(b[s:s + 100])
    spans = repeated_spans(docs, common_from=common_from).collect()
    assert {(r.id, s) for r in spans for s in range(r.start, r.start + r.n)} == set(want)


def test_what_is_left_of_texts(docs):
    texts = texts_of(docs)
    for r in remove_repeated_passages(docs).collect():
        assert r.n_bytes == len(texts[r.doc_id].encode()) == r.n_removed + len(r.kept)
        assert r.kept_sha256 == hashlib.sha256(bytes(r.kept)).hexdigest()


@pytest.mark.parametrize("text", [b"banana\0", b"ab" * 90 + b"\0", b"a" * 200 + b"b" + b"a" * 90 + b"\0"])
def test_two_stage_suffix_order(text):
    order = two_stage_suffix_order(np.frombuffer(text, dtype=np.uint8), 16)
    prefixes = [text[i:i + 16] for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize("bucket_rows,block_rows", [(200, 512), (2, 2)])
def test_similar_texts(docs, bucket_rows, block_rows):
    sets = {}
    for i, t in texts_of(docs).items():
        w = t.lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    once = docs.dropDuplicates(["doc_id"])
    linked = {i: {j for j, b in sets.items() if i != j and a and len(a & b) >= 0.8 * len(a | b)}
              for i, a in sets.items()}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in linked[i])]) for i in sets}
    got = by_id(J.similar_texts(once, bucket_rows=bucket_rows, block_rows=block_rows), "class_id", "n_links")
    assert got == {i: (label[i], len(linked[i])) for i in sets}


def test_mixing_meets_its_target(docs, spark):
    tokens = {"a": 1000.0, "b": 100.0, "c": 10.0}
    weights = M.temperature_weights(tokens, M.find_exponent(tokens, 3.0))
    assert M.repetition(tokens, weights) == pytest.approx(3.0)
    weights = M.temperature_weights(tokens, M.find_exponent(tokens, target_entropy=0.9))
    assert M.entropy(weights) == pytest.approx(0.9)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(10).alias("n"), F.when(
        F.col("id") < 2000, "big").otherwise("small").alias("source"))
    mixed = M.mix_sources(rows, F.col("n"), max_repetition=1.5, block_tokens=5000, bucket_rows=100)
    blocks = mixed.groupBy("block").pivot("source").count().collect()
    assert len(blocks) == 7 and all(abs(r.big / r.small - 2 / 1.5) < 0.05 for r in blocks)
    assert mixed.select("doc_id").distinct().count() == 3000
    assert set(r.doc_id for r in M.mix_sources(docs, M.word_count(F.col("text"))).collect()) == set(texts_of(docs))


def test_packing_is_gapless_and_tight(docs):
    encoding, texts = load_encoding(TOKENIZER), texts_of(docs)
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), TOKENIZER, capacity=256).collect()
    sequences, ends = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == ends[r.doc_id] and (r.piece == 0 or r.length == 256)
        ends[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ends == {i: len(encoding.encode_ordinary(t)) + 1 for i, t in texts.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    rng = random.Random(1)
    counts = {n: rng.randint(0, 4000 // n) for n in range(1, 257)}
    bound = sum(n * c for n, c in counts.items()) / 256
    assert plan_sequences(counts, 256).sequences <= 1.01 * bound + 1


def test_encoding_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text in [" a  b\n c ", "é ü 12's", *list(texts_of(docs).values())[:20]]:
        assert load_encoding(TOKENIZER).encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_texts_are_one_id(spark):
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext|", "x<|endoftext|>\n\n y"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    want = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert want[0] == [64, 220, 50256, 275, 0]
    assert {r.doc_id: (r.length, r.ids_crc32) for r in rows} == {
        i: (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for i, ids in want.items()}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in top_k_inner_product(df, F.col("vec_id") % 20 == 0, k=5, block_rows=70, query_rows=4).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    q = np.floor(64 * vectors).astype(int)
    for i in range(0, 300, 20):
        scores = q @ q[i]
        best = sorted((j for j in range(300) if j != i), key=lambda j: (-scores[j], j))[:5]
        assert got[i] == [(j, scores[j]) for j in best]
    assert len(got) == 15
    assert top_k_inner_product(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages of one site, one without an article, and damaged ones.
    frame = "<html><head><title>t</title></head><body><nav><a>Home</a></nav>{}<div>Our house rules</div><footer>(c)</footer>"
    pages = [(i, "http://a.example/p", frame.format(
        f"<article><h1>Title {i}</h1><p>One &amp;\n <b>t</b>wo<br>three</p><aside>ad</aside>"
        "<div class='comments'>me too</div></article>")) for i in range(4)]
    pages += [(4, "http://a.example/q", frame.format("<div>Only here</div>")), (5, None, None), (6, "x", ""),
              (7, "http://b.example/", "<article>cut <b>off")]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == "Title 0\n\nOne & two three"
    assert (got[4], got[5], got[6], got[7]) == ("Only here", "", "", "cut off")


def test_phrases_that_a_site_repeats_inside_articles(spark):
    # Made-up pages: six articles with the same closing line, and four copies of one article.
    page = "<html><title>{0}</title><body><article><h1>{0}</h1><p>{1}</p><p>Get our letter every week</p></article>"
    pages = [(i, "http://a.example/p", page.format(f"Title {i}", f"Story {i}")) for i in range(6)]
    pages += [(i, "http://a.example/p", page.format("Copied", "Told four times")) for i in range(6, 10)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nStory {i}" if i < 6 else "Copied\n\nTold four times" for i in range(10)}


def test_labels_alone_remove_nothing_from_articles(spark):
    # A made-up page with labels that name a subject, and paragraphs without end tags.
    page = ("<body><article><h1>Trees</h1><h2 id='related-work'>Related work</h2><section id='search'><p>Search trees"
            "</section><p class='notice'>Note<p>One</p><p>Two</p><aside><p>ad</aside><ul><li class='share'>a<li>b</ul>"
            "<div><form><p>Your mail</div><p>End</article>")
    got = extract_main_text(spark.createDataFrame([(1, "http://a.example/p", page)], "page_id long, url string, html string"))
    assert got.first().text.split("\n\n") == [
        "Trees", "Related work", "Search trees", "Note", "One", "Two", "a", "b", "End"]


def test_a_marked_paragraph_ends_where_the_next_begins(spark):
    # Made-up pages of one site, all with a notice that has no end tag.
    page = ("<title>{0}</title><article><h1>{0}</h1><p class='notice'>Seen {0} times"
            "<p>First {0}</p><p>Second <i class='ad'>now</i> {0}</p></article>")
    pages = [(i, "http://a.example/p", page.format(i)) for i in range(6)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"{i}\n\nFirst {i}\n\nSecond {i}" for i in range(6)}


def test_languages_and_licences(spark, docs):
    # Two made-up languages with letters of their own, and licence lines among their texts.
    rng = random.Random(4)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))

    rows = [(i, text("aeiklmn" if i % 2 else "ouprstv"), f"l{i % 2}", "s", 0) for i in range(200)]
    model = train_language_model(spark.createDataFrame(rows[:120], DOCS))
    found = identify_languages(spark.createDataFrame(rows[120:] + [(900, None, "l0", "s", 0), (901, "1 2", "l0", "s", 0)],
                                                     DOCS), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert all(r.accepted == (r.doc_id < 900) and 0 <= r.score <= 1 for r in found)
    assert train_language_model(spark.createDataFrame([], DOCS)) is None

    noted = [(i, r[1] + "\nReleased under the MIT License." * (i % 10 == 0), "l", "s", 0) for i, r in enumerate(rows)]
    got = scan_licences(spark.createDataFrame(noted + [(901, None, None, None, 0)], DOCS)).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in got} == {(i, 1, "MIT") for i in range(0, 200, 10)}


NOTICES = {
    "Licensed under the GNU General Public License, version 2.": "unknown",
    "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the GNU General Public License.": "GPL",
    "Licensed under CC BY 3.0.": "unknown",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Available under the Mozilla Public License 1.1": "unknown",
    "Available under the Mozilla Public License, v. 2.0, since 2019": "MPL-2.0",
    "Released under the BSD 2-Clause License": "unknown",
    "Released under the three-clause BSD license": "BSD-3-Clause",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_versions_of_licences(spark):
    # Notices made up for this test, among lines of invented words.
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 20))) for i in range(100)] + list(enumerate(NOTICES, 100))
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licence for r in got} == dict(enumerate(NOTICES.values(), 100))


def test_parts_of_licence_texts(spark):
    parts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": "unknown",
        "Released under the Unlicense": "unknown",
        "All rights reserved.": "unknown",
    }
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 20))) for i in range(100)] + list(enumerate(parts, 100))
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licence for r in got} == dict(enumerate(parts.values(), 100))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_copy_groups(empty).count() == drop_exact_copies(empty).count() == 0
    assert J.similar_texts(empty).count() == remove_repeated_passages(empty).count() == 0
    assert pack_documents(empty, TOKENIZER).count() == M.mix_sources(empty, F.lit(1)).count() == 0


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet").where("lang IS NOT NULL").repartition(16)
    learned = docs.where("lang <> 'de' AND crc32(string(doc_id)) % 4 <> 2")
    found = identify_languages(docs.where("crc32(string(doc_id)) % 4 = 2"), train_language_model(learned))
    kept = found.groupBy((F.col("lang") == "de").alias("new")).agg(F.avg(F.col("accepted").cast("int")).alias("share"))
    shares = {r.new: r.share for r in kept.collect()}
    assert shares[True] < 0.1 and shares[False] > 0.99


def test_filter_on_accepted_languages_reads_every_text_once(spark):
    # Texts made up for this test.
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [("the cat sat on the mat", "en"), ("le chat est sur le tapis", "fr")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = identify_languages(docs, train_language_model(docs)).where("accepted")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000 + "<|endoftext|>x", "a" * 100_000],
                         ids=["spaces", "line feeds", "letters"])
def test_token_ids_of_long_runs(text):
    from tokenizers import Tokenizer

    assert token_ids(text, TOKENIZER) == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_wrapped_notices_are_one_row(spark):
    # Documents made up for this test; the second holds two notices in neighbouring lines, the third is there twice.
    rng = random.Random(7)
    wrapped = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               'of this software and associated documentation files (the "Software"), to deal\n'
               "in the Software without restriction, including without limitation the rights\n"
               "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell")
    rows = [(i, " ".join(words(rng, 20))) for i in range(100)] + [
        (100, "An ordinary line.\n" + wrapped), (101, "Released under the MIT License.\nLicensed under CC BY 4.0."),
        (102, wrapped), (102, wrapped), (103, None), (104, "")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.n_lines, r.licence) for r in got) == [
        (100, 1, 4, "MIT"), (101, 0, 1, "MIT"), (101, 1, 1, "CC-BY-4.0"), (102, 0, 4, "MIT")]


def test_page_texts_do_not_depend_on_the_size_of_a_site(spark):
    # Made-up pages: sites of one, two, three and ten pages, all with furniture inside the article.
    page = ("<title>{0}</title><body><article><h1>{0}</h1><p>Story {0}</p>{1}<div class='newsletter'>Write to us {0}</div>"
            "<div class='advert'>Buy {0}</div><p class='cookie-notice'>We use cookies</p>{2}</article>")
    comments = "<section class='comments'><p>I read {0}</p></section>"
    pages = []
    for site, n in enumerate([1, 2, 3, 10]):
        for k in range(n):
            title = f"T{site}-{k}"
            shared = "<p>A line that some articles share</p>" if k % 3 == 0 else ""
            pages.append((len(pages), f"http://s{site}.example/p", page.format(
                title, shared, comments.format(title) if k == 0 else ""), "x"))
    table = spark.createDataFrame(pages, "page_id long, url string, html string, template string")
    got = {r.page_id: r for r in extract_main_text(table).collect()}
    for page_id, _, source, _ in pages:
        title = source[7:source.index("</title>")]
        line = "\n\nA line that some articles share" * ("some articles" in source)
        assert (got[page_id].text, got[page_id].template) == (f"{title}\n\nStory {title}{line}", "x")
    assert extract_main_text(table.limit(0)).count() == 0
