"""The corpus pipeline's stages on small documents made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from hapflow.llm.packing import pack_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_blocks_of_sequences_keep_the_shares_of_sources(spark):
    # One source has short pieces only, the other long ones.
    rng = random.Random(2)
    rows = [(i, 0, rng.randint(5, 60) if i % 5 else rng.randint(120, 256), "short" if i % 5 else "long")
            for i in range(12_000)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long, source string"),
                         capacity=256, block_sequences=100).collect()
    offsets, blocks = defaultdict(list), defaultdict(Counter)
    for r in packed:
        offsets[r.sequence_id].append((r.offset, r.length))
        blocks[r.sequence_id // 100][r.source] += r.length
    assert sorted(offsets) == list(range(len(offsets))) and len(packed) == len(rows)
    for pieces in offsets.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    share = sum(r.length for r in packed if r.source == "long") / sum(r.length for r in packed)
    full = [b for i, b in blocks.items() if i < len(offsets) // 100]
    assert len(full) > 10 and all(abs(b["long"] / b.total() - share) < 0.05 for b in full)


def test_stages_from_documents_to_sequences(spark, scratch):
    rng = random.Random(8)

    def text(letters, n=60):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    rows = [(i, text("aeiklmn" if i % 2 else "ouprstv"), f"l{i % 2}", f"s{i % 3}" if i % 7 else None, 0) for i in range(120)]
    copies = [(200 + i, rows[i][1].upper(), None, "s0", 0) for i in range(5)]
    near = [(300 + i, rows[i][1] + " tail", "l0", "s1", 0) for i in range(10, 15)]
    unreadable = [(400, None, None, None, 0), (401, "", "l0", "s0", 0), (402, "12 34", "l1", "s1", 0)]
    spark.createDataFrame(rows + copies + near + unreadable, SCHEMA).write.parquet(f"{scratch}/documents.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.collect()})
    everything = {r[0] for r in rows + copies + near}
    assert kept[0] == everything
    assert kept[1] == everything - set(range(5))
    assert kept[2] == kept[3] == kept[1] - {r[0] for r in near}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == kept[3]
