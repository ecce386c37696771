"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams, followed by
a linear softmax over the languages.  The model is trained by stochastic gradient
descent in NumPy on a bounded sample of labelled rows; its confidence is then
calibrated on a part of the sample that training did not see.  A softmax is sure of itself in languages
that it never saw, so rejection goes by something else: how common the text's n-grams are in the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.llm.byte_arrays import chunks, encode, join_padded

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
PAD = b"    "
# Short texts count as if they held this many further n-grams of usual frequency.
USUAL_GRAMS = 60
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_buckets(data: np.ndarray, bits: int) -> list[np.ndarray]:
    """Bucket numbers of the 3-byte and 4-byte n-grams that start at every byte."""
    codes = _LOWER[data].astype(np.uint32)
    three = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16)
    four = three | codes[3:] << np.uint32(24)
    shift = np.uint32(32 - bits)
    return [(three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0x85EBCA77)) >> shift]


@dataclass
class LanguageModel:
    """``scores[bucket]`` holds the class scores that one n-gram adds to the average.

    ``familiar[bucket]`` is how much more common than usual the n-gram is in the learned languages, as a logarithm.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray
    reject_below: float
    bits: int

    def probabilities(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated class probabilities of every text, read in full, and how familiar its n-grams are."""
        out = np.zeros((len(texts), len(self.languages)))
        known = np.zeros(len(texts))
        for part in chunks(texts):
            data, starts = join_padded(texts[part], PAD)
            grams = ngram_buckets(data, self.bits)
            counts = np.diff(np.append(starts, len(data)))

            def total(column: np.ndarray) -> np.ndarray:
                return sum(np.add.reduceat(np.append(column[g], np.zeros(3)), starts) for g in grams)

            for k in range(len(self.languages)):
                out[part, k] = total(self.scores[:, k]) / (2 * counts) + self.bias[k]
            known[part] = total(self.familiar) / (2 * counts + USUAL_GRAMS)
        return softmax(out / self.temperature), known


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _familiarity(rows: list, bits: int) -> np.ndarray:
    """Logarithm of each bucket's share in the rows' languages, less its average over their texts."""
    shares = np.zeros(1 << bits)
    for _, buckets, row, _ in rows:
        shares[buckets] += row / len(rows)
    shares = np.log(0.9 * shares + 0.1 / len(shares))
    return shares - np.mean([row @ shares[buckets] for _, buckets, row, _ in rows])


def _familiar_scores(rows: list, familiar: np.ndarray) -> np.ndarray:
    return np.array([row @ familiar[buckets] * n / (n + USUAL_GRAMS) for _, buckets, row, n in rows])


def rejection_threshold(fit: list, held: list, bits: int, reject_share: float) -> tuple[np.ndarray, float]:
    """Familiarity of every bucket and the score below which a text is in none of the learned languages.

    Each language is left out once, which shows how unfamiliar other languages look.  The threshold is halfway
    between most of these texts and the least familiar held ones, but never above the latter.
    """
    familiar = _familiarity(fit, bits)
    own = float(np.quantile(_familiar_scores(held, familiar), reject_share))
    foreign = []
    for label in sorted({r[0] for r in held}):
        others = [r for r in fit if r[0] != label]
        if others:
            foreign.extend(_familiar_scores([r for r in held if r[0] == label], _familiarity(others, bits)))
    return familiar, min(own, (own + float(np.quantile(foreign, 0.9))) / 2) if foreign else own


def _features(bits: int):
    """Task-side step: the n-gram counts of every sampled text, of bounded size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in encode(batch["text"]):
                counts = np.zeros(1 << bits, dtype=np.float32)
                step = 1 << 20
                for at in range(0, len(text) + 1, step):
                    data, _ = join_padded([text[at:at + step + 3]], PAD)
                    for grams in ngram_buckets(data, bits):
                        counts += np.bincount(grams[:step], minlength=1 << bits)
                used = np.flatnonzero(counts)
                rows.append((used.astype("<i4").tobytes(),
                             (counts[used] / counts.sum()).astype("<f4").tobytes(), float(counts.sum())))
            yield pd.DataFrame({"label": batch["label"], "buckets": [r[0] for r in rows],
                                "shares": [r[1] for r in rows], "n": [r[2] for r in rows]})
    return run


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                         id_col: str = "doc_id", rows_per_language: int = 600, bits: int = 14,
                         dims: int = 16, epochs: int = 12, rate: float = 20.0,
                         reject_share: float = 0.0005, seed: int = 7) -> LanguageModel | None:
    """Fit a model on at most ``rows_per_language`` rows of every label.

    The rows with the smallest id hashes are taken, so the sample does not depend on
    partitioning.  Rows with a null label or a text without letters are left out; None is
    returned when none remain.  Texts are rejected by :func:`rejection_threshold`, which all but
    ``reject_share`` of the held texts pass, so clean texts stay.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & has_letter(F.col(text_col))).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.xxhash64(F.col(id_col)).alias("o"))
    sizes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; check the label column")
    if not sizes:
        return None
    size = F.create_map(*[F.lit(x) for r in sizes for x in (r.label, r.n)])[F.col("label")]
    # Twice the wanted share of the hash range holds enough rows, and few reach the sort.
    near = usable.where((F.col("o") / F.lit(2.0 ** 64) + 0.5) * size < 2 * rows_per_language + 100)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("o", "text"))
    sample = near.withColumn("rank", rank).where(F.col("rank") <= rows_per_language)
    found = sample.select("text", "label").mapInPandas(
        _features(bits), "label string, buckets binary, shares binary, n double").collect()
    languages = sorted({r.label for r in found})
    rows = [(languages.index(r.label), np.frombuffer(r.buckets, "<i4"),
             np.frombuffer(r.shares, "<f4"), r.n) for r in sorted(found, key=lambda r: (r.label, r.buckets))]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held = [rows[i] for i in order[: len(rows) // 5]] or rows
    fit = [rows[i] for i in order[len(rows) // 5:]]
    embeddings = rng.normal(0, 1 / dims, (1 << bits, dims)).astype(np.float32)
    weights = np.zeros((dims, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        lr = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(fit)):
            label, buckets, shares, _ = fit[i]
            hidden = shares @ embeddings[buckets]
            error = softmax((hidden @ weights + bias)[None])[0].astype(np.float32)
            error[label] -= 1
            back = weights @ error
            weights -= 0.05 * lr * np.outer(hidden, error)
            bias -= 0.0005 * lr * error
            embeddings[buckets] -= lr * shares[:, None] * back
    scores = embeddings @ weights
    logits = np.array([shares @ scores[buckets] + bias for _, buckets, shares, _ in held])
    truth = np.array([label for label, *_ in held])
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(
        softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).mean())
    familiar, reject = rejection_threshold(fit or held, held, bits, reject_share)
    return LanguageModel(languages, scores, bias, float(temperature), familiar, reject, bits)


def has_letter(text: Column) -> Column:
    """Whether the text holds any letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       language_col: str = "lang_pred", score_col: str = "score",
                       accepted_col: str = "accepted") -> DataFrame:
    """``docs`` with the predicted language, its probability and whether it is accepted.

    Texts that are null or hold no letter get ``und``, score 0 and are not accepted, as does
    every row when there is no model.  Columns of the same names are replaced.
    """
    added = (language_col, score_col, accepted_col)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    clear = has_letter(F.col(text_col))
    if model is None:
        return kept.select("*", F.lit(UNDETERMINED).alias(language_col), F.lit(0.0).alias(score_col),
                           F.lit(False).alias(accepted_col))

    @F.pandas_udf("struct<language string, score double, familiar double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        p, familiar = model.probabilities(encode(texts))
        return pd.DataFrame({"language": np.array(model.languages, dtype=object)[p.argmax(axis=1)],
                             "score": p.max(axis=1), "familiar": familiar})

    # A filter on the result would be moved below this step and predict every text a second time.
    once = predict.asNondeterministic()
    return (kept.withColumn("_p", once(F.col(text_col)))
            .select(*[F.col(f"`{c}`") for c in kept.columns],
                    F.when(clear, F.col("_p.language")).otherwise(UNDETERMINED).alias(language_col),
                    F.when(clear, F.col("_p.score")).otherwise(0.0).alias(score_col),
                    (clear & (F.col("_p.familiar") >= model.reject_below)).alias(accepted_col)))
