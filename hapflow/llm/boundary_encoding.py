"""Byte-pair encoding of whole texts by splitting them at forced boundaries.

A merge can only join two neighbouring bytes if some token of the vocabulary holds them side by
side.  Where two bytes stand together in no token, every encoding has a cut.  Words are split at
these cuts, the short fragments are encoded on their own, and their ids are put together again.
As fragments and words recur all the time, most are encoded once per task.

The vocabulary is a BPE file of the ``tokenizers`` library that marks the end of a word and drops
white space.  It is read once by the caller's process and broadcast; no executor needs the file.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words and fragments that a task remembers, and the longest that it does.
MEMORY_ENTRIES = 250_000
MEMORY_LENGTH = 64

# Characters at which Python splits a text although they are no white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"


# Byte-level vocabularies write a byte as itself if it is printable, else as the next free character from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Memory(dict):
    """Results of ``compute`` by text; starts again when full, and long texts are not kept."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str):
        result = self.compute(text)
        if len(text) <= MEMORY_LENGTH:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[text] = result
        return result


class BoundaryEncoder:
    """Turns texts into packed token ids."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        settings, self.library = json.loads(spec), Tokenizer.from_str(spec)
        model, added = settings["model"], settings["added_tokens"]
        end = model.get("end_of_word_suffix")
        if not end or settings["decoder"] or self.library.pre_tokenizer.pre_tokenize_str(" "):
            raise ValueError("the vocabulary must mark word ends, drop white space and name no decoder")
        merges = [tuple(pair) for pair in model["merges"]]
        self.inner, self.last = BPE(model["vocab"], merges), BPE(model["vocab"], merges, end_of_word_suffix=end)
        self.library.model = self.inner  # only its normalizer and pre-tokenizer are used: one vocabulary less in memory
        self.joined = {pair for token in model["vocab"]
                       for pair in zip(token.removesuffix(end), token.removesuffix(end)[1:])}
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in added}
        self.special_pattern = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)")
        self.fragments = Memory(lambda text: [t.id for t in self.inner.tokenize(text)])
        self.words = Memory(self.encode_word)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        for found in self.special_pattern.finditer(text):
            out += [self.encode_plain(text[start:found.start()]), pack([self.special[found[0]]])]
            start = found.end()
        return b"".join([*out, self.encode_plain(text[start:])])

    def encode_plain(self, text: str) -> bytes:
        words = re.findall("[^ \t-\r]+", text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def encode_word(self, word: str) -> bytes:
        """The ids of a text without white space, cut wherever no token can hold two neighbouring bytes."""
        ids = []
        for piece in self.pieces(word):
            start = 0
            if not self.joined.issuperset(zip(piece, piece[1:])):
                for i, pair in enumerate(zip(piece, piece[1:]), 1):
                    if pair not in self.joined:
                        ids += self.fragments[piece[start:i]]
                        start = i
            ids += [t.id for t in self.last.tokenize(piece[start:])]
        return pack(ids)

    def pieces(self, word: str) -> list[str]:
        """The vocabulary's own words in a text without white space, one character for each byte.

        Printable Latin text needs no normalisation but for its case.
        """
        if word.isprintable() and max(word) < "\u0250":
            found = self.split.findall(word.lower())
            return found if word.isascii() else [p.encode().decode("latin-1").translate(BYTE_CHARACTERS) for p in found]
        normal = self.library.normalizer.normalize_str(word)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]


class TokenTexts:
    """Turns packed token ids into texts."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        self.tokens = {i: token for token, i in settings["model"]["vocab"].items()}
        self.tokens |= {t["id"]: t["content"] for t in settings["added_tokens"]}

    def decode(self, packed: bytes) -> str:
        """The tokens with a space between them, as the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


_loaded: dict[tuple[type, int], object] = {}


def loaded(kind: type, vocabulary: Broadcast):
    """A coder for a broadcast vocabulary, built once per Python process."""
    number, spec = vocabulary.value
    if (kind, number) not in _loaded:
        _loaded[kind, number] = kind(spec)
    return _loaded[kind, number]


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file at ``path``, a few megabytes, sent to all executors."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    return spark.sparkContext.broadcast((hash(spec), spec))


def encode_texts(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``.

    The ids are little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads
    them.  A null or blank text has none.  Special tokens written out in a text become their ids.
    All other columns and repeated rows stay as they are.
    """
    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = loaded(BoundaryEncoder, vocabulary)
        for batch in texts:
            yield pd.Series([coder.encode(text or "") for text in batch], dtype=object)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(encoded: DataFrame, vocabulary: Broadcast, ids_col: str = "ids",
               text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its packed ids in ``text_col``; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = loaded(TokenTexts, vocabulary)
        for batch in ids:
            yield pd.Series([coder.decode(packed or b"") for packed in batch], dtype=object)

    return encoded.withColumn(text_col, decode(F.col(ids_col)))
