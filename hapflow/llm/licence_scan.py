"""Licence notices in texts, found by a trained paragraph classifier.

Paragraphs are sets of words and word pairs; a multinomial logistic regression tells the licence
families apart from each other and from ordinary text.  It is trained on notices made
from the licence names below, on the lines and paragraphs of the licence texts in the folder
``licences`` and on a bounded sample of the corpus.  The probability
that a paragraph needs comes from the sample's other half.  A predicted family is
confirmed by comparing the paragraph with that family's names and version; without a version
it is reported as, say, ``GPL``.  A part of a licence's text is confirmed by its word pairs.  All
other notices, and parts that several licences share, are reported as ``unknown``.  Lines find the
notices; the lines of a wrapped notice are then joined and judged as one.  All steps are Spark columns
and Spark ML stages.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed

UNKNOWN = "unknown"

# How notices name the licences of each family.
LICENCE_NAMES: Mapping[str, Sequence[str]] = {
    "MIT": ["MIT License", "MIT licence terms", "Expat MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GNU General Public License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "BSD-3-Clause": ["BSD 3-Clause License", "three-clause BSD license", "BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero public domain dedication"],
}

# Notices and names of licences outside these families.
OTHER_NAMES = ["Unlicense", "ISC License", "Artistic License", "Eclipse Public License", "zlib License",
               "Boost Software License", "GNU Free Documentation License"]
OTHER_NOTICES = ["All rights reserved.", "Copyright by the authors. All rights reserved.", "All rights reserved worldwide"]

# What stands before a licence's name in a notice.
OPENINGS = ["", "This work is", "This file is", "This text is made", "All content on this site is", "The code is"]
VERBS = ["licensed under", "released under", "available under", "distributed under the terms of",
         "published under"]


# A line that its writer broke: long, and not at the end of a sentence.
WRAPPED = r"^.{50,}[^.!?:\s]\s*$"

# The first number after a licence's name, but no year.
VERSION = (r"(?:licen[sc]es?|gpl|mpl|apache|bsd|attribution|\bcc0?)(?!\w*licen)\D{0,90}?"
           r"(\d{1,2}(?:\.\d{1,2})*)(?!\d)")


def words_of(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """All pairs of neighbouring words."""
    return F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, 2_000_000_000).alias("b")),
                       lambda p: F.concat_ws(" ", p["a"], p["b"]))


def with_grams(paragraphs: DataFrame) -> DataFrame:
    """Adds ``words`` and ``grams``, every word and word pair of ``value``."""
    return paragraphs.withColumn("words", words_of(F.col("value"))).withColumn(
        "grams", F.concat("words", pairs_of(F.col("words"))))


def paragraphs_of(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """One row per line that holds a letter: the id, the text's hash, ``paragraph`` (from 0) and ``value``."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(F.col(text_col), "\n")).alias(
        "paragraph", "value")).where(F.col("value").rlike(r"\p{L}"))


def join_wrapped(lines: DataFrame) -> DataFrame:
    """Neighbouring lines joined where the first was broken: see ``WRAPPED``.

    Columns: id, ``paragraph`` (the first line's number), ``n_lines``, ``value`` and the largest ``score``.
    Repeated rows of one text count once.
    """
    in_text = Window.partitionBy("id", "text_hash").orderBy("paragraph")
    step = F.col("paragraph") - F.lag("paragraph").over(in_text)
    goes_on = (step == 0) | ((step == 1) & F.lag("value").over(in_text).rlike(WRAPPED))
    runs = lines.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_text))
    return runs.groupBy("id", "text_hash", "_run").agg(
        F.array_sort(F.collect_set(F.struct("paragraph", "value"))).alias("_lines"), F.max("score").alias("score")).select(
        "id", F.col("_lines")[0]["paragraph"].alias("paragraph"), F.size("_lines").alias("n_lines"),
        F.array_join("_lines.value", " ").alias("value"), "score")


def licence_texts(spark: SparkSession) -> DataFrame:
    """The known licence texts: ``licence`` (the file's name), ``label`` of its family and ``text``.

    They are written to the shared folder once, so that later plans do not hold them.
    """
    families = [*LICENCE_NAMES]
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    rows = [F.struct(F.lit(f.stem).alias("licence"), F.lit(float(
        families.index(f.stem) + 1 if f.stem in families else len(families) + 1)).alias("label"),
        F.lit(f.read_text(encoding="utf-8")).alias("text")) for f in files]
    return checkpointed(spark.range(1).select(F.inline(F.array(*rows))))


def text_parts(texts: DataFrame) -> DataFrame:
    """Every line and every paragraph of the texts as ``value`` with its ``label``."""
    parts = F.concat(F.split("text", "\n"), F.transform(
        F.split("text", r"\n\s*\n"), lambda part: F.regexp_replace(part, r"\s+", " ")))
    return texts.select(F.explode(parts).alias("value"), "label").where(F.size(words_of(F.col("value"))) >= 4).distinct()


def with_text_match(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds ``match``: the largest share of a paragraph's word pairs in one text, and whose texts have it."""
    known = texts.select(F.struct("licence", F.array_distinct(pairs_of(words_of(F.col("text")))).alias("pairs")).alias(
        "known")).agg(F.collect_list("known").alias("known"))
    pairs = F.array_distinct(pairs_of(F.col("words")))
    shares = F.transform("known", lambda k: F.struct(
        (F.size(F.array_intersect(F.col("pairs"), k["pairs"])) / F.greatest(F.size("pairs"), F.lit(1))).alias("share"), k["licence"].alias("licence")))
    best = F.array_max("shares")["share"]
    return (found.withColumn("pairs", pairs).crossJoin(F.broadcast(known)).withColumn("shares", shares)
            .withColumn("match", F.struct(best.alias("share"), F.transform(
                F.filter("shares", lambda x: x["share"] == best), lambda x: x["licence"]).alias("licences")))
            .drop("known", "pairs", "shares"))


def unversioned(name: str) -> str:
    """A licence's name without its version."""
    return re.sub(r",? *(version )?\bv?\d[\d.]*(?!\w)", "", name)


def notices(docs: DataFrame) -> DataFrame:
    """Training notices ``value`` with their family's ``label`` (from 1)."""
    families = [F.struct(F.lit(float(i)).alias("label"), F.lit(name).alias("name"))
                for i, names in enumerate(LICENCE_NAMES.values(), 1)
                for name in sorted({*names, *map(unversioned, names)})]
    other = float(len(LICENCE_NAMES) + 1)
    families += [F.struct(F.lit(other).alias("label"), F.lit(name).alias("name")) for name in OTHER_NAMES]
    return (docs.sparkSession.range(1).select(F.explode(F.array(*families)).alias("f"))
            .select("f", F.explode(F.array(*map(F.lit, OPENINGS))).alias("opening"))
            .select("f", "opening", F.explode(F.array(*map(F.lit, VERBS))).alias("verb"))
            .select("f", "opening", "verb", F.explode(F.array(F.lit("the"), F.lit(None))).alias("the"))
            .select(F.concat_ws(" ", "opening", "verb", "the", "f.name").alias("value"), "f.label"))


def version_in(text: Column) -> Column:
    """The version that a notice names, without ending zeros; empty if it names none."""
    digits = F.regexp_replace(F.regexp_replace(F.lower(text), r"\btwo-clause", "bsd 2-clause"),
                              r"\bthree-clause", "bsd 3-clause")
    digits = F.regexp_replace(digits, r"\b([23]-clause)", "bsd $1")
    return F.regexp_replace(F.regexp_extract(digits, VERSION, 1), r"(\.0)+$", "")


def without_version(family: str) -> str:
    """``GPL`` for ``GPL-3.0``."""
    return re.sub(r"-\d.*", "", family)


def licence_named(text: Column, family: Column) -> Column:
    """The family if the text names its version, its name alone if none, ``unknown`` if another."""
    versions = {name: re.sub(r"(\.0)+$", "", found[1]) for name in LICENCE_NAMES
                if (found := re.search(r"-(\d[\d.]*)", name))}
    named, out = version_in(text), family
    for name, version in versions.items():
        out = F.when(family == name, F.when(named == version, name).when(
            named == "", without_version(name)).otherwise(UNKNOWN)).otherwise(out)
    return out


def confirmation(words: Column, label: Column) -> Column:
    """The largest share of the words of one of the family's names that the paragraph holds.

    Versions don't count: see :func:`licence_named`.
    """
    shares = F.lit(0.0)
    for i, names in enumerate(LICENCE_NAMES.values(), 1):
        of_names = [F.size(F.array_intersect(words, part)) / F.size(part)
                    for part in (F.array_distinct(words_of(F.lit(unversioned(name)))) for name in names)]
        shares = F.when(label == i, F.greatest(*of_names)).otherwise(shares)
    return shares


def scan_licences(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  sample_docs: int = 400, sample_paragraphs: int = 3000,
                  features: int = 1 << 14, confirmed_from: float = 0.75) -> DataFrame:
    """One row per licence notice in ``docs``.

    Columns: the id column, paragraph (number of its first line, from 0), licence (a family, its name alone or
    ``unknown``), score (probability that a line of it is a notice), similarity (see :func:`confirmation` and
    :func:`with_text_match`) and n_lines.
    The model knows the ``features`` most frequent words and word pairs that several training rows hold.
    Null and empty texts have no rows, and repeated rows count once.  Every line of every text is classified; only the
    examples of ordinary text come from a sample of at most ``sample_docs`` documents and
    ``sample_paragraphs`` lines.
    """
    sample = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias(text_col)).orderBy(
        F.xxhash64(id_col), text_col).limit(sample_docs)
    texts = licence_texts(docs.sparkSession)
    lines = paragraphs_of(sample, text_col, id_col).limit(sample_paragraphs).withColumn("words", words_of(F.col("value")))
    plain = checkpointed(with_text_match(lines, texts).where(F.col("match.share") < confirmed_from)
                         .where(~F.lower("value").rlike(
                             "licen[sc]|creative commons|public domain|rights reserved|hereby granted|redistribution and"))
                         .select("value", F.pmod(F.xxhash64("value"), F.lit(2)).alias("half")))
    training = notices(docs).unionByName(plain.where("half = 0").select("value", F.lit(0.0).alias("label")))
    training = training.unionByName(text_parts(texts)).unionByName(docs.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, OTHER_NOTICES))).alias("value"), F.lit(len(LICENCE_NAMES) + 1.0).alias("label")))
    # Added so that lines which hold a few of the notices' words are known to be ordinary.
    common = [F.lit(f"{o} {v} the".strip()) for o in OPENINGS for v in VERBS] + [F.lit("")]
    training = training.unionByName(docs.sparkSession.range(1).select(
        F.explode(F.array(*common)).alias("value"), F.lit(0.0).alias("label")))
    training = checkpointed(training.coalesce(1))
    known = training.where("label > 0").count()
    # Ordinary text weighs as much as all licences, and so does the empty line: unknown words are ordinary.
    weight = F.when(F.col("label") > 0, 1.0).when(F.col("value") == "", float(known)).otherwise(
        known / (training.count() - known))
    examples = with_grams(training.withColumn("weight", weight))
    vectors = CountVectorizer(binary=True, vocabSize=features, minDF=2.0, inputCol="grams", outputCol="features").fit(examples)
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-3, weightCol="weight").fit(
        vectors.transform(examples).select("features", "label", "weight"))

    def classified(paragraphs: DataFrame) -> DataFrame:
        return model.transform(vectors.transform(with_grams(paragraphs))).withColumn(
            "p", vector_to_array("probability")).drop("rawPrediction", "probability", "prediction", "features", "grams")

    is_notice = (1 - F.get("p", F.lit(0))).alias("score")
    ordinary = classified(plain.where("half = 1")).agg(F.max(is_notice)).first()[0] or 0.0
    threshold = min(0.9, max(0.5, ordinary))
    lines = classified(paragraphs_of(docs, text_col, id_col)).select("id", "text_hash", "paragraph", "value", is_notice)
    found = with_text_match(classified(join_wrapped(lines.where(F.col("score") > threshold))), texts)
    families = F.slice("p", 2, len(LICENCE_NAMES) + 1)
    found = found.withColumn("best", F.array_position(families, F.array_max(families)).cast("int")).withColumn(
        "similarity", confirmation(F.col("words"), F.col("best")))
    names = F.array(*map(F.lit, [*LICENCE_NAMES, UNKNOWN]))
    share, licences = F.coalesce("match.share", F.lit(0.0)), F.col("match.licences")
    of_text = (share >= confirmed_from) & (F.size(licences) == 1) & F.get(licences, F.lit(0)).isin(*LICENCE_NAMES)
    # The numbers in a passage of a licence are seldom its version, so its text decides first.
    licence = F.when(of_text & (F.col("n_lines") > 1), F.get(licences, F.lit(0))).when(
        F.col("similarity") >= confirmed_from, licence_named(F.col("value"), F.element_at(names, F.col("best")))).when(
        of_text, F.get(licences, F.lit(0))).otherwise(UNKNOWN)
    return found.select(F.col("id").alias(id_col), "paragraph", licence.alias("licence"), "score",
                        F.greatest("similarity", share).alias("similarity"), "n_lines")
