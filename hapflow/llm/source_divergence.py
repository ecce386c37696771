"""How much the sources of each language differ in their choice of words.

Equal texts of a language are collapsed first: each different text is split into terms once, and
its counts are weighted with the number of its copies in every source.  What follows works on
counts per language, source and term.

Every source has a smoothed, rounded probability for each term its language keeps.  The
divergence of source g from source h sums ``f(p, q) = floor((p - q)^2 / q)`` over these terms.
Most terms are absent from most sources, so the sum is put together from what occurs: terms of g
alone, terms of h alone, a count of the rest, and a correction for the terms of both.  All
figures are integers, so results do not depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapflow.operators.joins import broadcast_if_small
from hapflow.operators.persist import checkpointed

# Bytes of a text that belong to terms: letters, in lower case, and all of any non-ASCII character.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Terms, counted once for each source, that a task holds before it passes their sums on.
HELD_TERMS = 600_000

# Probabilities are integers with this value for certainty.
SCALE = 1_000_000_000

GROUP = ["lang", "source"]


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: runs of letters and non-ASCII characters, with only A-Z lower-cased."""
    return text.encode().translate(TERM_BYTES).split()


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Every different text of a language once: ``lang, text, copies`` (source and number of each).

    Copies are counted by digest, so a text that fills a third of the corpus is reduced where it
    is read, and each different text is shuffled once for every task that has it.
    """
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts = docs.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    copies = (docs.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def weighted_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of every term in each source, summed over many collapsed texts."""
    def sums() -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in counts],
                               "n": counts.values(), "n_docs": map(docs[lang, source].__getitem__, counts)})
                 for (lang, source), counts in occurrences.items() if counts]
        return pd.concat(parts) if parts else pd.DataFrame(columns=["lang", "source", "term", "n", "n_docs"])

    occurrences, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, text, copies in zip(batch["lang"], batch["text"], batch["copies"]):
            terms = terms_of(text)
            for copy in copies:
                group, n = (lang, copy["source"]), copy["n"]
                if n == 1:
                    occurrences[group].update(terms)
                    docs[group].update(set(terms))
                else:
                    occurrences[group].update({t: count * n for t, count in Counter(terms).items()})
                    docs[group].update(dict.fromkeys(terms, n))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield sums()
            occurrences.clear()
            docs.clear()
    yield sums()


def probability(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term as an integer; decimals keep the product exact."""
    return (F.expr("1L") + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE), total + n_terms))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_term_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per pair of sources, the correction for terms that occur in both.

    A row lists a term's sources, their probabilities ``p`` and those of absent terms, ``z``.
    Entries are compared with those one, two, ... places further on in the same term, so only
    sums per pair are held and leave the task.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        size = batch["source"].str.len().to_numpy()
        term, lang = np.repeat(np.arange(len(size)), size), np.repeat(batch["lang"].to_numpy(), size)
        source, p, z = (np.concatenate(batch[c].to_numpy()) for c in ("source", "p", "z"))
        group, names = pd.MultiIndex.from_arrays([lang, source]).factorize()
        sums = []
        for apart in range(1, size.max()):
            a = np.flatnonzero(term[apart:] == term[:-apart])
            for g, h in ((a, a + apart), (a + apart, a)):
                value = f(p[g], p[h]) - f(p[g], z[h]) - f(z[g], p[h]) + f(z[g], z[h])
                sums.append(pd.Series(value).groupby(group[g] * len(names) + group[h]).sum())
        total = pd.concat(sums).groupby(level=0).sum()
        first, second = names[total.index // len(names)], names[total.index % len(names)]
        yield pd.DataFrame({"lang": first.get_level_values(0), "source": first.get_level_values(1),
                            "item": second.get_level_values(1), "value": total.to_numpy()})


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence between the sources of each language, and the terms each source overuses.

    Needs ``text, lang, source``, where null counts as empty; other columns are ignored, and
    repeated rows count each.  A language keeps the terms of at least ``min_docs`` of its documents.
    Columns: ``lang, source, part, item, value, rank``.  Part 'pair' has every other source of the
    language; part 'term' the ``top_terms`` terms that are likelier in the source than in the
    language.  Equal values are ranked by item in binary order.  No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt out by term once; sums per source and totals per term then need no further shuffle.
    counts = (collapsed_texts(docs).mapInPandas(weighted_terms, "lang string, source string, term string, n long, n_docs long")
              .repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    by_term = Window.partitionBy("lang", "term")
    kept = checkpointed(counts.withColumn("docs_of_term", F.sum("n_docs").over(by_term))
                        .withColumn("n_lang", F.sum("n").over(by_term))
                        .filter(F.col("docs_of_term") >= min_docs).select(*GROUP, "term", "n", "n_lang"))
    groups = broadcast_if_small(checkpointed(group_totals(docs, kept)))
    shares = kept.join(groups, GROUP).select(
        *GROUP, "term", "z", probability(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        probability(F.col("n_lang"), F.col("lang_total"), F.col("n_terms")).alias("q"))

    terms = shares.filter("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                          distance(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best).alias("rank")
    return (terms.select("*", rank).filter(F.col("rank") <= top_terms)
            .unionByName(source_pairs(shares, groups).select("*", rank)))


def group_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Per language and source, also those without terms, what probabilities need.

    ``total`` sums the source's kept terms, of which ``n_present`` occur; ``n_terms`` and
    ``lang_total`` are the language's; ``z`` is the probability of a term the source lacks.
    """
    own = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_present"))
    lang = (kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n"))
            .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("n_terms")))
    groups = docs.select(*GROUP).distinct().join(own, GROUP, "left").join(lang, "lang", "left").fillna(0)
    return groups.withColumn("z", F.when(F.col("n_terms") > 0, probability(
        F.lit(0), F.col("total"), F.col("n_terms"))))


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source from every other one of its language."""
    def other(*cols: str) -> DataFrame:
        return groups.select("lang", F.col("source").alias("item"), *[F.col(c).alias(f"{c}_other") for c in cols])

    pair = ["lang", "source", "item"]
    z, z_other = F.col("z"), F.col("z_other")
    absent = F.col("n_terms") - F.col("n_present") - F.col("n_present_other")
    rest = groups.join(other("z", "n_present"), "lang").filter("source <> item").select(
        *pair, F.coalesce(absent * distance(z, z_other), F.lit(0)).alias("value"))
    # Terms with equal counts have equal probabilities, so each different one is compared once.
    levels = shares.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("n")).join(other("z"), "lang").filter("source <> item")
    mine = levels.select(*pair, (F.col("n") * distance(F.col("p"), z_other)).alias("value"))
    theirs = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                           (F.col("n") * distance(z_other, F.col("p"))).alias("value"))
    shared = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "z")).alias("entries"))
              .filter(F.size("entries") > 1).select("lang", "entries.source", "entries.p", "entries.z")
              .mapInPandas(shared_term_sums, "lang string, source string, item string, value long"))
    return (rest.unionByName(mine).unionByName(theirs).unionByName(shared).groupBy(*pair)
            .agg(F.sum("value").alias("value")).select(*GROUP, F.lit("pair").alias("part"), "item", "value"))
