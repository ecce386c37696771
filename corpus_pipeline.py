"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``, works on all that
the step before it kept, and returns a table that is written as Parquet and read again.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.llm.chosen_path_join import similar_texts
from hapflow.llm.exact_copies import drop_exact_copies
from hapflow.llm.jobs import tokenizer_file
from hapflow.llm.language_id import identify_languages, train_language_model
from hapflow.llm.mixing import mix_sources, word_count
from hapflow.llm.packing import pack_documents
from hapflow.session import scratch_path
from hapflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; fill in missing language labels."""
    found = identify_languages(docs, train_language_model(docs), language_col="_language",
                               score_col="_score", accepted_col="_accepted").where("_accepted")
    return found.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates."""
    dropped = similar_texts(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, and order all by block, to meet the target weights."""
    mixed = mix_sources(docs, word_count(F.col("text")))
    return mixed.repartitionByRange("block", "place").sortWithinPartitions("block", "place").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents table; intermediate tables go to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
