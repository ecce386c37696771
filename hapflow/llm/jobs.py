"""The corpus operators applied to their whole tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.llm.bit_sliced_index import top_k_inner_product
from hapflow.llm.boundary_encoding import decode_ids, encode_texts, share_vocabulary
from hapflow.llm.chosen_path_join import similar_texts
from hapflow.llm.exact_copies import exact_copy_groups
from hapflow.llm.language_id import identify_languages, train_language_model
from hapflow.llm.licence_scan import scan_licences
from hapflow.llm.mixing import mix_sources, word_count
from hapflow.llm.packing import pack_documents
from hapflow.llm.page_templates import extract_main_text
from hapflow.llm.repeated_passages import remove_repeated_passages
from hapflow.llm.shard_table import place_on_shards
from hapflow.llm.source_divergence import source_divergence
from hapflow.llm.whitening import whiten
from hapflow.operators.persist import checkpointed
from hapflow.sources.tables import read_table


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return exact_copy_groups(read_table(spark, tables_dir, "documents"))


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document, for 64 shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return place_on_shards(docs, [f"shard-{i:03d}" for i in range(64)])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no language model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on the documents not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's places in a mix that repeats small sources at most twice as often."""
    docs = read_table(spark, tables_dir, "documents")
    rows = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words")))
    return mix_sources(rows, F.col("n_words"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every vector whose id is divisible by 20."""
    return top_k_inner_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of a document that names its licence, with the licence's family."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its number of characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document remains without passages of 100 bytes seen earlier."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text they decode to."""
    vocabulary = share_vocabulary(spark, tokenizer_file("word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    # Written at once, as that gives Python few texts at a time; only the digests are kept.
    return checkpointed(decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256")))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def whitened_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading components, with unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
