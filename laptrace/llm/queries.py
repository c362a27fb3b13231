"""The operators applied to whole tables: documents, pages and embeddings in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from laptrace.llm import (
    bpe, language, near_duplicates, packing, personal_data, repeated_lines, secrets, source_divergence, vector_duplicates,
    vector_search,
)


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(of: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = personal_data.scan_personal_data(documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = secrets.scan_secrets(documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_literal")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = documents(spark, data_dir)
    found = bpe.encode_texts(docs, tokenizer_file(), bpe.build_lexicon(spark, docs, tokenizer_file()))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(spark, documents(spark, data_dir))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return vector_duplicates.vector_duplicates(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of equal size."""
    return packing.pack_pieces(spark, packing.cut_documents(documents(spark, data_dir), tokenizer_file()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    found = language.identify_languages(docs, language.fit_language_model(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that an earlier one holds are gone."""
    found = repeated_lines.drop_repeated_lines(spark, documents(spark, data_dir))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's vocabulary departs from the other sources and from its language."""
    return source_divergence.source_divergence(spark, documents(spark, data_dir))
