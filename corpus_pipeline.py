"""Prepare documents for training: known language, one of each near-duplicate group, no secrets, packed into sequences.

Each stage takes (spark, docs, data folder) and works on all that the stage before it kept.  ``run`` writes every result as
Parquet under the session's shared folder and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.language import UNKNOWN, fit_language_model, identify_languages
from laptrace.llm.near_duplicates import near_duplicates
from laptrace.llm.packing import cut_documents, pack_pieces
from laptrace.llm.queries import fold, tokenizer_file
from laptrace.llm.secrets import redact_secrets
from laptrace.llm.tables import without_listed, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, which belong to no language."""
    found = identify_languages(docs, fit_language_model(docs.where(fold(3) != 1)))
    gone = found.where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return without_listed(docs, written(spark, gone, "no-language"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every near-duplicate group, keep the document with the least id."""
    gone = near_duplicates(spark, docs).where("not kept").select("doc_id")
    return without_listed(docs, written(spark, gone, "near-copies"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with marks in place of its secrets."""
    return redact_secrets(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences."""
    return pack_pieces(spark, cut_documents(docs, tokenizer_file()))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
