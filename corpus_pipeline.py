"""Prepare a corpus for training: drop what has no known language, exact copies and near copies, mix
the sources, and encode. Each stage's result is written as Parquet and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from ticketlake.session import new_work_dir, ship_library
from ticketlake.sources.tables import table_path, write_table


def _of(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents whose id is among ``doc_id`` of ``verdicts``; null matches null."""
    ids = verdicts.select(F.col("doc_id").alias("_id"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names, by their text.

    Null texts and texts without letters go. A document without a ``lang`` of its own stays if its
    text has a known language. Where no document has a ``lang``, no language is known and all go.
    """
    found = language_id.identify_languages(docs, language_id.learn_languages(docs), keep=tuple(docs.columns))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts (A-Z lower-cased), the one with the largest doc_id stays.

    Rows that repeat both id and text leave one row. An empty text is a text like any other.
    """
    digest = F.sha2(exact_dedup.fold_ascii_case(F.coalesce("text", F.lit(""))), 256)
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), "text_sha256")
    marked = docs.withColumn("_digest", digest)
    return (
        marked.join(kept, marked["doc_id"].eqNullSafe(kept["_id"]) & (marked["_digest"] == kept["text_sha256"]), "left_semi")
        .dropDuplicates(["doc_id", "_digest"])
        .select(*docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their runs of five words, directly or over others, the one with
    the smallest doc_id stays. Documents without words stay."""
    return _of(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: sources interleave by the square root of their size."""
    mixed = mixing.mix_sources(docs, mixing.tempered_shares(docs))
    return mixed.orderBy("mix_slot", "mix_rank").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mix, with digests of ids and decoded text."""
    return bpe.encode_documents(docs, bpe.tokenizer_json())


STAGES = [
    ("language ID", drop_unknown_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    ship_library(spark)
    path = table_path(sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, spark.read.parquet(path), sf_dir)
        path = f"{folder}/{number}"
        write_table(result, path)
    return spark.read.parquet(path)
