"""One job per corpus operator over a folder of tables. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    bpe,
    contamination,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    passages,
    quality_classifier,
    quality_rules,
    resampling,
    url_rules,
)
from ticketlake.sources.tables import table_path

# Host and path of each rule, and what it says.
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _fold(folds: int) -> Column:
    """The fold of a document, from 0 to ``folds`` - 1; a document without id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; of each group the largest doc_id stays."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents, and which documents are outliers for their language and source."""
    return quality_rules.quality_verdicts(_documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = _documents(spark, tables_dir)
    network = language_id.learn_languages(docs.where(_fold(4) != 2))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five folds."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality_classifier.learn_quality(docs, labels.where(_fold(5) != 0))
    found = quality_classifier.score_quality(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def word_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six of seven folds."""
    docs = _documents(spark, tables_dir)
    found = language_model.score_texts(docs, docs.where(_fold(7) != 2))
    return found.withColumn("held_out", _fold(7) == 2)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: at least 85 % of all distinct runs of three words in common."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), words=3, percent=85)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document has in common with an earlier one."""
    return passages.repeated_passages(_documents(spark, tables_dir))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.url_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_documents(_documents(spark, tables_dir), bpe.tokenizer_json(), with_ids=False)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources, weighted by the square root of their size."""
    docs = _documents(spark, tables_dir).select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_shares(docs))


def target_like_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn in favour of those that look like the benchmark's texts."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return resampling.resample(_documents(spark, tables_dir), benchmark)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark text, and a digest of the ids of those texts."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = contamination.find_benchmark_texts(_documents(spark, tables_dir), benchmark)
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )
