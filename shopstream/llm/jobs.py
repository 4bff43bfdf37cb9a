"""Corpus jobs over a folder of tables, each taking a session and the folder.

``documents`` holds ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` holds
``doc_id`` and ``toxic``; ``embeddings`` holds ``vec_id`` and ``embedding``;
``pages`` holds ``page_id`` and ``url``.
Models learn from two thirds of the documents, chosen by a checksum of the
id; results mark the other third as held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.exact_search import nearest, whole_components
from shopstream.llm.language import learn_profiles, with_language
from shopstream.llm.line_spread import boilerplate_lines
from shopstream.llm.mixing import mixed
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.packing import packed_documents
from shopstream.llm.repeated_passages import repeated_passages
from shopstream.llm.toxicity import learn_terms, with_toxicity
from shopstream.llm.url_filter import ALLOW, BLOCK, Rule, judged_urls
from shopstream.sources.tables import table_path

TOXIC_SCORE = 0.7
QUERY_STEP = 50
URL_RULES = [
    Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"), Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a weighted mix of all sources takes each document."""
    docs = documents(spark, data_dir)
    return mixed(docs, cycling_weights(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from profiles of labelled ones."""
    docs = documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    return with_language(docs, profiles).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with insult terms learned from labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    terms = learn_terms(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return with_toxicity(docs, terms).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packed_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(documents(spark, data_dir))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that stand earlier in the corpus, and their text without them."""
    return repeated_passages(documents(spark, data_dir))


def boilerplate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with lines that many sources share, and their text without them."""
    return boilerplate_lines(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = whole_components(spark.read.parquet(table_path(data_dir, "embeddings")))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL alone."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judged_urls(pages, URL_RULES).drop("url")
