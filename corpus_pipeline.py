"""From raw documents to packed training sequences, one stored table per stage.

Stages take (spark, docs, data folder).  All but the last return documents
with the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.jobs import cycling_weights, documents
from shopstream.llm.language import UNKNOWN, learn_profiles, with_language
from shopstream.llm.line_spread import boilerplate_lines
from shopstream.llm.mixing import mixed, shuffled_shards
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.packing import packed_documents
from shopstream.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter of any language."""
    profiles = learn_profiles(docs)
    if not profiles:
        # Without any labelled text no language can be told, but letters can.
        return _without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = with_language(docs, profiles)
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share; documents made of nothing else go."""
    clean = boilerplate_lines(docs).select(F.col("doc_id").alias("clean_id"), "clean_text").dropDuplicates(["clean_id"])
    text = F.coalesce(clean["clean_text"], docs["text"])
    changed = {"text": text, "n_chars": F.when(clean["clean_id"].isNotNull(), F.length(text).cast("bigint")).otherwise(docs["n_chars"])}
    return (
        docs.join(clean, docs["doc_id"] == clean["clean_id"], "left")
        .where(clean["clean_id"].isNull() | (F.trim(clean["clean_text"]) != ""))
        .select(*[changed.get(name, docs[name]).alias(name) for name in docs.columns])
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and each row once.

    Rows without id get a large one from their text for the comparison, so that
    a copy with an id of its own stays rather than one without.
    """
    large = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    keyed = docs.withColumn("copy_key", F.coalesce("doc_id", large))
    copies = near_duplicates(keyed.select(F.col("copy_key").alias("doc_id"), "text")).where("doc_id <> component_id")
    gone = copies.select(F.col("doc_id").alias("gone_key")).distinct()
    # Different texts under one id are no copies, so the text counts too.
    return keyed.join(gone, keyed["copy_key"] == gone["gone_key"], "left_anti").dropDuplicates(["copy_key", "text"]).drop("copy_key")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and draw documents so that sources reach their weights, shuffled within shards."""
    return shuffled_shards(docs, mixed(docs, cycling_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("boilerplate", drop_boilerplate_lines),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    gone = rejected.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
