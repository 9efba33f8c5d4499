"""Prepare the texts of ``documents`` for training a language model.

``run`` applies ``STAGES`` one after the other, each to what the one before it
kept, and stores every result in the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obitus.llm.decontamination import without_benchmark
from obitus.llm.languages import identify_languages
from obitus.llm.personal import mask_personal_data
from obitus.llm.queries import language_model
from obitus.llm.sentencepiece import encode_texts
from obitus.llm.simhash import near_duplicate_texts
from obitus.llm.stages import stored, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any language (null, empty or without letters) and
    fill in missing values of ``lang``.  All columns stay."""
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    text, lang = (f"c{docs.columns.index(c)}" for c in ("text", "lang"))
    found = identify_languages(numbered, language_model(docs), text, tuple(numbered.columns)).filter("lang_pred != 'und'")
    return found.withColumn(lang, F.coalesce(lang, "lang_pred")).select(*numbered.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates,
    once if its row is repeated.  Different texts with one id are different
    documents.  Documents without an id stay, but for exact copies among them."""
    key, mark = unused_name(docs, "text_hash"), unused_name(docs, "kept")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    groups = near_duplicate_texts(keyed, key).select(key, "component_id").distinct()
    first = keyed.filter(F.col("doc_id").isNotNull()).groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    kept = first.join(groups, key).groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select("first.*")
    return (
        keyed.join(kept.withColumn(mark, F.lit(True)), ["doc_id", key], "left")
        .filter(F.col(mark) | F.col("doc_id").isNull())
        .dropDuplicates(["doc_id", key])
        .select(*docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    return mask_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, by the model in the folder ``TOKENIZER_DIR`` names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
