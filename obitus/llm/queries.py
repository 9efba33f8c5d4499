"""One function per operator, applied to a folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obitus.llm.clustering import cluster_vectors
from obitus.llm.decontamination import contaminated_documents
from obitus.llm.language_model import learn_model, score_texts
from obitus.llm.languages import identify_languages, learn_languages
from obitus.llm.packing import pack_sequences, token_pieces
from obitus.llm.personal import find_personal_data
from obitus.llm.quality import learn_quality, score_quality
from obitus.llm.sentencepiece import encode_texts
from obitus.llm.simhash import near_duplicate_texts
from obitus.llm.urls import judge_urls
from obitus.llm.vectors import near_duplicate_vectors
from obitus.llm.warc import archive_pages, archived_pages
from obitus.sources.storage import new_run_folder

#: The crawl's rules: host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors within each label of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def archived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to a web archive in the session's work folder and report
    the records read back from it."""
    path = new_run_folder(spark, "archive")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_pages(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate texts of ``documents`` by fingerprint."""
    return near_duplicate_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of the texts of ``documents``.  The model is that of the folder
    named by ``TOKENIZER_DIR`` unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model_file)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each URL of ``pages`` may be crawled."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the texts of ``documents``."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` that hold items of ``benchmark``."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), items)


def language_model(docs: DataFrame) -> dict:
    """Learn from the documents with a language, but for a held-out quarter."""
    return learn_languages(docs.filter(~_held_out(4, 2)))


def _held_out(parts: int, rest: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == rest, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the texts of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, language_model(docs))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the texts of ``documents``, learned from ``labels`` but for a
    held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~_held_out(3, 1)))
    return score_quality(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the texts of ``documents``, learned from all
    but a held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_texts(docs, learn_model(docs.filter(~_held_out(5, 1))))
    return scored.withColumn("held_out", _held_out(5, 1))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where the tokens of ``documents`` lie in training sequences, with a
    checksum of each piece.  The tokenizer is that of the folder named by
    ``TOKENIZER_DIR`` unless given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of ``embeddings``, with a checksum of each one's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
