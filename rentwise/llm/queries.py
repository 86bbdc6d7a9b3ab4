"""Corpus jobs over a folder of Parquet tables: documents, pages and embeddings.

Every function takes the session and the folder and returns the job's result
over the whole table.  Vocabulary files are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.collocations import collocations
from rentwise.llm.exact_duplicates import exact_duplicates
from rentwise.llm.language import identify_languages, learn_languages
from rentwise.llm.main_text import extract_main_text
from rentwise.llm.near_duplicates import near_duplicates
from rentwise.llm.packing import pack
from rentwise.llm.subwords import encode_subwords
from rentwise.llm.token_counts import token_counts
from rentwise.llm.url_filter import judge_urls
from rentwise.llm.vector_graph import nearest_vectors
from rentwise.llm.vector_join import linked_vectors
from rentwise.llm.web_archives import read_archives, write_archives
from rentwise.workspace import new_folder

#: Listed hosts and paths, each with its verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    held_out marks the documents that nothing was learned from.
    """
    documents = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    found = identify_languages(documents, learn_languages(documents.where("not held_out")))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
                        "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, by the listed rules or its host's links."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of every document with merge-dropout."""
    return encode_subwords(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"), keep=["page_id", "url"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in web archives, read them back and report each record."""
    archives = write_archives(_table(spark, folder, "pages"), new_folder(spark, "web-archives"))
    return read_archives(archives, payloads=False).select(
        F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 1024."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents; of each the one with the largest id stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations(_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every vector, by a cosine of 0.95 or more."""
    return linked_vectors(_table(spark, folder, "embeddings"))
