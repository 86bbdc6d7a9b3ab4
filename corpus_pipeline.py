"""Clean a corpus and pack it into training sequences.

Language identification, exact and near duplicates, and packing, in this order.
Each stage works on all that the stage before it kept.  Rows are told apart by
a number of their own, as ids may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.exact_duplicates import exact_duplicates
from rentwise.llm.language import UNDETERMINED, identify_languages, learn_languages
from rentwise.llm.near_duplicates import near_duplicates
from rentwise.llm.packing import pack
from rentwise.workspace import save_table

#: Column with the number of a row; numbers follow the ids, rows without one come last.
ROW = "__corpus_row"
#: Share of a text's letter groups that its language must hold for the text to stay.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents of the corpus teach, with a score of 0.3 or more.

    The rest, and documents without a letter, go.
    """
    # Whole rows go along, so that the kept ones need no join with their documents.
    rows = docs.select(F.struct("*").alias("document"))
    found = identify_languages(rows, learn_languages(docs), "document", "document.text")
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    # The hash spreads rows without an id, of which there may be many.
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    ordered = known.select("document.*").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the smallest id."""
    kept = exact_duplicates(docs, ROW).where("kept")
    return docs.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    kept = near_duplicates(docs, ROW).where("kept")
    return docs.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each stage's result is saved for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
