"""Token counts of documents with a whole-token shortcut."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.vocabulary import TokenCounts


def token_counts(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text.

    Equals the length of the tokenizers library's encoding without begin, end
    or added special tokens; special strings inside a text are one token each.
    A null text counts as empty.  Returns one row per input row: the id column,
    n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).  Rows
    that repeat an id are counted separately; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounts(tokenizer_path)
        for batch in batches:
            counts = [counter(x.as_py()) if x.is_valid else 0 for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), size.alias("n_bytes"), F.col(text_column).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
