"""Exact duplicate documents by sorting the content.

Sampled splitters deal the texts into ranges, each range is sorted (spilling to
disk as needed), and equal texts then stand next to each other, where they are
compared in full.  The splitters use a short prefix, a hash and the id, so the
sample stays small and copies of one text, however many, spread over as many
ranges as they fill.  Runs that touch the border of a range are joined by their
SHA-256 digest in a second, small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import save_table

#: Characters of a text that the splitters look at.
PREFIX = 16


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a sorted range: id, digest, best id and size of its run,
    and whether the run may go on in a neighbouring range."""
    text, digest, ids, first = None, None, [], True

    def run(border: bool) -> pa.RecordBatch:
        n = len(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([digest] * n, pa.string()), pa.array([ids[0]] * n, pa.int64()),
             pa.array([n] * n, pa.int64()), pa.array([border] * n)],
            ["id", "digest", "keep_id", "group_size", "border"])

    for batch in batches:
        if not len(batch):
            continue
        texts = batch.column(1)
        # Rows at which the text differs from the one before it.
        changes = pc.indices_nonzero(pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))).to_pylist()
        starts = [0, *(x + 1 for x in changes), len(texts)]
        numbers = batch.column(0).to_pylist()
        done = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if a or texts[0].as_py() != text:
                if ids:
                    done.append(run(first))
                    first = False
                digest, ids = batch.column(2)[a].as_py(), []
            ids.extend(numbers[a:b])
        text = texts[len(texts) - 1].as_py()
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if ids:
        yield run(True)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are identical and choose the one that stays.

    ``keep`` says whether the "smallest" or the "largest" id of a group stays.
    A null text counts as empty.  Returns one row per input row: the id column,
    keep_id, group_size, kept and text_sha256 (lower-case hex of the UTF-8
    text).  Rows that repeat an id are separate members of their group, and all
    stay if that id does.  A row
    without an id sorts last in its group and stays only where all its copies
    lack one.  Other columns of the input are ignored.
    """
    best = F.min if keep == "smallest" else F.max
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    prefix, key = F.substring("text", 1, PREFIX), F.xxhash64("text")
    ranges = texts.repartitionByRange(prefix, key, order).sortWithinPartitions(prefix, key, "text", order)
    rows = save_table(
        ranges.select("id", "text", F.sha2("text", 256).alias("digest"))
        .mapInArrow(_runs, "id long, digest string, keep_id long, group_size long, border boolean"), "runs")

    # Every range adds at most two runs to this table.
    whole = rows.where("border").groupBy("digest").agg(
        best("keep_id").alias("whole_keep"), F.count("*").alias("whole_size"))
    joined = rows.where("border").join(whole, "digest").select(
        "id", F.col("whole_keep").alias("keep_id"), F.col("whole_size").alias("group_size"), "digest")
    return (rows.where("not border").select("id", "keep_id", "group_size", "digest").unionByName(joined)
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))
