"""Pack tokenised documents into training sequences.

Documents are cut at the sequence length; what is left of each is packed by
shortest-pack-first over the histogram of lengths.  The histogram has at most
one bin for each length, so the plan is made on the driver whatever the size
of the corpus, and holds patterns of lengths with counts, not documents.
Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.vocabulary import vocabulary
from rentwise.workspace import save_table

SEQUENCE_TOKENS = 2048
END_ID = 1


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, each with the number of packs that follow it.

    ``histogram`` maps a length to its number of pieces.  Lengths are placed
    from the longest to the shortest, each time into the pack that is shortest
    so far; a new pack opens where none has room.  A pattern maps lengths to
    how often a pack holds them.
    """
    room: dict[int, list[tuple[Counter, int]]] = {}
    free: list[int] = []

    def put(space: int, pattern: Counter, count: int) -> None:
        if space not in room:
            insort(free, space)
        room.setdefault(space, []).append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not free or free[-1] < length:
                each = min(capacity // length, left)
                packs = left // each
                put(capacity - each * length, Counter({length: each}), packs)
                left -= packs * each
                continue
            space = free[-1]
            pattern, count = room[space].pop()
            if not room[space]:
                del room[space]
                free.pop()
            # Until this pack is as full as the next shortest one, it stays the shortest.
            rival = free[-1] if free else 0
            each = max(1, min(space // length, (space - rival) // length, left))
            packs = min(count, left // each)
            if packs < count:
                put(space, pattern, count - packs)
            put(space - each * length, pattern + Counter({length: each}), packs)
            left -= packs * each
    return [pack for space in sorted(room) for pack in room[space]]


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, pieces in a pack, first sequence, first offset) by rank."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter = Counter()
    sequence = 0
    for pattern, packs in plan:
        offset = 0
        for length in sorted(pattern, reverse=True):
            each = pattern[length]
            places.setdefault(length, []).append((ranks[length], each, sequence, offset))
            ranks[length] += each * packs
            offset += each * length
        sequence += packs
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _pieces(tokenizer_path: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = vocabulary(tokenizer_path).encode, Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((key.as_py(), start, len(piece), crc32(piece.tobytes()), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, batch.schema.field(0).type if i == 0 else pa.int64()) for i, x in enumerate(columns)], names)

    return cut


def pack(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A document is its tokens and an end id; a null text is the end id alone.
    Returns one row per piece: the id column, start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset (where the piece begins in the
    sequence; pieces follow each other without gaps).  Rows that repeat an id
    are documents of their own.  Other columns of the input are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    pieces = save_table(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            _pieces(tokenizer_path, capacity), f"id {kind}, start long, length long, ids_crc32 long, "
            "doc_tokens long, task long, place long"), "pieces")

    counts = save_table(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "lengths")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    histogram = {x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    places = _places(packing_plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for value in np.unique(length).tolist():
                rows, table = np.flatnonzero(length == value), places[value]
                first, each, packs, begin = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1].T
                sequence[rows] = packs + (rank[rows] - first) // each
                offset[rows] = begin + (rank[rows] - first) % each * value
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["task", "length"]).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, f"{id_column} {kind}, start long, length long, ids_crc32 long, "
                                    "doc_tokens long, sequence_id long, offset long")
