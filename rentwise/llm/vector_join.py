"""All pairs of vectors with a high cosine, by an epsilon grid order join.

At length one, vectors of a high cosine are less than a small distance, epsilon,
apart.  A grid of that width on the leading principal dimensions gives
every vector a cell, and sorting by cell puts near vectors close in one
sequence.  The sequence is cut into blocks.  Intervals of blocks are joined
recursively: two intervals whose bounds are more than epsilon apart hold no
link and are skipped with all that they contain.  What is left are pairs of
blocks, which tasks join by the same recursion down to small pieces.

Equal vectors are one node with a number of copies, so any number of copies costs
one row.  Tasks return each node's number of links and only as many links as
hold its component together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.graph import components
from rentwise.llm.vectors import by_length, matrix, sound_vector, unit
from rentwise.workspace import save_table

COSINE = 0.95
#: Principal dimensions of the grid, and vectors that they are learned from.  They steer what
#: is skipped, not what is found.
LEADING = 8
SAMPLE_VECTORS = 10_000
#: Vectors of one block, intervals that one interval is split into, and vectors compared at once.
BLOCK_ROWS = 4096
FAN = 8
PIECE_ROWS = 256
#: Rounding that a distance may have.
MARGIN = 1e-9

_NODE = "node long, copies long, vector array<double>, lead array<double>"


def _principal(sample: np.ndarray) -> np.ndarray:
    """The leading principal dimensions of unit vectors, as columns."""
    _, _, axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    return axes[:LEADING].T


def _place(axes: np.ndarray):
    """Bring vectors to length one and find their places in the leading dimensions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in by_length(batch.column(2)).items():
                part = batch.take(pa.array(rows))
                vectors = unit(matrix(part.column(2)))
                # Vectors of an unusual length of list go by their first components.
                lead = vectors @ (axes if size == len(axes) else np.eye(size, min(size, LEADING)))
                lead = np.pad(lead, ((0, 0), (0, LEADING - lead.shape[1])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(list(vectors), pa.list_(pa.float64())),
                     pa.array(list(lead), pa.list_(pa.float64()))], ["node", "copies", "vector", "lead"])

    return place


def _near(epsilon: float) -> Column:
    """Whether the bounds of the intervals a and b leave room for a link."""
    return F.expr(f"""a.sizes.low <= b.sizes.high and b.sizes.low <= a.sizes.high and aggregate(
        zip_with(zip_with(a.low, b.high, (x, y) -> x - y), zip_with(b.low, a.high, (x, y) -> x - y),
                 (x, y) -> greatest(x, y, 0D)), 0D, (sum, x) -> sum + x * x) <= {epsilon * epsilon + MARGIN}D""")


def _bounds(rows: DataFrame, low: str, high: str, least: str, most: str) -> DataFrame:
    """The bounds of each interval."""
    every = range(LEADING)
    return rows.groupBy("interval").agg(
        F.array(*(F.min(F.col(low)[i]) for i in every)).alias("low"),
        F.array(*(F.max(F.col(high)[i]) for i in every)).alias("high"),
        F.struct(F.min(least).alias("low"), F.max(most).alias("high")).alias("sizes"))


def _near_blocks(placed: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (a <= b) that may hold links, by joining intervals from the whole sequence down."""
    size = F.size("vector")
    levels = [save_table(_bounds(placed.select(F.col("block").alias("interval"), "lead", size.alias("size")),
                                 "lead", "lead", "size", "size"), "bounds")]
    last = levels[0].agg(F.max("interval")).first()[0] or 0
    while last:
        last //= FAN
        levels.append(save_table(_bounds(
            levels[-1].withColumn("interval", F.floor(F.col("interval") / FAN)), "low", "high", "sizes.low", "sizes.high"), "bounds"))
    pairs = levels.pop().select(F.col("interval").alias("first"), F.col("interval").alias("second"))
    while levels:
        parts = levels.pop().select(F.floor(F.col("interval") / FAN).alias("whole"), F.struct("*").alias("part"))
        pairs = save_table(
            pairs.join(parts.select(F.col("whole").alias("first"), F.col("part").alias("a")), "first")
            .join(parts.select(F.col("whole").alias("second"), F.col("part").alias("b")), "second")
            .where(F.expr("a.interval <= b.interval") & _near(epsilon))
            .select(F.col("a.interval").alias("first"), F.col("b.interval").alias("second")), "near")
    return pairs


class _Joined:
    """Links between the vectors of two blocks, or within one."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, cosine: float) -> None:
        self.copies, self.cosine = copies, cosine
        self.links = np.zeros(len(nodes), np.int64)
        self.group = np.arange(len(nodes))
        self.held: list[tuple[int, int]] = []

    def compare(self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Link two pieces, or one with itself, and note the links that connect what was apart."""
        linked = vectors[left] @ vectors[right].T >= self.cosine
        if left[0] == right[0]:
            np.fill_diagonal(linked, False)
        else:
            self.links[right] += self.copies[left] @ linked
        self.links[left] += linked @ self.copies[right]
        while linked.any():
            linked &= self.group[left][:, None] != self.group[right]
            a, b = divmod(int(linked.argmax()), len(right))
            if linked[a, b]:
                self.held.append((int(left[a]), int(right[b])))
                self.group[self.group == self.group[right[b]]] = self.group[left[a]]

    def join(self, vectors: np.ndarray, lead: np.ndarray, left: np.ndarray, right: np.ndarray, epsilon: float) -> None:
        """Join two intervals of the sequence recursively."""
        if not len(left) or not len(right):
            return
        a, b = lead[left], lead[right]
        gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
        if gap @ gap > epsilon * epsilon + MARGIN:
            return
        if max(len(left), len(right)) <= PIECE_ROWS:
            self.compare(vectors, left, right)
            return
        halves = [(x[:len(x) // 2], x[len(x) // 2:]) if len(x) > PIECE_ROWS else (x,) for x in (left, right)]
        for i, x in enumerate(halves[0]):
            for j, y in enumerate(halves[1]):
                if left[0] != right[0] or i <= j:
                    self.join(vectors, lead, x, y, epsilon)


def _join_blocks(cosine: float, epsilon: float):
    def join(rows: pa.Table) -> pa.Table:
        nodes, lead = rows["node"].to_numpy(), matrix(rows["lead"])
        # Rows of a block are joined in the order of the sequence.
        order = np.lexsort((nodes, *np.floor(lead / epsilon).T[::-1]))
        leads, follows = (rows["block"].to_numpy() == rows[name].to_numpy() for name in ("first", "second"))
        found = _Joined(nodes, rows["copies"].to_numpy(), cosine)
        for size, own in by_length(rows["vector"]).items():
            vectors = np.zeros((len(rows), size))
            vectors[own] = matrix(rows["vector"].combine_chunks().take(pa.array(own)))
            own = order[np.isin(order, own)]
            found.join(vectors, lead, own[leads[own]], own[follows[own]], epsilon)
        held = np.array(found.held, np.int64).reshape(-1, 2)
        linked = np.flatnonzero(found.links)
        return pa.table({
            "u": pa.array(np.concatenate([nodes[held[:, 0]], nodes[linked]])),
            "v": pa.concat_arrays([pa.array(nodes[held[:, 1]]), pa.nulls(len(linked), pa.int64())]),
            "links": pa.concat_arrays([pa.nulls(len(held), pa.int64()), pa.array(found.links[linked])])})

    return join


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """The near-duplicate class of every vector: those that links of at least ``cosine`` connect.

    Returns one row per input row: the id column, n_links (other rows whose
    vectors it is linked with directly), component_id (the least id reachable
    over links, itself included) and kept (whether that is its own id).
    Vectors that are null, zero or hold null or non-finite components link with
    nothing, as do vectors of different numbers of components.  A row without
    an id takes no part; its component_id and kept are null.  Rows that repeat an
    id share their component, and their links with other ids are added up.
    Other columns of the input are ignored.
    """
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) + MARGIN
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), sound_vector(vector_column).alias("vector"))
    nodes = save_table(rows.where("id is not null and vector is not null").groupBy("vector")
                       .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")

    size = nodes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    axes = np.zeros((0, LEADING))
    if size:
        sample = nodes.where(F.size("vector") == size["size"]).orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS)
        axes = _principal(unit(np.array([x["vector"] for x in sample.select("vector").collect()])))
    places = nodes.select("node", "copies", "vector").mapInArrow(_place(axes), _NODE)
    cell = F.transform("lead", lambda x: F.floor(x / epsilon))
    number = F.monotonically_increasing_id()
    ordered = (places.repartitionByRange(F.size("vector"), cell, "node").sortWithinPartitions(F.size("vector"), cell, "node")
               .withColumn("task", F.shiftright(number, 33)).withColumn("place", number.bitwiseAND((1 << 33) - 1)))
    ordered = save_table(ordered, "ordered")
    # Blocks are cut from the whole sequence, however many tasks sorted it; this table has a row for each task.
    tasks = ordered.groupBy("task").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = tasks.select("task", F.coalesce(before, F.lit(0)).alias("start"))
    placed = save_table(ordered.join(starts, "task").withColumn(
        "block", F.floor((F.col("start") + F.col("place")) / BLOCK_ROWS)).drop("task", "place", "start"), "placed")

    pairs = _near_blocks(placed, epsilon)
    both = pairs.withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    found = save_table(both.join(placed, "block").groupBy("first", "second")
                       .applyInArrow(_join_blocks(cosine, epsilon), "u long, v long, links long"), "links")

    links = found.where("v is null").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    apart = found.where("v is not null").select("u", "v")
    classes = (nodes.join(links, "node", "left").join(components(apart), "node", "left")
               .select("vector", F.coalesce("component", "node").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = F.col("id").isNotNull()
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(id_column), F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(known, F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
