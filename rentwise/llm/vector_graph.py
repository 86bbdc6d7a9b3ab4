"""Approximate nearest neighbours by inner product over sharded, pruned graphs.

Vectors of like length go to one graph, and those of a large group of that kind
are dealt to several by a hash.  Each directed graph grows in
batches: a greedy search proposes neighbours for the new vectors, and pruning
keeps an edge only if no kept neighbour is clearly nearer to its end, so edges
point in diverse directions.  Queries search every graph with a
beam, and the best of all graphs are merged.

While a graph is built, largest inner product becomes least distance by one more
coordinate, which brings the vectors to the same length.  That coordinate stays
small, since the vectors of a graph are of like length; otherwise it would hide
how near the vectors themselves are.  Queries rank by the inner product itself.
Equal vectors are one node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.vectors import matrix, sound_vector
from rentwise.workspace import save_table

#: Nodes of one graph, and queries that search it at once.
SHARD_NODES = 16_384
QUERY_BLOCK = 32_768
#: Lengths of vectors in one graph differ by this factor at most.
LENGTHS = 1.2
#: The longest vectors of a graph, where searches start too.
LONGEST = 48
#: Edges kept for each node, and how far they may grow before they are pruned again.
DEGREE = 24
SLACK = 48
#: Nodes held by a search while building and while answering queries.
BUILD_BEAM = 48
SEARCH_BEAM = 160
#: An edge goes if a kept neighbour is nearer to its end by this factor (of squared distance).
RELAXED = 1.4
#: Nodes expanded in one step of a search, and searches run side by side.
STEP = 4
SIDE_BY_SIDE = 512


def _search(points: np.ndarray, edges: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int,
            norms: np.ndarray) -> np.ndarray:
    """The nearest nodes that a beam search finds for each query, nearest first; -1 where there are fewer.

    ``norms`` are the squared lengths of the points, or zeros to search by inner product.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    seen[:, start] = True
    held = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    first = np.broadcast_to(start, (len(queries), len(start)))
    held[:, :len(start)] = first
    far[:, :len(start)] = norms[first] - 2 * queries @ points[start].T
    fresh = held >= 0
    while True:
        open_far = np.where(fresh, far, np.inf)
        at = np.argpartition(open_far, STEP, axis=1)[:, :STEP]
        usable = open_far[rows, at] < np.inf
        active = usable.any(axis=1)
        if not active.any():
            break
        fresh[rows, at] = False
        live = np.flatnonzero(active)
        near = np.where(usable[live][:, :, None], edges[held[live[:, None], at[live]]], -1).reshape(len(live), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        distance = norms[near] - 2 * np.einsum("qd,qnd->qn", queries[live], points[near])
        distance[near < 0] = np.inf
        nodes = np.concatenate([held[live], near], axis=1)
        distance = np.concatenate([far[live], distance], axis=1)
        state = np.concatenate([fresh[live], near >= 0], axis=1)
        best = np.argpartition(distance, beam - 1, axis=1)[:, :beam]
        own = np.arange(len(live))[:, None]
        held[live], far[live], fresh[live] = nodes[own, best], distance[own, best], state[own, best]
    order = np.argsort(far, axis=1)
    return np.where(far[rows, order] < np.inf, held[rows, order], -1)


def _prune(points: np.ndarray, nodes: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """Of the nodes offered to each node (-1: none), those that keep an edge."""
    rows = np.arange(len(nodes))
    ends = points[offered]
    distance = np.square(ends - points[nodes][:, None]).sum(axis=2)
    distance[(offered < 0) | (offered == nodes[:, None])] = np.inf
    kept = np.full((len(nodes), SLACK), -1)
    for place in range(DEGREE):
        nearest = distance.argmin(axis=1)
        found = distance[rows, nearest] < np.inf
        if not found.any():
            break
        kept[found, place] = offered[rows, nearest][found]
        between = np.square(ends - ends[rows, nearest][:, None]).sum(axis=2)
        distance[RELAXED * between <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every node (-1: none) and the nodes where searches start."""
    count = len(points)
    norms = np.einsum("nd,nd->n", points, points)
    order = np.random.default_rng(5).permutation(count)
    edges = np.full((count, SLACK), -1)
    start = order[:min(count, 16)]
    done = len(start)
    edges[start, :done] = start
    while done < count:
        new = order[done:done + min(max(done, 16), SIDE_BY_SIDE)]
        done += len(new)
        edges[new] = _prune(points, new, _search(points, edges, start, points[new], BUILD_BEAM, norms))
        # Every new edge is offered to its end as an edge back.
        source, target = np.repeat(new, SLACK), edges[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        ends, first, sizes = np.unique(target[by_target], return_index=True, return_counts=True)
        offered = np.full((len(ends), sizes.max()), -1)
        offered[np.repeat(np.arange(len(ends)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source[by_target]
        joined = np.concatenate([edges[ends], offered], axis=1)
        joined = np.take_along_axis(joined, np.argsort(joined < 0, axis=1, kind="stable"), axis=1)
        full = (joined >= 0).sum(axis=1) > SLACK
        edges[ends[~full]] = joined[~full, :SLACK]
        for part in np.array_split(np.flatnonzero(full), 1 + int(full.sum()) // SIDE_BY_SIDE):
            if len(part):
                edges[ends[part]] = _prune(points, ends[part], joined[part])
    return edges, start


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors of a graph, or queries, brought into the range of single precision together."""
    return vectors / max(np.abs(vectors).max(), np.finfo(float).tiny)


def _build(shard: pa.Table) -> pa.Table:
    vectors = _scaled(matrix(shard["vector"]))
    lengths = np.square(vectors).sum(axis=1)
    by_length = np.argsort(-lengths, kind="stable")
    rest = np.sqrt(lengths.max() - lengths)
    edges, start = build_graph(np.column_stack([vectors, rest]).astype(np.float32))
    entry = np.isin(np.arange(len(vectors)), np.concatenate([start, by_length[:LONGEST]]))
    links = pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))
    return pa.table({"shard": shard["shard"], "node": np.arange(len(vectors), dtype=np.int32), "ids": shard["ids"],
                     "vector": shard["vector"], "edges": links, "entry": entry})


def _answer(neighbours: int):
    def answer(graph: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(graph) and len(asked):
            place = np.argsort(graph["node"].to_numpy())
            graph = graph.take(pa.array(place))
            vectors, edges = matrix(graph["vector"]), matrix(graph["edges"])
            points = _scaled(vectors).astype(np.float32)
            start, ids = np.flatnonzero(graph["entry"].to_numpy()), graph["ids"].to_pylist()
            queries, numbers = matrix(asked["vector"]), asked["query_id"].to_pylist()
            flat, level = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32), np.zeros(len(points), np.float32)
            beam = max(SEARCH_BEAM, 2 * neighbours, len(start))
            for first in range(0, len(queries), SIDE_BY_SIDE):
                part = slice(first, first + SIDE_BY_SIDE)
                nodes = _search(points, edges, start, flat[part], beam, level)
                scores = np.einsum("qd,qnd->qn", queries[part], vectors[nodes])
                for own, row, values in zip(numbers[part], nodes.tolist(), scores.tolist(), strict=True):
                    best = sorted((-score, x) for node, score in zip(row, values, strict=True) if node >= 0
                                  for x in ids[node] if x != own)
                    found.extend((own, x, -score) for score, x in best[:neighbours])
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return answer


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The nearest vectors of each query by inner product, other than itself.

    Returns query_id, rank (from 1, nearest first, ties to the smaller id),
    vec_id and score, the inner product in double precision.  A query has fewer
    rows only if there are fewer other vectors.  Vectors that are null, zero,
    of another length than most, or hold null or non-finite components
    take no part, nor do rows without an id.  Rows that repeat an id are found
    separately, and a query never finds its own id.  Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("id"), sound_vector(vector_column).alias("vector")).where(
            "id is not null and vector is not null")

    # Of equal vectors only the first ids can be among the nearest.
    same = Window.partitionBy("vector").orderBy("id")
    nodes = save_table(usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= neighbours + 1)
                       .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    sizes = nodes.groupBy(F.size("vector").alias("size")).agg(F.sum(F.size("ids")).alias("rows"))
    size = (sizes.orderBy(F.desc("rows"), "size").first() or [0])[0]

    most = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate(F.transform("vector", lambda x: (x / F.col("most")) * (x / F.col("most"))), F.lit(0.0), lambda a, x: a + x)
    banded = nodes.where(F.size("vector") == size).withColumn("most", most).withColumn(
        "band", F.round((F.log("most") + F.log(squares) / 2) / math.log(LENGTHS)).cast("long")).drop("most")
    shards = banded.groupBy("band").agg(F.ceil(F.count("*") / SHARD_NODES).alias("shards"))
    number = F.concat_ws("-", "band", F.pmod(F.xxhash64("vector"), F.col("shards")))
    index = save_table(
        banded.join(shards, "band").withColumn("shard", number).groupBy("shard")
        .applyInArrow(_build, "shard string, node int, ids array<long>, vector array<double>, edges array<int>, entry boolean"),
        "graphs")

    asked = save_table(usable(queries).where(F.size("vector") == size)
                       .select(F.col("id").alias("query_id"), "vector"), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    # Each block of queries meets each graph; a graph takes less room than the queries of a block.
    graphs = index.where("node = 0").select(F.col("shard").alias("graph"), block)
    found = (index.select("*", block).groupBy("shard", "block").cogroup(
        asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).join(graphs, "block")
        .select("query_id", "vector", "graph", "block").groupBy("graph", "block"))
        .applyInArrow(_answer(neighbours), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
