"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each document becomes the set of its distinct five-word shingles and a
   signature of 128 MinHash bytes.  Documents with equal sets are one class
   from here on, so exact copies cost one row, however many there are.
2. The forest holds the signatures in sixteen sorted orders, each beginning at
   another byte.  In each order, neighbours whose signatures share a prefix
   form a region.  A region is compared at once if it is small.  A crowded one
   is split at the next byte, as deep as it takes, and what that keeps apart
   meets in further orders of its own, by other bytes.  Pairs whose signatures
   agree enough are links of a loose graph.
3. The components of the loose graph hold every similar pair together.  Each is
   read again with its full texts and searched exactly: only pairs whose
   shingle sets have the asked Jaccard similarity link.  A component larger
   than one task should hold is cut into blocks, and each pair of blocks is
   searched, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.bitmaps import holds, slot_bitmap
from rentwise.llm.graph import components
from rentwise.llm.words import mix, shingle_sets
from rentwise.workspace import save_table

SIGNATURE = 128
TREES = 16
#: Bytes that neighbours of one order share at least: the least depth of a region.
MIN_DEPTH = 3
#: Signatures compared with each other at once; a larger region is split deeper.
REGION_ROWS = 2048
#: Signatures of a crowded region that one task holds; beyond them, one member stands for each group found.
CROWD_ROWS = 65_536
#: Further orders of a crowded region, and the bytes that neighbours share in each.
CROWD_ORDERS = 16
CROWD_DEPTH = 6
#: Documents and shingles of a loose component that one task searches.
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 4_000_000

#: Bits of the filter that keeps other documents' texts out of the exact search.
FILTER_BITS = 1 << 27

_FACTORS = np.random.default_rng(3).integers(0, 2**31, (2, SIGNATURE), np.uint32) * np.uint32(2) + np.uint32(1)


def _signature(shingles: np.ndarray) -> bytes:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 2048):
        part = values[start:start + 2048, None] * _FACTORS[0] + _FACTORS[1]
        np.minimum(least, part.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if len(shingles):
                sums = int(mix(shingles).sum()), int(mix(shingles ^ np.uint64(0x5DEECE66D)).sum())
                digests.append(b"".join(x.to_bytes(8, "big") for x in (*sums, len(shingles))))
                signatures.append(_signature(shingles))
            else:
                digests.append(None)
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.binary())], ["id", "n_shingles", "digest", "signature"])


def _agreeing(similarity: float) -> int:
    """Bytes of two signatures that agree in all but about one of a million pairs at ``similarity``."""
    spread = (SIGNATURE * similarity * (1 - similarity)) ** 0.5
    return max(1, int(SIGNATURE * similarity - 4.9 * spread))


def _spread(signatures: np.ndarray, least: int, links: list[tuple[int, int]], rows: np.ndarray) -> list[int]:
    """Link ``rows`` into groups of agreeing signatures; returns one row of each group.

    A group grows from each of its members over the rows that no group holds
    yet, so all agreeing rows end in one group with one link for each row.
    """
    leaders = []
    while len(rows):
        leaders.append(int(rows[0]))
        queue, rows = [int(rows[0])], rows[1:]
        while queue and len(rows):
            at = queue.pop()
            near = np.count_nonzero(signatures[rows] == signatures[at], axis=1) >= least
            found = rows[near].tolist()
            links.extend((at, x) for x in found)
            queue.extend(found)
            rows = rows[~near]
    return leaders


def _region(signatures: np.ndarray, least: int, links: list, rows: np.ndarray, depth: int) -> list[int]:
    """Link the rows of one region, splitting it deeper while it is crowded."""
    if len(rows) <= REGION_ROWS or depth == SIGNATURE:
        return [x for start in range(0, len(rows), REGION_ROWS)
                for x in _spread(signatures, least, links, rows[start:start + REGION_ROWS])]
    cuts = np.flatnonzero(np.diff(signatures[rows, depth])) + 1
    leaders = [x for part in np.split(rows, cuts) for x in _region(signatures, least, links, part, depth + 1)]
    if len(leaders) < len(rows):
        return _region(signatures, least, links, np.array(leaders), SIGNATURE)
    return leaders


def _crowd(signatures: np.ndarray, least: int, links: list[tuple[int, int]], rows: np.ndarray) -> list[int]:
    """Link the rows of a crowded region; returns one row of each group."""
    top = {int(x): int(x) for x in rows}

    def find(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    def join(found: list[tuple[int, int]]) -> None:
        for a, b in found:
            a, b = find(a), find(b)
            if a != b:
                top[b] = a
                links.append((a, b))

    found: list[tuple[int, int]] = []
    _region(signatures, least, found, rows, MIN_DEPTH)
    join(found)
    random = np.random.default_rng(13)
    for _ in range(CROWD_ORDERS):
        groups = np.array([find(x) for x in rows.tolist()])
        if (groups == groups[0]).all():
            break
        places = random.choice(SIGNATURE, CROWD_DEPTH, replace=False)
        shared = np.pad(signatures[rows][:, places], ((0, 0), (0, 8 - CROWD_DEPTH))).copy().view(np.uint64)[:, 0]
        order = np.argsort(shared, kind="stable")
        cuts = np.flatnonzero(np.diff(shared[order])) + 1
        begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
        # Neighbours that are one group already have nothing to add.
        mixed = np.maximum.reduceat(groups[order], begins) != np.minimum.reduceat(groups[order], begins)
        for a, b in zip(begins[mixed].tolist(), ends[mixed].tolist(), strict=True):
            found = []
            _region(signatures, least, found, rows[order[a:b]], MIN_DEPTH)
            join(found)
    return sorted({find(x) for x in rows.tolist()})


def _forest_links(least: int):
    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_ids, held = np.zeros(0, np.int64), np.zeros((0, SIGNATURE + 1), np.uint8)

        def linked(ids, keys, closed):
            """Links of the closed regions, and the rows to carry into the next batch."""
            pairs: list[tuple[int, int]] = []
            starts = np.flatnonzero((keys[1:, :MIN_DEPTH + 1] != keys[:-1, :MIN_DEPTH + 1]).any(axis=1)) + 1
            bounds = [0, *starts.tolist(), len(keys)]
            keep = np.zeros(0, np.int64)
            agree = np.count_nonzero(keys[1:, 1:] == keys[:-1, 1:], axis=1) >= least
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                last = b == len(keys) and not closed
                if last and b - a <= CROWD_ROWS:
                    keep = np.arange(a, b)
                elif b - a > 1 and agree[a:b - 1].all():
                    pairs.extend(zip(range(a, b - 1), range(a + 1, b), strict=True))
                    keep = np.array([a]) if last else keep
                elif b - a > 1:
                    find = _crowd if b - a > REGION_ROWS else _spread
                    leaders = find(keys[:, 1:], least, pairs, np.arange(a, b))
                    keep = np.array(leaders) if last else keep
            found = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["u", "v"]), keep

        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, SIGNATURE + 1)
            held_ids, held = np.concatenate([held_ids, ids]), np.concatenate([held, keys])
            out, keep = linked(held_ids, held, False)
            yield out
            held_ids, held = held_ids[keep], held[keep]
        if len(held_ids) > 1:
            yield linked(held_ids, held, True)[0]

    return links_of


def _exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked to, directly or through others."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    label = np.arange(n)
    if n == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        label[1] = int(100 * shared < percent * (sizes.sum() - shared))
        return label
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)[np.argsort(tokens, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=len(values)))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    free = np.ones(n, bool)
    for root in range(n):
        if not free[root]:
            continue
        free[root] = False
        queue = [root]
        while queue and free.any():
            at = queue.pop()
            own = tokens[first[at]:first[at + 1]]
            own = own[bounds[own + 1] - bounds[own] > 1]
            if not len(own):
                continue
            shared = np.bincount(np.concatenate([owner[bounds[t]:bounds[t + 1]] for t in own.tolist()]), minlength=n)
            near = np.flatnonzero(free & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            label[near] = root
            free[near] = False
            queue.extend(near.tolist())
    return label


def _exact_links(percent: int):
    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by their group: group, id, text."""
        group, ids, sets = None, [], []

        def linked():
            roots = _exact_groups(sets, percent) if len(sets) > 1 else []
            rows = [(ids[i], ids[r]) for i, r in enumerate(roots) if i != r]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in rows], pa.int64()) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            keys, members = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for key, member, shingles in zip(keys, members, shingle_sets(batch.column(2)), strict=True):
                if key != group:
                    if len(ids) > 1:
                        yield linked()
                    group, ids, sets = key, [], []
                ids.append(member)
                sets.append(shingles)
        if len(ids) > 1:
            yield linked()

    return links_of


def _texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` (id, text) whose ids are nodes of ``members``, and few others.

    The nodes set bits of a bitmap of fixed size, so what is gathered and
    broadcast stays at 16 MB for any corpus.
    """
    slot = F.pmod(F.xxhash64(F.col("node").cast("long")), F.lit(FILTER_BITS))
    bitmap = slot_bitmap(members.select(slot.alias("slot")), FILTER_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(holds(shared.value, batch.column(2).to_numpy()))).select([0, 1])

    return (texts.where("id is not null").withColumnRenamed("id", "node").withColumn("slot", slot)
            .mapInArrow(wanted, "node long, text string"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75) -> DataFrame:
    """The near-duplicate class of every document.

    Two documents link if 100 * |A and B| >= ``percent`` * |A or B| for their
    shingle sets.  Returns one row per input row: the id column, n_shingles
    (size of its set), component_id (the least id reachable over links, itself
    included) and kept (whether that is its own id).  A null, empty or wordless
    text has no shingles and is its own class.  A row without an id takes no
    part in links; its component_id and kept are null.  Rows that repeat an id
    share what any of them is linked with.  Other columns of the input are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = save_table(texts.mapInArrow(
        _sketch, "id long, n_shingles long, digest binary, signature binary"), "sketches")
    classes = save_table(
        sketches.where("digest is not null and id is not null").groupBy("digest")
        .agg(F.min("id").alias("node"), F.first("signature").alias("signature")), "classes")

    order = F.expr(f"explode(sequence(0, {TREES - 1}))")
    start = F.col("tree") * (SIGNATURE // TREES)
    rotated = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")),
                       F.expr(f"substring(signature, tree * {SIGNATURE // TREES} + 1, {SIGNATURE})"),
                       F.substring("signature", F.lit(1), start))
    forest = (classes.select("node", "signature", order.alias("tree")).select("node", rotated.alias("key"))
              .repartitionByRange("key", "node").sortWithinPartitions("key", "node"))
    loose = components(forest.mapInArrow(_forest_links(_agreeing(percent / 100)), "u long, v long"))

    # The shingles of a class are those of its least document.
    sizes = sketches.select(F.col("id").alias("node"), "n_shingles")
    members = save_table(loose.join(sizes, "node"), "members")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = (members.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    grouped = (placed.select("node", F.concat_ws(
        "-", "component", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
        .join(_texts_of(texts, members), "node")
        .select("block", "node", "text").repartition("block").sortWithinPartitions("block", "node"))
    classes_of = components(grouped.mapInArrow(_exact_links(percent), "u long, v long"))

    merged = classes.join(classes_of, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (sketches.join(merged, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
