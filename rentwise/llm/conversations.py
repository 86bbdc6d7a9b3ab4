"""Repair of conversations at the least cost, by dynamic programming over runs.

A conversation should read: at most one system turn, then user and assistant in
turns, ending with an assistant.  Rows are kept, given another role or deleted,
and empty turns are inserted.

Each row becomes one symbol for its role and fault.  Four states say what a
repaired conversation ends with so far, so a symbol is a small matrix of costs
between states.  Equal neighbouring symbols form a run, which its matrix passes
in one go by powers of two that are kept.  One pass, from the end, finds the
costs still to come; another follows the cheapest choices from the start.

Both passes read one letter for each row, in pieces of a fixed size, and hold no more
than the four costs between pieces.  Texts stay where they are, so a conversation of
any length fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import save_table

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 3, 3, 4, 3
#: The white space that makes no text, and how whole texts end.
BLANKS = " \t\n\x0b\x0c\r"
STOPS = [".", "!", "?"]
#: Rows of one piece of a conversation, as a power of two.
PIECE_BITS = 16

#: What a repaired conversation ends with: nothing yet, system, user or assistant.  Each role leads to its own state.
ROLES = "-sua"
#: The roles that may follow, in each state.
_NEXT = ("su", "u", "a", "u")
_INSERTED = (2, 2, 3, 2)
_FREE = 1 << 60
#: Costs from each state to the end once no row is left.
_END = (0, 2 * INSERT, INSERT, 0)

# The symbol of a row: first letter of its role ("-" for others), then its fault.
FINE, TRUNCATED, LOST = "012"


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row: step, cost and the state it leads to, steps in the order of the audit's letters."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault != LOST:
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        if role in _NEXT[state]:
            yield "K", extra, ROLES.index(role)
        after = _INSERTED[state]
        yield ROLES[after].upper(), extra + REROLE, after


def _product(left: tuple, right: tuple) -> tuple:
    """The least costs over both matrices."""
    return tuple(tuple(min(row[k] + right[k][j] for k in range(4)) for j in range(4)) for row in left)


@lru_cache(maxsize=None)
def _power(symbol: str, doublings: int) -> tuple:
    """Costs between states over 2^doublings rows of one symbol."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return _product(half, half)
    costs = [[_FREE] * 4 for _ in range(4)]
    for start in range(4):
        state, paid = start, 0
        for _ in range(3):
            for _, cost, after in _choices(symbol, state):
                costs[start][after] = min(costs[start][after], paid + cost)
            state, paid = _INSERTED[state], paid + INSERT
    return tuple(map(tuple, costs))


def _before(symbol: str, rows: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end before a run, from those after it."""
    for doublings in range(rows.bit_length()):
        if rows >> doublings & 1:
            after = tuple(min(map(sum, zip(row, after, strict=True))) for row in _power(symbol, doublings))
    return after


def _runs(symbols: str) -> list[tuple[str, int]]:
    pairs = map("".join, zip(symbols[::2], symbols[1::2], strict=True))
    return [(symbol, sum(1 for _ in rows)) for symbol, rows in groupby(pairs)]


@lru_cache(maxsize=100_000)
def _costs_before(symbols: str, after: tuple[int, ...]) -> tuple[int, ...]:
    for symbol, rows in reversed(_runs(symbols)):
        after = _before(symbol, rows, after)
    return after


@lru_cache(maxsize=100_000)
def _unroll(symbols: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest steps for each row, the first by their audit letters, and the state they lead to."""
    runs, ends = _runs(symbols), [after]
    for symbol, rows in reversed(runs):
        ends.append(_before(symbol, rows, ends[-1]))
    steps = []
    for (symbol, rows), end in zip(runs, ends[-2::-1], strict=True):
        costs = [end]
        for _ in range(rows):
            costs.append(_before(symbol, 1, costs[-1]))
        for place in range(rows, 0, -1):
            now, then, own = costs[place], costs[place - 1], ""
            while True:
                fits = {step: to for step, cost, to in _choices(symbol, state) if cost + then[to] == now[state]}
                if "D" not in fits and INSERT + now[_INSERTED[state]] == now[state]:
                    state = _INSERTED[state]
                    own += ROLES[state]
                    continue
                step, state = next(iter(fits.items()))
                steps.append(own + step)
                break
    while last and _END[state]:
        state = _INSERTED[state]
        steps[-1] += ROLES[state]
    return steps, state


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces come last first.  Adds the costs after each piece, those before it, and whether it is the last."""
    held, costs = object(), _END
    for batch in batches:
        after, cost, last = [], [], []
        for conversation, symbols in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            last.append(conversation != held)
            held, costs = conversation, _END if last[-1] else costs
            after.append([x - min(costs) for x in costs])
            low = min(costs)
            costs = tuple(low + x for x in _costs_before(symbols, tuple(after[-1])))
            cost.append(costs[0])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(after, pa.list_(pa.int64())), pa.array(cost, pa.int64()), pa.array(last, pa.bool_())],
            [*batch.schema.names, "after", "cost", "last"])


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces come in order.  Gives the steps for each row, and the pairs of neighbours whose roles don't fit."""
    held, state, role = object(), 0, ""
    for batch in batches:
        steps, illegal = [], []
        columns = (batch.column(x).to_pylist() for x in ("conv_id", "symbols", "after", "last"))
        for conversation, symbols, after, last in zip(*columns, strict=True):
            if conversation != held:
                held, state, role = conversation, 0, ""
            own, state = _unroll(symbols, tuple(after), state, last)
            steps.append(own)
            roles = role + symbols[::2]
            illegal.append(sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:], strict=False)))
            role = roles[-1]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("conv_id", "piece", "start", "cost")), pa.array(steps, pa.list_(pa.string())),
             pa.array(illegal, pa.int64())], ["conv_id", "piece", "start", "cost", "steps", "illegal"])


def _in_order(pieces: DataFrame, function: Callable, schema: str, descending: bool = False) -> DataFrame:
    order = F.desc("piece") if descending else F.asc("piece")
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(function, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Rows are taken by turn, nulls first, equal turns in a fixed order.  A row's
    first fault counts: blank, duplicate (role and text stand in an earlier
    row of the conversation) or truncated (doesn't end with . ! or ?).  Blank
    and duplicate rows go.  Null roles and texts count as empty, rows without a
    conv_id as one conversation; other columns are ignored.

    Returns two tables.  The repaired turns: conv_id, place and step (their
    order), role, text.  And a report with one row for each conversation: gaps
    (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost
    and audit, the cheapest edits in order: Keep, Rerole, Delete or Insert.  Of
    equally cheap ones the first in ASCII order is taken.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    # Equal keys: the same role and text in the same conversation.
    parts = F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role").cast("string"), F.concat("role", "text")
    rows = rows.withColumn("key", F.sha2(F.concat_ws(":", *parts), 256))
    order = "conv_id", F.col("turn").asc_nulls_first(), "key"
    ended = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(ended == "", "blank").when(~F.substring(ended, -1, 1).isin(STOPS), "truncated"))
    rows = save_table(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .select("*", fault.alias("fault"), F.monotonically_increasing_id().alias("place")), "turns")

    first = (rows.where(F.coalesce("fault", F.lit("")) != "blank").groupBy("key")
             .agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("key", "first"))
    marked = rows.select("conv_id", "turn", "role", "fault", "place", "key").join(first, "key", "left").withColumn(
        "fault", F.when(F.col("place") > F.col("first"), "duplicate").otherwise(F.col("fault")))
    letter = F.substring("role", 1, 1)
    symbol = F.concat(F.when(letter.isin(*"sua"), letter).otherwise("-"),
                      F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(LOST))
    marked = save_table(marked.select("conv_id", "turn", "fault", "place", symbol.alias("symbol")), "symbols")

    in_piece = F.sort_array(F.collect_list(F.struct("place", "symbol")))
    pieces = marked.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_join(in_piece["symbol"], "").alias("symbols"), F.min("place").alias("start"))
    schema = f"conv_id {kind}, piece long, symbols string, start long, after array<long>, cost long, last boolean"
    ahead = _in_order(pieces, _backward, schema, descending=True)
    steps = save_table(_in_order(
        ahead, _forward, f"conv_id {kind}, piece long, start long, cost long, steps array<string>, illegal long"), "steps")

    each = steps.select("start", F.posexplode("steps").alias("row", "steps")).select(
        (F.col("start") + F.col("row")).alias("place"), F.filter(F.split("steps", ""), lambda x: ~x.isin("", "D")).alias("steps"))
    made = {"u": "user", "a": "assistant"}
    name = F.col("role")
    for short, whole in made.items():
        name = F.when(F.lower("done") == short, whole).otherwise(name)
    repaired = (rows.select("conv_id", "place", "role", "text").join(each, "place")
                .select("conv_id", "place", "role", "text", F.posexplode("steps").alias("step", "done"))
                .select("conv_id", "place", "step", name.alias("role"),
                        F.when(F.col("done").isin(*made), "").otherwise(F.col("text")).alias("text")))

    letters = F.translate(F.array_join("steps", ""), "uaUA", "IIRR")
    audits = steps.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.min_by("cost", "piece").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", letters.alias("letters"))))["letters"], "").alias("audit"))
    faults = marked.groupBy("conv_id").agg(
        F.coalesce((F.max("turn").cast("decimal(38,0)") - F.min("turn") + 1 - F.countDistinct("turn")).cast("long"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce("fault", F.lit("")) == x).alias(x) for x in ("blank", "duplicate", "truncated")))
    report = faults.join(audits, faults["conv_id"].eqNullSafe(audits["conv_id"])).select(
        faults["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return repaired, report


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: conv_id, repaired_sha256.

    The lines pass by one after the other, so no conversation has to fit in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sha, kind = None, None, None

        def done(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], kind), pa.array([x for _, x in found], pa.string())],
                                              ["conv_id", "repaired_sha256"])

        for batch in batches:
            found, kind = [], batch.schema.field(0).type
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if sha and held == conversation:
                    sha.update(b"\n" + line.encode())
                    continue
                if sha:
                    found.append((held, sha.hexdigest()))
                held, sha = conversation, hashlib.sha256(line.encode())
            yield done(found)
        if sha:
            yield done([(held, sha.hexdigest())])

    lines = (repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line"))
    return lines.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
