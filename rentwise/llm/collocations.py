"""Phrases whose words belong together, from counts of the longest windows.

Each word starts one window: itself and the up to three words that follow it
in its piece of text, padded where the piece ends.  Only these windows are
counted.  A phrase occurs as often as windows begin with it, so a ROLLUP over
the window's columns gives the counts of all shorter phrases.

A phrase is never more frequent than a shorter one in it.  First passes
therefore count phrases of two, three and four words by hash slots, each only
where the shorter ones are frequent enough, and windows are padded where they
would go on with one that is too rare.  That changes no count that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.bitmaps import holds, slot_bitmap
from rentwise.llm.words import mix, slices, span_hashes, utf8, word_bounds
from rentwise.workspace import save_table

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one that holds it is this frequent, in percent of its own count.
ABSORBED_PERCENT = 80
KEPT_PHRASES = 2000
SCORE_SCALE = 2_000_000
RANKED_PARTS = 200
UNKNOWN_LANGUAGE = "und"

#: Hash slots for words and phrases: 32 MB of bits.
SLOTS = 1 << 28
#: Bytes of text whose windows are counted together before they leave a task.  Counting
#: holds about 30 times as much, in every task at once.
SLICE_BYTES = 2_000_000

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_BREAKS
_INSIDE[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in order, each one's row, and whether the next word follows it in the same piece."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    inside = _INSIDE[data]
    starts, ends = word_bounds(inside, offsets)
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[inside]))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(_BREAKS[data], dtype=np.int32)
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (rows[1:] == rows[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1] - 1])
    return words.dictionary_encode(), rows, joined


def _hashes(names: pa.Array) -> np.ndarray:
    data, offsets = utf8(names)
    return span_hashes(data, offsets[:-1], offsets[1:])


def _slots(own: np.ndarray, languages: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The slots of the phrases of ``size`` words at ``starts``."""
    found = languages[starts] + np.uint64(size)
    for place in range(size):
        found = mix(found) + own[starts + place]
    return (mix(found) % np.uint64(SLOTS)).astype(np.int32)


def _starts(own: np.ndarray, languages: np.ndarray, joined: np.ndarray, bitmap: np.ndarray,
            longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Which words start a frequent phrase of 2, 3 ... ``longest`` words, and which may start one with a word more."""
    found, near = [], joined
    for size in range(2, longest + 1):
        near, at = near.copy(), np.flatnonzero(near)
        near[at] = holds(bitmap, _slots(own, languages, at, size))
        found.append(near)
        near = near & np.append(near[1:], False)
    return found, near


def _slices(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, longest: int) -> Iterator[tuple]:
    for batch in batches:
        for start, end in slices(batch.column(1), SLICE_BYTES):
            words, rows, joined = _words(batch.column(1).slice(start, end - start))
            names = batch.column(0).slice(start, end - start).dictionary_encode()
            codes = names.indices.to_numpy()[rows]
            languages, own = _hashes(names.dictionary)[codes], _hashes(words.dictionary)[words.indices.to_numpy()]
            yield words, names.dictionary, codes, languages, own, _starts(own, languages, joined, bitmap, longest)


def _count_slots(bitmap, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, languages, own, (_, starts) in _slices(batches, bitmap.value, size - 1):
            slots = _slots(own, languages, np.flatnonzero(starts), size)
            if size == 2:
                slots = np.concatenate([slots, _slots(own, languages, np.arange(len(own)), 1)])
            slots, counts = np.unique(slots, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts)], ["slot", "n"])

    return count


def _count_windows(bitmap):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names, codes, languages, hashes, (starts, _) in _slices(batches, bitmap.value, LONGEST):
            own = words.indices.to_numpy()
            frequent = holds(bitmap.value, _slots(hashes, languages, np.arange(len(own)), 1))
            columns = {"lang": codes, "w1": np.where(frequent, own, np.int32(-1))}
            for place, follows in enumerate(starts, 1):
                # The word that leads this one by ``place``, or the pad.
                column = np.full(len(own), -1, np.int32)
                column[follows] = own[np.flatnonzero(follows) + place]
                columns[_WORDS[place]] = column
            counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
            texts = words.dictionary.cast(pa.string())
            taken = [pc.fill_null(texts.take(pc.if_else(pc.less(x, 0), None, x)), "")
                     for x in (counted[name].combine_chunks() for name in _WORDS)]
            yield pa.RecordBatch.from_arrays(
                [names.take(counted["lang"].combine_chunks()).cast(pa.string()), *taken,
                 counted["count_all"].combine_chunks()], ["lang", *_WORDS, "n"])

    return count


def phrase_counts(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                  min_count: int = MIN_COUNT) -> DataFrame:
    """How often phrases of one to four words occur in each language: lang, size, phrase, n.

    Phrases under ``min_count`` are left out.  The row of size 0 holds the
    number of all words of the language.
    """
    texts = documents.select(F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    context = texts.sparkSession.sparkContext
    bitmap = context.broadcast(np.zeros(SLOTS // 8, np.uint8))
    for size in range(2, LONGEST + 1):
        found = texts.mapInArrow(_count_slots(bitmap, size), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
        bitmap = context.broadcast(bitmap.value | slot_bitmap(found.where(F.col("n") >= min_count), SLOTS))
    windows = texts.mapInArrow(_count_windows(bitmap), f"lang string, {', '.join(f'{x} string' for x in _WORDS)}, n long")
    rolled = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # The rolled-up columns are the set bits from the right; a pad is no word of a phrase.
    size = LONGEST - F.bit_count("rolled")
    last = F.element_at(F.array(F.lit("-"), *_WORDS), (size + 1).cast("int"))
    return (rolled.where((size >= 0) & (last != "") & ((size == 0) | (F.col("n") >= min_count)))
            .select("lang", size.cast("int").alias("size"), F.concat_ws(" ", *_WORDS).alias("phrase"), "n"))


def collocations(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                 min_count: int = MIN_COUNT, kept: int = KEPT_PHRASES) -> DataFrame:
    """The phrases of two to four words that hold together best, in each language.

    A-Z is lower-cased; ``. , ; : ! ?`` and line ends cut a text into pieces,
    spaces and tabs cut those into words.  A phrase with count a >=
    ``min_count`` is scored at the cut, after k words, where its parts (counts
    l and r) hold together least: floor(2000000 * a / (l + r)).  It goes if a
    longer phrase that holds it occurs at least 80% as often.

    Returns lang, rank (from 1; by score and count descending, then phrase in
    byte order), phrase, a, l, r, n (all words of the language) and score, at
    most ``kept`` rows for each language.  A null text counts as empty, a null
    language as ``und``; repeated rows count each time; other columns are
    ignored.  An empty table gives no rows.
    """
    counts = save_table(phrase_counts(documents, text_column, language_column, min_count), "phrases")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    longer = phrases.where("size > 2").select(
        "lang", "a", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"), "size")
    longer = longer.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1),
        lambda at: F.array_join(F.slice("words", at, F.col("length")), " "))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    free = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * ABSORBED_PERCENT))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = free.select("lang", "phrase", "a", "size", words.alias("words"), cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    parts = counts.where("size between 1 and 3")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr(
                f"cast({SCORE_SCALE} as decimal(7,0)) * cast(a as decimal(20,0)) div "
                "(cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A language's phrases are first ranked in parts, so that no task gets them all.
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    total = counts.where("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
