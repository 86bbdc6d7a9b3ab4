"""Language identification with a Bloom filter of language bitmasks.

The filter keeps one bitmask in each slot, a bit for each language.  Looking up
a character n-gram combines the masks of its slots with AND, which returns all
languages that hold the n-gram at once.  A document gets, for each language,
the number of its n-grams found there less those expected by false positives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.words import slices

UNDETERMINED = "und"
#: Labelled documents of each language that the filter learns from, on average.
SAMPLE_DOCUMENTS = 2000
#: Share of a language's sampled documents that must hold an n-gram for it to count as the language's.
COMMON_SHARE = 0.02
#: And that share must be this part of the n-gram's share in any other language, since
#: documents quote passages in other languages.
RELATIVE_SHARE = 0.25
SLOT_BITS = 20
HASHES = 3
MASK_BITS = 63


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is none."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if unicodedata.category(char := chr(point))[0] in "LM":
            table[point] = ord(char.lower()[0])
    return table


@lru_cache(maxsize=1)
def _marks() -> np.ndarray:
    """Whether each code point is a combining mark, which alone makes no letter."""
    return np.array([unicodedata.category(chr(x))[0] == "M" for x in range(0x110000)])


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Three-letter runs around every letter, word borders included, and each one's row."""
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[np.uint32(0)], _letters()[points], [np.uint32(0)]]).astype(np.uint64)
    rows = np.repeat(np.arange(len(texts)), [len(x) + 1 for x in texts])
    middle = np.flatnonzero(letters[1:-1])
    grams = letters[middle] | letters[middle + 1] << np.uint64(21) | letters[middle + 2] << np.uint64(42)
    return grams, rows[middle]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    high = (grams ^ grams >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return [(high * np.uint64(2 * k + 0xBF58476D1CE4E5B9)) >> np.uint64(64 - SLOT_BITS) for k in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilter:
    """Slots of language bitmasks, one array for each 63 languages, and the languages in bit order."""

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter over the n-grams of each language."""
        slots = np.zeros((1 + len(grams) // MASK_BITS, 1 << SLOT_BITS), np.int64)
        for number, own in enumerate(grams.values()):
            group, bit = divmod(number, MASK_BITS)
            for slot in _slots(own):
                slots[group, slot] |= 1 << bit
        return LanguageFilter(list(grams), slots)

    def false_positives(self) -> np.ndarray:
        """For each language the chance that an unknown n-gram seems to be one of its own."""
        return np.array([np.mean(self.slots[i // MASK_BITS] >> (i % MASK_BITS) & 1) ** HASHES
                         for i in range(len(self.languages))])

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its number of n-grams, and the share of them that each language holds."""
        grams, rows = _grams(texts)
        letters = ~_marks()[(grams >> np.uint64(21)) & np.uint64(0x1FFFFF)]
        total = np.bincount(rows, minlength=len(texts)) * (np.bincount(rows[letters], minlength=len(texts)) > 0)
        slots = _slots(grams)
        hits = np.zeros((len(texts), len(self.languages)))
        for group, masks in enumerate(self.slots):
            found = masks[slots[0]]
            for slot in slots[1:]:
                found = found & masks[slot]
            for number in range(group * MASK_BITS, min(len(self.languages), (group + 1) * MASK_BITS)):
                held = (found >> (number % MASK_BITS) & 1).astype(bool)
                hits[:, number] = np.bincount(rows[held], minlength=len(texts))
        chance = np.minimum(self.false_positives(), 0.99)
        return total, np.clip((hits / np.maximum(total, 1)[:, None] - chance) / (1 - chance), 0, 1)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", sample: int = SAMPLE_DOCUMENTS) -> LanguageFilter:
    """Learn the n-grams of each language from labelled documents.

    Of each language about ``sample`` documents are read, chosen by a hash of
    the id; that bounds what is gathered.  Rows without a text or a language
    are left out.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    counts = {x["language"]: x["n"] for x in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageFilter.build({})
    count = F.element_at(F.create_map(*(F.lit(x) for pair in counts.items() for x in pair)), F.col("language"))
    size = F.least(count, F.lit(sample))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < size / count * (1 << 30))

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.unique(_grams([text])[0]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(own), pa.string()), pa.array(own)],
                                                 ["language", "gram"])

    common = (chosen.select("text", "language").mapInArrow(distinct_grams, "language string, gram long")
              .groupBy("language", "gram").agg((F.count("*") / F.first(size)).alias("share"))
              .where(F.col("share") >= COMMON_SHARE).toPandas())
    common = common[common["share"] >= RELATIVE_SHARE * common.groupby("gram")["share"].transform("max")]
    own = {k: v["gram"].to_numpy().astype(np.uint64) for k, v in common.groupby("language")}
    return LanguageFilter.build({k: own.get(k, np.zeros(0, np.uint64)) for k in sorted(counts)})


def identify_languages(documents: DataFrame, known: LanguageFilter, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id column, lang_pred and score, the
    share of the text's n-grams that the language holds.  Of languages with the
    same share the first by name is taken.  A text that is null or has no
    letter (combining marks alone are none) gets ``und`` and score 0, as does every text if no language is
    known.  Other columns of the input are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                total, shares = shared.value.shares([x or "" for x in part.column(1).to_pylist()])
                shares = np.column_stack([shares, np.zeros(len(total))])
                best = np.where(total > 0, shares[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()), pa.array(shares[np.arange(len(best)), best])],
                    ["id", "lang_pred", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column))
