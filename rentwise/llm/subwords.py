"""SentencePiece encoding with seeded merge-dropout, and decoding.

Each word is merged from single characters, best-scored pair first.  A hash of
the text's key and the word's place in it decides which merges are skipped, so
every occurrence of a word is drawn afresh, and the same key always gives the
same segmentation.  All of them decode to the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentwise.llm.words import mix, slices

#: How SentencePiece writes a space.
SPACE = "▁"
DROPOUT = 0.1
#: Words with their skipped merges whose ids a worker remembers; beyond it, it starts anew.
CACHED_WORDS = 800_000
#: Words merged side by side, and the characters that such a word has at most.
SIDE_BY_SIDE = 4_000
SHORT_WORD = 40
#: The agenda place of symbols that form no piece, and what fills a word's row after its end.
NEVER = 2**31 - 1
END = 2**31 - 1

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class SubwordCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    Inside, a symbol is the number of its piece, or for a character without a
    piece the number of pieces plus its code point.
    """

    def __init__(self, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE in x.lstrip(SPACE) for x in names):
            raise ValueError(f"{model_path}: pieces must not join words")
        self._size = len(names)
        ids = {x: i for i, x in enumerate(names)
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self._content = [b""] * self._size
        for name, i in ids.items():
            self._content[i] = name.replace(SPACE, " ").encode()
        self._bytes = [names.index(f"<0x{x:02X}>") for x in range(256)]
        for value, i in enumerate(self._bytes):
            self._content[i] = bytes([value])
        self._symbols = np.arange(0x110000, dtype=np.int32) + self._size
        for name, i in ids.items():
            if len(name) == 1:
                self._symbols[ord(name)] = i
        # Every way to join two symbols into a piece, with the piece's place in the agenda.
        order = {name: rank for rank, name in enumerate(sorted(ids, key=lambda x: -model.get_score(ids[x])))}
        symbol = lambda x: int(self._symbols[ord(x)]) if len(x) == 1 else ids.get(x)
        joins = sorted((left << 32 | right, order[name], i) for name, i in ids.items() for cut in range(1, len(name))
                       if (left := symbol(name[:cut])) is not None and (right := symbol(name[cut:])) is not None)
        self._fill_table(*(np.array(x, np.int64) for x in zip(*joins, strict=True)))
        self._merges = {pair: (rank, piece) for pair, rank, piece in joins}
        self._dropout = dropout
        with np.errstate(divide="ignore"):
            self._log_kept = np.log1p(-np.float64(dropout))
        self._seed = seed
        # The character that stands for spaces is spelled in bytes where a text itself holds it.
        self._mark = np.array([self._bytes[x] for x in SPACE.encode()], np.int32).tobytes()
        self._cached: dict[str, bytes] = {}

    def _skips(self, keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merges that each word leaves out, and whether 64 bits are too few to tell.

        Bit n stands for the n-th merge that is tried.  Merges beyond the
        word's last possible one are not drawn, so equal bits mean equal ids.
        """
        bits, crowded = np.zeros(len(keys), np.uint64), sizes > SHORT_WORD
        done = np.zeros(len(keys), np.int64)
        live, skipped = np.flatnonzero((sizes > 1) & ~crowded), 0
        while len(live) and self._dropout:
            # How many merges are made before the next one is skipped.
            drawn = mix(keys[live] + np.uint64((skipped + 1) * 0xD1342543DE82EF95 & 2**64 - 1)) >> np.uint64(12)
            done[live] += np.minimum(np.log((drawn + 0.5) / 2**52) / self._log_kept, SHORT_WORD).astype(np.int64)
            live = live[done[live] < sizes[live] - 1]
            place = done[live] + skipped
            crowded[live[place > 63]] = True
            live, place = live[place <= 63], place[place <= 63]
            bits[live] |= np.uint64(1) << place.astype(np.uint64)
            skipped += 1
        return bits, crowded

    def _fill_table(self, pairs: np.ndarray, ranks: np.ndarray, pieces: np.ndarray) -> None:
        """Put the joins in a hash table; a pair whose slot is taken goes to the next free one."""
        self._slot_bits = max(4, len(pairs).bit_length() + 3)
        size = 1 << self._slot_bits
        self._pairs = np.full(size, -1, np.int64)
        self._ranks, self._joined = np.full(size, NEVER, np.int32), np.zeros(size, np.int32)
        rest, slots = np.arange(len(pairs)), self._slots(pairs)
        while len(rest):
            free = np.flatnonzero(self._pairs[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            put, at = rest[free[first]], slots[free[first]]
            self._pairs[at], self._ranks[at], self._joined[at] = pairs[put], ranks[put], pieces[put]
            left = np.setdiff1d(np.arange(len(rest)), free[first])
            rest, slots = rest[left], (slots[left] + 1) % size

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _offered(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda places and pieces of joined symbols; NEVER where they form none."""
        pair = left.astype(np.int64) << 32 | right
        at = self._slots(pair)
        held = self._pairs[at]
        other = np.nonzero((held != pair) & (held >= 0))
        while len(other[0]):
            at[other] = (at[other] + 1) & (len(self._pairs) - 1)
            held[other] = self._pairs[at[other]]
            other = tuple(x[(held[other] != pair[other]) & (held[other] >= 0)] for x in other)
        return np.where(held == pair, self._ranks[at], np.int32(NEVER)), self._joined[at]

    def _segment_short(self, words: list[str], skips: np.ndarray) -> list[bytes]:
        """Ids of many words of up to SHORT_WORD characters, merged side by side without the merges in ``skips``."""
        sizes = np.array([len(x) for x in words])
        width = int(sizes.max()) + 1
        points = np.frombuffer("".join(x.ljust(width) for x in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self._symbols[points].reshape(-1, width)
        places = np.arange(width)
        symbols[places >= sizes[:, None]] = END
        agenda = np.full(symbols.shape, NEVER, np.int32)
        agenda[:, :-1] = self._offered(symbols[:, :-1], symbols[:, 1:])[0]
        live, tried = np.arange(len(words)), 0
        while len(live):
            at = agenda[live].argmin(axis=1)
            live, at = (x[agenda[live, at] < NEVER] for x in (live, at))
            skipped = (skips[live] >> np.uint64(tried) & np.uint64(1)).astype(bool) if tried < 64 else np.zeros(len(live), bool)
            tried += 1
            agenda[live[skipped], at[skipped]] = NEVER
            rows, at = live[~skipped], at[~skipped]
            piece = self._offered(symbols[rows, at], symbols[rows, at + 1])[1]
            symbols[rows, at] = piece
            # Close the gap that the right symbol leaves.
            later = np.minimum(places + (places > at[:, None]), width - 1)
            symbols[rows] = np.take_along_axis(symbols[rows], later, axis=1)
            later = np.minimum(places + (places >= at[:, None]), width - 1)
            agenda[rows] = np.take_along_axis(agenda[rows], later, axis=1)
            agenda[rows, at] = self._offered(piece, symbols[rows, at + 1])[0]
            rows, at, piece = rows[at > 0], at[at > 0], piece[at > 0]
            agenda[rows, at - 1] = self._offered(symbols[rows, at - 1], piece)[0]
        ends = ((symbols != END).sum(axis=1) + np.arange(len(words)) * width).tolist()
        found = symbols.astype("<i4").tobytes()
        ids = [found[4 * width * row:4 * end] for row, end in enumerate(ends)]
        for row in np.flatnonzero(((symbols >= self._size) & (symbols != END)).any(axis=1)).tolist():
            ids[row] = self._spelled(symbols[row][symbols[row] != END])
        return ids

    def _segment_long(self, word: str, key: int) -> bytes:
        """Ids of one word of any length, by the same merges with a heap as the agenda."""
        # A word of n characters offers fewer than 3 n merges.
        skipped = iter((np.random.default_rng(key).random(3 * len(word)) < self._dropout).tolist())
        symbols = self._symbols[[ord(x) for x in word]].tolist()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair in self._merges:
                rank, piece = self._merges[pair]
                heappush(agenda, (rank, left, right, pair, piece))

        for left in range(len(word) - 1):
            offer(left, left + 1)
        while agenda:
            _, left, right, pair, piece = heappop(agenda)
            if symbols[left] == END or symbols[right] == END or symbols[left] << 32 | symbols[right] != pair:
                continue
            if next(skipped):
                continue
            symbols[left], symbols[right] = piece, END
            after[left] = follower = after[right]
            if follower < len(word):
                before[follower] = left
                offer(left, follower)
            if before[left] >= 0:
                offer(before[left], left)
        return self._spelled(np.array([x for x in symbols if x != END], np.int64))

    def _segment(self, words: list[str], skips: np.ndarray) -> list[bytes]:
        """Ids of words of up to SHORT_WORD characters as 32-bit numbers, words of like length together."""
        found = [b""] * len(words)
        order = np.argsort([len(x) for x in words], kind="stable")
        for start in range(0, len(words), SIDE_BY_SIDE):
            part = order[start:start + SIDE_BY_SIDE]
            for i, ids in zip(part.tolist(), self._segment_short([words[i] for i in part.tolist()], skips[part]), strict=True):
                found[i] = ids
        return found

    def _spelled(self, symbols: np.ndarray) -> bytes:
        """Symbols as 32-bit ids, with characters that have no piece in bytes."""
        if (symbols >= self._size).any():
            symbols = np.array([i for x in symbols.tolist() for i in (
                [x] if x < self._size else [self._bytes[b] for b in chr(x - self._size).encode()])])
        return symbols.astype(np.int32).tobytes()

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Ids of a whole text.  ``key`` chooses its segmentation."""
        return self.encode_all([text], [key])[0]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text.  Words that skip the same merges are segmented once."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            for number, part in enumerate((" " + text).split(SPACE) if text else []):
                # An empty word stands for the text's own space mark.
                words.extend([""] * (number > 0))
                words.extend(_WORDS.findall(part.replace(" ", SPACE)))
            ends.append(len(words))
        counts = np.diff(ends)
        places = np.arange(len(words)) - np.repeat(ends[:-1], counts)
        starts = mix(np.array([x & 2**64 - 1 for x in keys], np.uint64) ^ mix(np.array([self._seed & 2**64 - 1], np.uint64)))
        own = mix(np.repeat(starts, counts) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        skips, crowded = self._skips(own, np.fromiter(map(len, words), np.int64, len(words)))

        # No word has a space mark after another character, so these names are unique.
        names, skipping = words.copy(), np.flatnonzero(skips)
        for i, skip in zip(skipping.tolist(), skips[skipping].tolist(), strict=True):
            names[i] = f"{skip:x}{SPACE}{words[i]}"
        alone = np.flatnonzero(crowded).tolist()
        for i in alone:
            names[i] = ""
        self._cached[""] = self._mark
        ids = list(map(self._cached.get, names))
        unknown = [i for i, x in enumerate(ids) if x is None]
        new = {names[i]: i for i in unknown}
        if len(self._cached) + len(new) > CACHED_WORDS:
            self._cached.clear()
        at = list(new.values())
        found = dict(zip(new, self._segment([words[i] for i in at], skips[at]), strict=True))
        for i in unknown:
            ids[i] = found[names[i]]
        self._cached.update(found)
        for i in alone:
            ids[i] = self._segment_long(words[i], int(own[i]))
        return [np.frombuffer(b"".join(ids[a:b]), np.int32) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell."""
        return self.decode_bytes(ids).decode(errors="replace")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of the text that ``ids`` spell."""
        return b"".join(map(self._content.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def codec(model_path: str, dropout: float, seed: int) -> SubwordCodec:
    """The codec of a model, read once in each process."""
    return SubwordCodec(model_path, dropout, seed)


def encode_subwords(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                    dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Encode every whole text with merge-dropout and decode it again.

    Returns one row per input row: the id column, ids, n_ids and restored
    (whether the ids decode to exactly the text).  A null text counts as empty
    and has no ids.  The id and ``seed`` choose the segmentation, so a rerun
    gives the same ids.  Other columns of the input are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path, dropout, seed)
        for batch in (x.slice(a, b - a) for x in batches for a, b in slices(x.column(1))):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            rows = own.encode_all(texts, batch.column(2).to_pylist())
            restored = [own.decode_bytes(ids) == text.encode() for ids, text in zip(rows, texts, strict=True)]
            sizes = np.array([len(x) for x in rows])
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                           pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(sizes, pa.int64()), pa.array(restored, pa.bool_())],
                ["id", "ids", "n_ids", "restored"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(id_column).alias("key"))
            .mapInArrow(encode, f"id {kind}, ids array<int>, n_ids long, restored boolean")
            .withColumnRenamed("id", id_column))
