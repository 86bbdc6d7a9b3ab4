"""Token ids and counts of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: The split rule of byte-level BPE vocabularies: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks that a worker remembers; beyond it, it starts anew.
CACHED_CHUNKS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the JSON file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.strings = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in self.special}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in spec["model"]["merges"]]
        self._merges = {tuple(bytes(letters[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
        order = [ids["".join(x)] for x in pairs]
        if order != sorted(order):
            raise ValueError(f"{path}: merges must be in the order of their ids")
        self._encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks=self.strings, special_tokens=self.special)
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def merge(self, text: str) -> list[int]:
        """Ids of a text without special strings, by splitting and merging."""
        return self._encoding.encode_ordinary(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special strings in it are one token each."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def parts(self, text: str) -> list[tuple[str, int | None]]:
        """Pieces of ``text`` between special strings, each with the id of the string after it."""
        found, at = [], 0
        for match in self._special.finditer(text):
            found.append((text[at:match.start()], self.special[match[0]]))
            at = match.end()
        return [*found, (text[at:], None)]

    def _merges_to_one(self, data: bytes) -> bool:
        """Whether the vocabulary's merges, first ones first, join all bytes of a pre-token."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self._merges.get(pair, len(self._merges)) for pair in zip(parts, parts[1:], strict=False)]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self._merges):
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    @lru_cache(maxsize=1)
    def whole_tokens(self) -> frozenset[str]:
        """Vocabulary strings that are one pre-token and that merging turns into exactly their own token."""
        split, whole = regex.compile(SPLIT), set()
        for data in self.strings:
            try:
                text = data.decode()
            except UnicodeDecodeError:
                continue
            if split.fullmatch(text) and self._merges_to_one(data):
                whole.add(text)
        return frozenset(whole)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once in each process."""
    return Vocabulary(path)


class _Chunks(dict):
    """What each chunk stands for, computed on first sight.  None: the text can't be cut there."""

    def __init__(self, compute) -> None:
        self.compute = compute

    def __missing__(self, chunk: str):
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        value = None if not chunk or chunk[0].isspace() else self.compute(" " + chunk)
        self[chunk] = value
        return value


class TokenCounts:
    """Numbers of tokens of whole texts.

    Pre-tokens that are proven whole tokens count one; only the others are merged.
    A text is cut before every space, and each distinct chunk is counted once and
    looked up after that.  The split rule never joins what stands before a space
    with what follows it, unless white space follows the space; a text with such
    a place is counted whole.
    """

    def __init__(self, path: str) -> None:
        self.vocabulary = vocabulary(path)
        self._whole = self.vocabulary.whole_tokens()
        self._split = regex.compile(SPLIT)
        self._chunks = _Chunks(self._count)

    def _count(self, text: str) -> int:
        if text in self._whole:
            return 1
        return sum(1 if x in self._whole else len(self.vocabulary.merge(x)) for x in self._split.findall(text))

    def _plain(self, text: str) -> int:
        head, *rest = text.split(" ")
        values = list(map(self._chunks.__getitem__, rest))
        return self._count(text) if None in values else self._count(head) + sum(values)

    def __call__(self, text: str) -> int:
        return sum(self._plain(part) + (number is not None) for part, number in self.vocabulary.parts(text))
