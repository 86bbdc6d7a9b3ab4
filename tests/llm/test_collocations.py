"""Phrases that hold together, against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rentwise.llm.collocations import SLOTS, _count_slots, collocations


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words in two languages, with set phrases, odd rows and repeated rows."""
    rng = random.Random(4)
    common = ["the", "of", "a", "É", "b1", "cat", "dog", "ran", "日本", "x"]
    phrases = ["new york city hall", "of course", "as well as", "ha ha ha ha ha"]
    found = [(0, None, "en"), (1, "", None), (2, " \t\n.,", "en"), (3, "THE Cat.the cat", None), (3, "THE Cat.the cat", None)]
    for i in range(150):
        parts = rng.choices(common + phrases, k=rng.randint(1, 60))
        text = "".join(x + rng.choice([" ", " ", "\t", ", ", ".", "\n", "\x0b", "  "]) for x in parts)
        found.append((i, text, rng.choice(["en", "fr", None])))
    found.append((9, " ".join(rng.choices(common, k=40_000)), "de"))
    return found


def plain_collocations(rows, least, kept):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    wide = {(g, p): a for (g, p), a in counts.items() if len(p) > 1 and a >= least}
    held = {(g, p[i:i + n]) for (g, p), a in wide.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * a >= 80 * counts[g, p[i:i + n]]}
    found = []
    for lang in totals:
        scored = []
        for (g, p), a in wide.items():
            if g == lang and (g, p) not in held:
                score, _, left, right = min((2_000_000 * a // (counts[g, p[:k]] + counts[g, p[k:]]), k,
                                             counts[g, p[:k]], counts[g, p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:kept], 1)]
    return found


@pytest.mark.parametrize(("least", "kept"), [(5, 2000), (30, 7)])
def test_collocations_equal_plain_counts(spark, rows, least, kept):
    # The extra columns have names that the operator uses inside.
    documents = spark.createDataFrame([(*x, 1, "y") for x in rows], "doc_id long, text string, lang string, n int, w1 string")
    got = collocations(documents.repartition(3), min_count=least, kept=kept).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, least, kept))
    assert len(got) > 10


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counting_holds_little_memory():
    """However many texts a task gets at once, it counts them in small parts."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(500)) for _ in range(3000)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    bitmap = SimpleNamespace(value=np.zeros(SLOTS // 8, np.uint8))
    tracemalloc.start()
    try:
        counted = sum(part.column("n").to_numpy().sum() for part in _count_slots(bitmap, 2)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Each text has 500 words and 499 pairs.
    assert counted == 3000 * 999
    assert peak < 90e6, peak
