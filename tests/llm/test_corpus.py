"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rentwise.llm.exact_duplicates import exact_duplicates
from rentwise.llm.language import identify_languages, learn_languages
from rentwise.llm.main_text import extract_main_text, main_text
from rentwise.llm.near_duplicates import near_duplicates
from rentwise.llm.packing import pack, packing_plan
from rentwise.llm.subwords import SubwordCodec, encode_subwords
from rentwise.llm.token_counts import token_counts
from rentwise.llm.url_filter import judge_urls
from rentwise.llm.vector_graph import nearest_vectors
from rentwise.llm.web_archives import open_store, read_archives, stored_members, write_archives

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, id long, digest string, length int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, edited copies, odd ones and a long one."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: "x" * 300_000,
                                    6: "a <|endoftext|>  b \n c", 7: "日本 \U0001F600 ▁ é", 8: None}
    for base in range(12):
        original = rng.choices(words, k=rng.randint(30, 400))
        for _ in range(8):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else x for x in original]
            found[len(found)] = " ".join(copy)
    found[len(found)] = " ".join(rng.choices(words, k=60_000))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 7, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def test_near_duplicates_equal_brute_force(documents, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] < root[b] and \
                        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(documents, texts, keep):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    best = min if keep == "smallest" else max
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(documents, keep=keep).collect()} == want


def test_copies_that_span_ranges_are_one_group(spark):
    rows = spark.createDataFrame([(i, "same") for i in range(500)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_duplicates(rows).select("keep_id", "group_size").distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [tuple(x) for x in got] == [(0, 500)]


def test_tokens_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    ids = {i: Tokenizer.from_file(BYTE_BPE).encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts(documents, BYTE_BPE).collect()}
    assert got == {i: (len((texts[i] or "").encode()), len(x), len(x) > 1024) for i, x in ids.items()}

    pieces = pack(documents, BYTE_BPE).collect()
    held, ends = Counter(), Counter()
    for r in pieces:
        whole = [*ids[r["doc_id"]], 1]
        part = np.array(whole[r["start"]:r["start"] + r["length"]], "<u4")
        assert (zlib.crc32(part.tobytes()), len(whole)) == (r["ids_crc32"], r["doc_tokens"])
        held[r["doc_id"]] += r["length"]
    assert held == {i: len(x) + 1 for i, x in ids.items()}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048


def test_packing_plan_places_everything():
    rng = random.Random(2)
    histogram = {rng.randint(1, 100): rng.randint(1, 5000) for _ in range(60)}
    plan, placed = packing_plan(histogram, 100), Counter()
    for pattern, packs in plan:
        assert packs > 0 and sum(k * n for k, n in pattern.items()) <= 100
        placed.update({k: n * packs for k, n in pattern.items()})
    assert placed == histogram
    assert packing_plan({}, 100) == []


def test_subwords_decode_to_the_text(documents, texts):
    from sentencepiece import SentencePieceProcessor

    rows = encode_subwords(documents, PIECE_BPE).collect()
    assert len(rows) == len(texts) and all(r["restored"] for r in rows)
    plain, library = SubwordCodec(PIECE_BPE, dropout=0), SentencePieceProcessor(model_file=PIECE_BPE)
    for text in texts.values():
        if text and "▁" not in text:
            assert plain.encode(text).tolist() == library.encode(text)
    varied = SubwordCodec(PIECE_BPE, seed=3)
    assert varied.encode(texts[20], 0).tolist() != varied.encode(texts[20], 1).tolist()


def test_every_occurrence_of_a_word_is_segmented_afresh(spark):
    from sentencepiece import SentencePieceProcessor

    copies = spark.createDataFrame([(i, "international " * 50) for i in range(40)], "doc_id long, text string")
    rows = encode_subwords(copies, PIECE_BPE).collect()
    assert len({tuple(r["ids"]) for r in rows}) == 40 and all(r["restored"] for r in rows)
    again = encode_subwords(copies.repartition(3), PIECE_BPE).collect()
    assert {r["doc_id"]: r["ids"] for r in again} == {r["doc_id"]: r["ids"] for r in rows}
    codec, library = SubwordCodec(PIECE_BPE), SentencePieceProcessor(model_file=PIECE_BPE)
    for word in ("a", "international"):
        own, plain = [codec.encode(word, key).tolist() for key in range(3000)], library.encode(word)
        sampled = [library.encode(word, enable_sampling=True, alpha=0.1) for _ in range(3000)]
        assert abs(own.count(plain) - sampled.count(plain)) < 200
    long = "international" * 5
    assert len({tuple(codec.encode(long, key).tolist()) for key in range(20)}) > 10


def test_languages_on_held_out_documents(spark):
    rng = random.Random(3)
    syllables = {"aa": ["the", "ing", "on", "er"], "bb": ["ça", "eau", "oi", "que"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(40)), x)
            for i in range(200) for x in [("aa", "bb")[i % 2]]]
    labelled = spark.createDataFrame(rows[:120] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame(rows[120:] + [(902, None, None), (903, "12 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(asked, learn_languages(labelled)).collect()}
    assert got == {i: x for i, _, x in rows[120:]} | {902: "und", 903: "und"}
    unknown = identify_languages(asked, learn_languages(labelled.limit(0))).collect()
    assert {r["lang_pred"] for r in unknown} == {"und"}


def test_main_text(spark):
    long, more = "word " * 60, "more " * 50
    page = (f"<head><title>t</title></head><header>Site</header><div class='menu'>a b</div><div><h2>Title</h2><p>{long}<p>"
            f"Short &amp; sweet.</p><script>x='</p>'</script><p>{more}</p><p>End.</p></div>"
            f"<section id=comments><p>{long}</p></section><footer>(c)</footer>")
    want = " ".join(["Title", long.strip(), "Short & sweet.", more.strip(), "End."])
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>x</nav>")], "page_id long, html string")
    got = extract_main_text(pages, keep=["page_id"]).collect()
    assert {tuple(r) for r in got} == {(1, want, len(want)), (2, "", 0), (3, "", 0), (4, "", 0)}


def test_archives_round_trip(spark, scratch):
    same, short = "<p>é" * 400, "short"
    html = {1: same, 2: same, 3: short, 4: short, 5: None, 6: same, 7: "other" * 300}
    pages = spark.createDataFrame([(i, f"http://x/{i}", x) for i, x in html.items()], "page_id long, url string, html string")
    archives = write_archives(pages, f"file://{scratch}/archives")
    got = {r["number"]: r for r in read_archives(archives).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        kind = "revisit" if i in (1, 2) else "response"
        assert (got[i]["record_type"], got[i]["refers_to"]) == (kind, 6 if i in (1, 2) else None)
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i]["payload"] == (data if kind == "response" else None)


def test_zip64_directory(scratch, monkeypatch):
    import zipfile

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as archive:
        archive.writestr("first", b"a" * 50)
        archive.writestr("second", b"b" * 70)
    store, path = open_store(f"{scratch}/a.zip")
    with store.open_input_file(path) as file:
        start, size = stored_members(file)["second"]
        assert file.read_at(size, start) == b"b" * 70


def test_url_verdicts(spark):
    link = lambda *hosts: "".join(f'<a href="http://{x}/">x</a>' for x in hosts)
    rows = [(1, "http://Good.org/a?x", link("friend.net")), (2, "http://bad.com/de/1", ""), (3, "http://farm.net/", link("bad.com")),
            (4, "http://friend.net/x#y", ""), (5, None, None), (6, "no host", ""), (7, "http://good.org/es/1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = {"org/": "allow", "good.org/es/": "block", "com/de/": "block"}
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"),
                   3: ("farm.net", "/", None, "block"), 4: ("friend.net", "/x", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("good.org", "/es/1", "good.org/es/", "block")}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    points[100:400] = points[100]
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] + [1.0] * 11)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert set(found) == set(range(0, 1500, 20))
    recall = []
    for i, got in found.items():
        scores = points @ points[i]
        scores[i] = -np.inf
        recall.append(len(set(np.lexsort((np.arange(1500), -scores))[:10]) & set(got)) / 10)
    assert np.mean(recall) >= 0.9


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (near_duplicates(none), exact_duplicates(none), token_counts(none, BYTE_BPE), pack(none, BYTE_BPE),
                   encode_subwords(none, PIECE_BPE), identify_languages(none, learn_languages(none)),
                   extract_main_text(pages), judge_urls(pages, {"org/": "allow"}), nearest_vectors(vectors, vectors),
                   read_archives(write_archives(pages, f"{scratch}/none"))):
        assert result.count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark, scratch):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices(["the", "ing", "on", "er"], k=3)) for _ in range(60))
    lone, twice, first, second, unnamed = (text() for _ in range(5))
    rows = [(None, lone), (7, twice), (7, twice), (8, first), (9, first), (9, second), (None, unnamed), (3, unnamed + " end"),
            *((i, text()) for i in range(20, 60))]
    spark.createDataFrame([(i, x, "en") for i, x in rows], "doc_id long, text string, lang string").write.parquet(
        f"{scratch}/documents.parquet")
    got = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).where("start = 0").collect())
    assert got == Counter([None, 7, 8, 9, 3, *range(20, 60)])


def test_main_text_of_several_sections():
    first, second, third = ("first " * 60).strip(), ("second " * 50).strip(), ("third " * 70).strip()
    items = "".join(f"<li>Item {i}</li>" for i in range(6))
    cells = "".join(f"<tr><td>Cell {i}</td><td>{i}</td></tr>" for i in range(5))
    page = (f"<body><nav>Home</nav><div>Log in</div><section><h2>One</h2><p>{first}</p></section><ul>{items}</ul>"
            f"<section><p>{second}</p></section><table>{cells}</table><div><p>{third}</p></div><footer>(c)</footer></body>")
    want = ["One", first, *(f"Item {i}" for i in range(6)), second, *(x for i in range(5) for x in (f"Cell {i}", f"{i}")), third]
    assert main_text(page) == " ".join(want)
    posts = f"<article><p>{first}</p></article><div>More posts</div><div>Top</div><div>New</div><article><p>{second}</p></article>"
    assert main_text(posts) == f"{first} {second}"


def test_distrust_follows_long_chains(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(11)] + [(11, "http://h11.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, {"h11.net/": "block"}).collect()}
    assert got == dict.fromkeys(range(12), "block")


def test_neighbours_of_different_lengths(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(6000, 64))
    points *= rng.uniform(0.5, 2, (6000, 1)) / np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(points)], "vec_id long, embedding array<double>, node int")
    found = defaultdict(set)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
    scores = points[::20] @ points.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[20 * i] & set(x.tolist())) / 20 for i, x in enumerate(best)]) >= 0.95


def test_stray_vectors_spoil_no_search(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[77] *= 10_000
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(5000, [1.0] * 17)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    found = defaultdict(set)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 30 = 0"), 10).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert set(found) == set(range(0, 3000, 30))
    scores = points[::30] @ points.T
    scores[np.arange(100), np.arange(0, 3000, 30)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([len(found[30 * i] & set(x.tolist())) / 10 for i, x in enumerate(best)]) >= 0.95


# Made-up pages whose class names say little about where the text is.
STORY = "<h2>Title</h2><p>{0}</p><div><p>Short one.</p></div><p>{0}</p>".format("A long sentence about something. " * 8)
STORY_TEXT = "Title {0} Short one. {0}".format(("A long sentence about something. " * 8).strip())


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article>{}</article></div>',
    '<div class="post comments-open">{}</div>',
    '<section id="share-prices">{}</section>',
    '<div class="widget"><main>{}</main></div>',
    '<div class="social">{}<div class="comments"><p>' + "I read it all and I disagree. " * 40 + "</p></div></div>",
    '<div class="story">{}</div><div class="responses"><p>' + "I read it all and I disagree. " * 40 + "</p></div>",
    '<div class="related-posts"><a href="/x">' + "Another story to read. " * 9 + '</a></div><div>{}</div><div>Log in</div>',
    '<ul><li><a href="/1">' + "One of many long menu entries</a></li><li><a href='/2'>" * 9 + "x</a></li></ul><div>{}</div>",
])
def test_text_decides_what_is_main(page):
    assert main_text(f"<html><body>{page.replace('{}', STORY)}<footer>(c)</footer></body></html>") == STORY_TEXT


def test_short_blocks_next_to_the_text_stay():
    page = "<div>Log in</div><div>A first remark.</div><div><p>{}</p></div><div><p>The end</p></div><div>Top</div>"
    text = ("Many words make one paragraph. " * 9).strip()
    assert main_text(page.format(text)) == f"A first remark. {text} The end"


def test_very_long_page_with_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(200_000))
    rows = [(1, f"<p>{text}</p>", "x", 5), (1, None, None, None), (2, "<article></article>", "x", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = sorted(map(tuple, extract_main_text(pages, keep=["page_id"]).collect()))
    assert got == [(1, "", 0), (1, text, len(text)), (2, "", 0)]


def test_pairs_in_a_crowd_of_one_template(spark):
    # Made-up documents that share half of their shingles with all others, and edited copies of some.
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    template = " ".join(word() for _ in range(100))
    own = {i: [word() for _ in range(50)] for i in range(10_000)}
    own |= {20_000 + i: [*own[i][:-8], *(word() for _ in range(8))] for i in range(0, 10_000, 20)}
    rows = [(i, f"{template} {' '.join(x)}") for i, x in own.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents).collect()}
    assert got == {i: i - 20_000 if i >= 20_000 else i for i in own}


def test_marks_alone_are_no_language(spark):
    rows = [(1, "the cat and the dog " * 5, "en", 1), (2, "\u0301\u0302 \u0301", "en", 1), (3, None, "en", 1), (4, "the " * 400_000, "en", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    known = learn_languages(documents.where("doc_id = 1"))
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(documents, known).collect()}
    assert got == {1: "en", 2: "und", 3: "und", 4: "en"}


def test_whole_tokens_are_proven_by_merging(tmp_path):
    import json

    from rentwise.llm.vocabulary import Vocabulary

    # A made-up vocabulary whose "abc" no merge can reach: "bc" forms first.
    ids = {x: i for i, x in enumerate(["a", "b", "c", "bc", "ab", "abc"])}
    ids |= {chr(x): 100 + x for x in [*range(33, 97), *range(100, 127), *range(161, 173), *range(174, 256)]}
    ids |= {chr(256 + i): 400 + i for i in range(68)}
    model = {"vocab": ids, "merges": [["b", "c"], ["a", "b"], ["ab", "c"]]}
    (tmp_path / "made-up.json").write_text(json.dumps({"added_tokens": [], "model": model}))
    whole = Vocabulary(str(tmp_path / "made-up.json")).whole_tokens()
    assert {"a", "bc", "ab"} <= whole and "abc" not in whole
