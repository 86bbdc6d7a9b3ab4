"""Main text of web pages by the distribution of text over line blocks.

The markup is stripped, leaving one line for each block of text.  The lengths
of the lines, without their links, are summed over a sliding window; where the
sum surges the main text begins, and where it dives the text ends.  A page can
have several such runs.  Each is carried on to both sides over the short lines
that belong to it: the rest of its article or container, and sentences next to it.

Class names and the like only suggest what is no main text.  The text decides:
they count as long as text surges elsewhere on the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Lines of one window, and the characters in it that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 120

#: A comment, an element whose content is no text, or a tag; quoted values may hold ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*>", re.S | re.I)
_LABELS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements that never hold main text, and words in the class, id or role of those that seldom do.
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments discussion disqus reactions replies responses".split())
#: Words that may stand beside them in one name, as in "related-posts"; others, as in "share-prices", say something else.
PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container content global group holder icons inner item "
    "items left links list main module outer page panel posts primary reader right row secondary section site slot "
    "text thread top unit user wrap wrapper".split())
SENTENCE_ENDS = tuple(".!?:\u2026\"\u201d\u00bb")


@dataclass
class Line:
    """A block of text: characters in links, the number of its container, and whether it is a paragraph or heading."""

    text: str
    linked: int
    container: int
    paragraph: bool

    @property
    def own(self) -> int:
        return len(self.text) - self.linked

    @property
    def prose(self) -> bool:
        """Whether it reads like part of a text, however short."""
        return self.linked * 2 < len(self.text) and (self.paragraph or self.text.endswith(SENTENCE_ENDS))


def _label(attributes: str) -> str:
    """What the class, id or role of an element suggests: "comments", "aside" or nothing."""
    for found in _LABELS.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            for kind, known in (("comments", COMMENT_WORDS), ("aside", ASIDE_WORDS)):
                if words & known and words <= known | PLAIN_WORDS:
                    return kind
    return ""


def text_lines(html: str) -> tuple[list[Line], list[tuple[int, int, str]]]:
    """The page's blocks of text in order, without menus, forms and the like.

    The container of a line is the nearest article or main element, with a
    negative number, or else the nearest other block that is no paragraph.
    Also returns the first and last line and the kind of each labelled element.
    """
    lines: list[Line] = []
    labelled: list[tuple[int, int, str]] = []
    # Name, container, whether it is skipped, first line and label of each open element.
    open_elements: list[tuple[str, int, bool, int, str]] = [("", 0, False, 0, "")]
    containers, held, linked, in_link, at, skipped = 0, [], 0, False, 0, 0

    def end_line() -> None:
        nonlocal linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            held.clear()
            if text:
                name, container, *_ = open_elements[-1]
                lines.append(Line(text, min(linked, len(text)), container, name in PARAGRAPHS))
            linked = 0

    def close(depth: int) -> int:
        labelled.extend((first, len(lines), label) for *_, first, label in open_elements[depth:] if label)
        count = sum(x[2] for x in open_elements[depth:])
        del open_elements[depth:]
        return count

    for match in _MARKUP.finditer(html):
        if not skipped:
            held.append(piece := html[at:match.start()])
            linked += len(piece) * in_link
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in VOID and name != "br" and name != "hr":
            continue
        if name == "a":
            in_link = not match[2]
        label = _label(match[4]) if match[4] and name not in ("body", "html", "main", "article") else ""
        if name in INLINE and not label and (match[2] or not skipped) and not any(x[0] == name for x in open_elements[1:]):
            continue
        end_line()
        if name in VOID or match[4].endswith("/"):
            continue
        if match[2]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            skipped -= close(depth) if depth else 0
            continue
        if name in ("p", "li", "dt", "dd", "option", "tr", "td", "th") and open_elements[-1][0] == name:
            skipped -= close(len(open_elements) - 1)
        in_article = any(x[0] in ("article", "main") for x in open_elements)
        aside = name in ASIDE or name == "header" and not in_article
        own = open_elements[-1][1]
        if name in ("article", "main") or not in_article and name in ("body", "div", "section", "td", "ul", "ol"):
            containers += 1
            own = -containers if name in ("article", "main") else containers
        open_elements.append((name, own, aside, len(lines), label))
        skipped += aside
    if not skipped:
        held.append(html[at:])
        end_line()
    close(1)
    return lines, labelled


def _sums(sizes: list[int]) -> list[int]:
    return [sum(sizes[i:i + WINDOW_LINES]) for i in range(len(sizes))]


def _without_asides(lines: list[Line], labelled: list[tuple[int, int, str]]) -> list[Line]:
    """The lines outside labelled elements.  A label is wrong if there is no article and no surge without its lines."""
    while True:
        inside = [0] * (len(lines) + 1)
        for first, end, _ in labelled:
            inside[first] += 1
            inside[end] -= 1
        depth = list(accumulate(inside))[:-1]
        left = [x for x, deep in zip(lines, depth, strict=True) if not deep]
        if not labelled or any(x.container < 0 for x in left) or max(_sums([x.own for x in left]), default=0) >= SURGE_CHARS:
            return left
        # The likeliest to be wrong holds the most text that is in no other labelled element; comments come last.
        alone = list(accumulate((x.own * (deep == 1) for x, deep in zip(lines, depth, strict=True)), initial=0))
        labelled = sorted(labelled, key=lambda x: (x[2] != "comments", alone[x[1]] - alone[x[0]], x[1] - x[0]))
        if labelled[-1][2] == "comments" and left:
            return left
        labelled = labelled[:-1]


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by one space; empty if it has none."""
    lines = _without_asides(*text_lines(html or ""))
    if not lines:
        return ""
    sizes = [x.own for x in lines]
    sums = _sums(sizes)
    least = max(1, min(SURGE_CHARS, max(sums)))
    runs: list[tuple[int, int, int]] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= least:
            start = i
        elif start is not None and total < least:
            begin, end = start, min(len(lines), i + WINDOW_LINES - 1)
            start = None
            weights: dict[int, int] = {}
            for line in lines[begin:end]:
                weights[line.container] = weights.get(line.container, 0) + line.own
            home = max(weights, key=lambda x: (weights[x], -abs(x)))
            # The window reaches over short lines around the text; an article says itself where it ends.
            short = least if home < 0 else least / WINDOW_LINES
            belongs = lambda at: lines[at].container == home or home >= 0 and lines[at].container >= 0 and lines[at].prose
            while not belongs(begin) and sizes[begin] < short:
                begin += 1
            while not belongs(end - 1) and sizes[end - 1] < short:
                end -= 1
            while begin and belongs(begin - 1):
                begin -= 1
            while end < len(lines) and belongs(end):
                end += 1
            runs.append((begin, end, home))
    kept = {i for begin, end, _ in runs for i in range(begin, end)}
    for (_, end, home), (begin, _, following) in zip(runs[:-1], runs[1:], strict=True):
        if home >= 0 and following >= 0:
            kept.update(range(end, begin))
    return " ".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """The main text of every page: the columns ``keep``, text and n_chars (its code points).

    A null or empty page, or one without text, gives an empty text.  Other
    columns of the input are dropped.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                [*batch.schema.names[1:], "text", "n_chars"])

    rows = pages.select(F.col(html_column).alias("html"), *keep)
    schema = StructType([*rows.schema.fields[1:], StructField("text", StringType()), StructField("n_chars", LongType())])
    return rows.mapInArrow(extract, schema)
