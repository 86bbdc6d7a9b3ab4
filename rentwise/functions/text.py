"""Text expressions for names, titles and campaign sentences.

All of them are native Column expressions, so they run inside the JVM next to
the rest of the stage instead of shipping rows to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything between
# words (spaces, apostrophes, hyphens, punctuation) is kept as it is.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of every letter-digit run, lower-case the rest.

    Unlike Spark's ``initcap``, which only starts a word after a space, a word
    starts after any character that is not a letter or digit:
    ``MARY-JO O'NEIL`` becomes ``Mary-Jo O'Neil``.  NULL stays NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 1)

    def joined(change: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(pieces, change), "")

    # initcap looks for word breaks by Unicode's rules, at many times the cost of the
    # rest; only letters beyond ASCII need it.
    plain = joined(lambda piece: F.concat(F.upper(F.left(piece, F.lit(1))), F.lower(F.substr(piece, F.lit(2)))))
    return F.when(F.octet_length(col) == F.char_length(col), plain).otherwise(joined(F.initcap))


def as_text(col: Column | str) -> Column:
    """Render a value for a sentence: whole numbers print plainly, NULL prints as nothing."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")


def sentence(*pieces: Column | str) -> Column:
    """Concatenate literal text and column values; a NULL piece contributes empty text.

    Plain strings are literal text.  Numbers print as plain integers, so a count
    of 3 reads ``3`` and a negative gap ``-2``.  The result is never NULL.
    """
    cols = [F.lit(p) if isinstance(p, str) else as_text(p) for p in pieces]
    return F.concat_ws("", *cols)
