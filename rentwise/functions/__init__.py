"""Column expressions: title case, sentence rendering and the rounding rules."""

from rentwise.functions.numeric import (
    ceil_percent,
    fraction_ahead,
    top_percent,
    whole_percent_half_up,
)
from rentwise.functions.text import as_text, sentence, title_case

__all__ = [
    "as_text",
    "ceil_percent",
    "fraction_ahead",
    "sentence",
    "title_case",
    "top_percent",
    "whole_percent_half_up",
]
