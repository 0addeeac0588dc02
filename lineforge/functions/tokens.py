"""Word tokens of a text line.

A line splits at every single space. Empty tokens between adjacent spaces or before a
leading space are kept and empty tokens at the end are dropped, so an all-space line has
no tokens and an empty line has one empty token. Tabs never split, and case, accents and
punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column | str) -> Column:
    """``array<string>`` of the space-separated tokens of a line."""
    value = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(value)
    return F.when(
        (F.length(trimmed) == 0) & (F.length(value) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))
