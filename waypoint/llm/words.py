"""Words and shares of texts as Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    # Many texts are ASCII only, where lower() does the same in a third of the time.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def runs(text: str | Column, others: str) -> Column:
    """The longest runs of characters that are not in ``others``, a character class without its brackets.

    Splitting takes time in proportion to the text; extracting all matches
    copies the text for each of them.
    """
    return F.array_remove(F.split(text, f"[{others}]+"), "")
