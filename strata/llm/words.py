"""Word splitting shared by the text operators.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def fresh(name: str, taken: list[str]) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it."""
    lowered = {t.lower() for t in taken}
    while name.lower() in lowered:
        name = "_" + name
    return name
