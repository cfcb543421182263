"""Column expressions over texts that several jobs share.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often and deeply `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda word: word != "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.size(words(text)).cast("long")
