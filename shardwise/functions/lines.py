"""Splitting whole texts into numbered lines and delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(content: Column) -> Column:
    """Lines of a text: split at each line feed, a carriage return just before it dropped.

    An empty piece after a final line feed is not a line; null text gives null
    (and so no rows after an explode). A carriage return that is not followed by
    a line feed stays part of its line.
    """
    pieces = F.split(content, r"\r?\n", -1)
    return F.when(content.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Fields of a delimited line, split at every separator with no quoting; '' gives ``['']``."""
    return F.split(line, _regex_literal(sep), -1)


def first_field(line: Column, sep: str = "\t") -> Column:
    """The text before the first separator (the whole line if there is none)."""
    return F.substring_index(line, sep, 1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in text)
