"""Dotted-name helpers for package hierarchies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardwise.functions.parse import strip_space


def package_prefixes(name: Column) -> Column:
    """All package prefixes of a dotted name, the name itself last.

    ``a.b.c`` gives ``a``, ``a.b``, ``a.b.c``: the text before each ``.``, then
    the whole name. A name starting with ``.`` gives only itself, and
    consecutive dots give a prefix ending in a dot (``a..b``: ``a``, ``a.``,
    ``a..b``).
    """
    parts = F.split(name, r"\.", -1)
    dots = F.size(parts) - 1
    before_dots = F.transform(F.sequence(F.lit(1), dots), lambda i: F.array_join(F.slice(parts, 1, i), "."))
    return (
        F.when(name.startswith(".") | (dots == 0), F.array(name))
        .otherwise(F.concat(before_dots, F.array(name)))
    )


def statement_name(line: Column, keyword: str) -> Column:
    """The name in a ``<keyword> name;`` line, or null when the line gives none.

    The line must start with the keyword at its first character (no word
    boundary test, so ``important;`` gives ``ant`` for ``import``). The name is
    the text up to the first ``;`` after the keyword, stripped of white space.
    No ``;``, or a ``;`` right after the keyword, gives null; ``import ;`` gives ''.
    """
    raw = F.regexp_extract(line, rf"(?s)^\Q{keyword}\E([^;]+);", 1)
    return F.when(line.startswith(keyword) & (raw != ""), strip_space(raw))
