"""Text cleaning and rendering of result values."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.functions.parse import PY_SPACE

# Functions of this module run inside Python workers; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD), then every non-ASCII character removed.

    ``Café`` gives ``Cafe``, ``Straße`` gives ``Strae``, ``ﬁ`` gives ``fi`` and
    ``™`` gives ``TM``. Spark has no Unicode normaliser, so this runs on Arrow
    batches; apply it after aggregation, where there is one row per name.
    """
    return names.map(_fold)


def csv_safe(text: Column, extra_triggers: str = "") -> Column:
    """A CSV field: wrapped in quotes, inner quotes doubled, when it holds a comma,
    a quote, any character of ``extra_triggers`` (a regex class body), or white
    space at either end; otherwise verbatim."""
    needs_quotes = text.contains(",") | text.contains('"') | text.rlike(rf"^{PY_SPACE}|{PY_SPACE}$")
    if extra_triggers:
        needs_quotes = needs_quotes | text.rlike(f"[{extra_triggers}]")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def plain_amount(value: Column, digits: int = 2) -> Column:
    """A number rounded half up to ``digits`` places in plain notation, no grouping."""
    return F.format_string(f"%.{digits}f", value)


def name_value_line(name: Column, value: Column) -> Column:
    """``name,value`` with a CSV-safe name and a plain two-decimal amount."""
    return F.concat(csv_safe(name), F.lit(","), plain_amount(value))
