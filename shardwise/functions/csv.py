"""CSV field splitting as a JVM-side expression.

``csv_fields`` reproduces the field boundaries and values of Python's
``csv.reader`` with its default dialect (comma separator, ``"`` quoting,
doubled quotes inside quotes, no special handling of leading spaces):

* a field that starts with ``"`` is quoted: ``""`` inside it is one quote, the
  next single ``"`` closes it, and any text after the closing quote up to the
  next comma is appended literally (``"a"b`` is ``ab``); an unclosed quote runs
  to the end of the line, commas included;
* any other field runs to the next comma, quotes included (``a"b`` is ``a"b``);
* an empty line has no fields.

One regular expression tokenises the line, so the whole split stays inside
generated code: no Python, no per-row object churn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with its leading comma: a quoted field (content, optional closing
# quote and literal tail) or an unquoted run without commas.
QUOTED_BODY = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf',(?:{QUOTED_BODY}(?:"[^,]*+)?|[^,]*+)'


def csv_raw_fields(line: Column) -> Column:
    """The raw text of each field, still quoted; an empty line gives an empty array."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 0)
    return F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.transform(tokens, lambda t: F.substring(t, 2, 1 << 30))
    )


def unquote_field(raw: Column) -> Column:
    """The value of one raw field, as Python's csv reader returns it."""
    content = F.regexp_extract(raw, rf"(?s)^{QUOTED_BODY[0]}({QUOTED_BODY[1:]})", 1)
    tail = F.regexp_extract(raw, rf'(?s)^{QUOTED_BODY}"(.*)$', 1)
    return F.when(raw.startswith('"'), F.concat(F.replace(content, F.lit('""'), F.lit('"')), tail)).otherwise(raw)


def csv_fields(line: Column) -> Column:
    """Field values of one CSV line as ``array<string>``; an empty line gives ``[]``.

    A line without any quote splits exactly at its commas, so it takes a plain
    ``split``; only lines with quotes go through the tokenizer.
    """
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ",", -1))
        .otherwise(F.transform(csv_raw_fields(line), unquote_field))
    )


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of a field array, or null when the line is shorter."""
    return F.get(fields, position - 1)
