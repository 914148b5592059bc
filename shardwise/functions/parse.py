"""Text-to-value parsing as JVM-side column expressions.

The rules follow Python's ``int()``, ``float()`` and ``strptime`` on the forms
the jobs accept, but are written with regular expressions and ``try_*``
functions so that they stay inside whole-stage code generation and never
raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the four
# information separators, NEL, NBSP and the Unicode space separators.
PY_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

INT_TEXT = rf"^{PY_SPACE}*[+-]?[0-9]+{PY_SPACE}*\z"
DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_TEXT = rf"^{PY_SPACE}*[+-]?{DECIMAL}{PY_SPACE}*\z"
NUMBER_TEXT = rf"^{PY_SPACE}*[+-]?(?:{DECIMAL}|(?i:nan|inf|infinity)){PY_SPACE}*\z"
# Y-M-D H:M:S.F with one to six fraction digits; month, day and time parts may be unpadded.
DATETIME_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})\z"


def strip_space(col: Column) -> Column:
    """Remove white space from both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, rf"^{PY_SPACE}+|{PY_SPACE}+$", "")


def is_int_text(col: Column) -> Column:
    """Whether the text is an integer: digits, an optional sign, white space around."""
    return F.coalesce(col.rlike(INT_TEXT), F.lit(False))


def is_number_text(col: Column) -> Column:
    """Whether the text is a number: decimal or exponent form, ``nan`` or ``inf``, white space around."""
    return F.coalesce(col.rlike(NUMBER_TEXT), F.lit(False))


def parse_int(col: Column) -> Column:
    """Digits with an optional sign and surrounding white space, as a 64-bit integer; else null."""
    return F.when(is_int_text(col), strip_space(col).try_cast("bigint"))


def parse_decimal(col: Column) -> Column:
    """A decimal or exponent number with an optional sign and surrounding white space, as a double; else null."""
    return F.when(col.rlike(DECIMAL_TEXT), strip_space(col).try_cast("double"))


def parse_number(col: Column) -> Column:
    """A decimal or exponent number, ``nan`` or ``inf`` (any case, optional sign), as a double; else null."""
    text = F.lower(strip_space(col))
    return (
        F.when(~is_number_text(col), F.lit(None).cast("double"))
        .when(text.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(text.rlike(r"^-inf"), F.lit(float("-inf")))
        .when(text.rlike(r"^\+?inf"), F.lit(float("inf")))
        .otherwise(text.try_cast("double"))
    )


def parse_datetime_ntz(col: Column) -> Column:
    """``Y-M-D H:M:S.F`` (1-6 fraction digits, unpadded parts allowed) as a zone-less timestamp; else null."""

    def part(i: int) -> Column:
        return F.regexp_extract(col, DATETIME_TEXT, i).try_cast("int")

    fraction = F.rpad(F.regexp_extract(col, DATETIME_TEXT, 7), 6, "0").try_cast("int")
    seconds = (part(6) + fraction / F.lit(1_000_000)).try_cast("decimal(8,6)")
    return F.when(
        F.coalesce(col.rlike(DATETIME_TEXT), F.lit(False))
        & (part(1) >= 1)
        & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds),
    )
