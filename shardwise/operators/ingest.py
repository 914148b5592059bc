"""Validation of raw CSV lines into typed rows, with a reason for every reject.

Each check is a column expression over one CSV split of the line, so
validation is a single narrow projection: no shuffle, no Python, and the
valid and rejected outputs are two filters over the same tagged rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions.csv import csv_fields, field
from shardwise.functions.parse import PY_SPACE, parse_datetime_ntz, parse_int, parse_number
from shardwise.operators.relational import keep_rows

WINE_COLUMNS = ("id", "winery", "variety", "province", "country", "points", "price")
SALES_COLUMNS = ("time_stamp", "product_name", "units_sold", "retail_price")
WINE_DEFAULTS = {"price": 0.0}


@dataclass(frozen=True)
class TableLayout:
    """Column types of a relational target table, used to conform rows before loading."""

    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: str | None = None


WINE_TABLE = TableLayout(
    "winery_list",
    (("id", "int"), ("winery", "string"), ("variety", "string"), ("province", "string"),
     ("country", "string"), ("points", "int"), ("price", "decimal(20,6)")),
    primary_key="id",
)
SALES_TABLE = TableLayout(
    "sales_weekly",
    (("sale_date", "date"), ("product_name", "string"), ("units_sold", "int"), ("retail_price", "decimal(20,6)")),
)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", csv_fields(F.col("line")).alias("_fields"))


def wine_price(price_text: Column) -> Column:
    """The price default: empty text is 0; otherwise the number, or null when it is not one."""
    return F.when(price_text == "", F.lit(WINE_DEFAULTS["price"])).otherwise(parse_number(price_text))


def tag_wine_lines(lines: DataFrame) -> DataFrame:
    """Wine data lines with their typed fields, ``valid`` and the first failing ``reason``.

    Valid lines have at least seven CSV fields, an integer id (field 1) and
    points (field 6), and a price (field 7) that is empty or a number. Extra
    fields are ignored. Reasons, in order: ``short``, ``id``, ``points``, ``price``.
    ``price_given`` tells a price of 0 from an empty one.
    """
    f = F.col("_fields")
    typed = _with_fields(lines).select(
        "file_name", "line_no", "line",
        F.size(f).alias("n_fields"),
        parse_int(field(f, 1)).alias("id"),
        field(f, 2).alias("winery"),
        field(f, 3).alias("variety"),
        field(f, 4).alias("province"),
        field(f, 5).alias("country"),
        parse_int(field(f, 6)).alias("points"),
        wine_price(field(f, 7)).alias("price"),
        (field(f, 7) != "").alias("price_given"),
    )
    reason = (
        F.when(F.col("n_fields") < 7, "short")
        .when(F.col("id").isNull(), "id")
        .when(F.col("points").isNull(), "points")
        .when(F.col("price").isNull(), "price")
    )
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def tag_sales_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Sales data lines typed and tagged like :func:`tag_wine_lines`.

    Valid lines have at least four CSV fields, a real date-time in field 1
    (``Y-M-D H:M:S.F``, one to six fraction digits), an integer in field 3 and
    a number in field 4 (empty is invalid). Reasons: ``short``,
    ``time_stamp``, ``units_sold``, ``retail_price``.

    With ``lenient``, two more forms with a plain meaning are valid: a date-time
    without a fraction, and units with a fraction of zeros (``3.0``).
    """
    f = F.col("_fields")
    time_stamp, units_sold = parse_datetime_ntz(field(f, 1)), parse_int(field(f, 3))
    if lenient:
        time_stamp = F.coalesce(time_stamp, parse_datetime_ntz(F.concat(field(f, 1), F.lit(".0"))))
        units_sold = F.coalesce(units_sold, parse_int(F.regexp_replace(field(f, 3), rf"(?<=[0-9])\.0+(?={PY_SPACE}*\z)", "")))
    typed = _with_fields(lines).select(
        "file_name", "line_no", "line",
        F.size(f).alias("n_fields"),
        time_stamp.alias("time_stamp"),
        field(f, 2).alias("product_name"),
        units_sold.alias("units_sold"),
        parse_number(field(f, 4)).alias("retail_price"),
    )
    reason = (
        F.when(F.col("n_fields") < 4, "short")
        .when(F.col("time_stamp").isNull(), "time_stamp")
        .when(F.col("units_sold").isNull(), "units_sold")
        .when(F.col("retail_price").isNull(), "retail_price")
    )
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_wines(tagged: DataFrame) -> DataFrame:
    """The valid wine lines' typed rows with their line keys."""
    return keep_rows(tagged, F.col("valid"), ["file_name", "line_no", *WINE_COLUMNS])


def valid_sales(tagged: DataFrame) -> DataFrame:
    """The valid sales lines' typed rows with their line keys."""
    return keep_rows(tagged, F.col("valid"), ["file_name", "line_no", *SALES_COLUMNS])


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """The rejected lines verbatim, with their keys and first failing reason."""
    return keep_rows(tagged, ~F.col("valid"), ["file_name", "line_no", "line", "reason"])


def quarantine(tagged: DataFrame) -> DataFrame:
    """Every data line with ``valid`` and ``reason`` (null when valid)."""
    return tagged.select("file_name", "line_no", "line", "valid", "reason")


def typed_sales_fields(lines: DataFrame) -> DataFrame:
    """Sales lines split as CSV with the first four fields typed; null where a field is missing or does not convert."""
    f = F.col("_fields")
    return _with_fields(lines).select(
        "file_name", "line_no",
        F.size(f).alias("n_fields"),
        parse_datetime_ntz(field(f, 1)).alias("time_stamp"),
        field(f, 2).alias("product_name"),
        parse_int(field(f, 3)).alias("units_sold"),
        parse_number(field(f, 4)).alias("retail_price"),
    )


def wine_price_defaults(lines: DataFrame) -> DataFrame:
    """For every line with at least seven CSV fields: the raw price, its value and whether the default applied."""
    f = F.col("_fields")
    return (
        keep_rows(_with_fields(lines), F.size(f) >= 7, ["file_name", "line_no", field(f, 7).alias("price_text")])
        .select(
            "file_name", "line_no", "price_text",
            wine_price(F.col("price_text")).alias("price"),
            (F.col("price_text") == "").alias("defaulted"),
        )
    )


def _checked_int(col: Column, name: str) -> Column:
    """A 32-bit integer, failing the job on a value outside that range."""
    fits = col.between(-(2**31), 2**31 - 1)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} out of 32-bit range: "), col.cast("string"))).cast("int")
    )


def _checked_decimal(col: Column, name: str, type_name: str = "decimal(20,6)") -> Column:
    """A decimal; ``nan`` and ``inf`` become null, as decimals have neither. A finite value that does not fit fails the job."""
    converted = col.try_cast(type_name)
    not_finite = F.isnan(col) | (F.abs(col) == float("inf"))
    return F.when(col.isNull() | not_finite | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit {type_name}: "), col.cast("string"))).cast(type_name)
    )


def conform_sales(valid: DataFrame) -> DataFrame:
    """Valid sales rows narrowed to the sales table: date, text (empty as null), int and decimal(20,6).

    A price of ``nan`` or ``inf`` is valid in the export and null in the table.
    """
    return valid.select(
        F.to_date("time_stamp").alias("sale_date"),
        F.nullif(F.col("product_name"), F.lit("")).alias("product_name"),
        _checked_int(F.col("units_sold"), "units_sold").alias("units_sold"),
        _checked_decimal(F.col("retail_price"), "retail_price").alias("retail_price"),
    )


def conform_wines(valid: DataFrame) -> DataFrame:
    """Valid wine rows narrowed to the catalogue table: int id and points, text (empty as null), decimal price."""
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("winery", "variety", "province", "country")]
    return valid.select(
        _checked_int(F.col("id"), "id").alias("id"),
        *text,
        _checked_int(F.col("points"), "points").alias("points"),
        _checked_decimal(F.col("price"), "price").alias("price"),
    )
